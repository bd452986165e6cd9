"""Reports on analysts' cluster-wide risk grids: hotspots, previews and heatmap data.

A heatmap requires one score per stage and risk type. A grid with a duplicate pair is rejected
entirely, since neither summing the scores nor picking one would reflect its author's intent.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.risks import filter_hotspots, with_inherent_score
from scopeline.errors import ContractViolation
from scopeline.functions.columns import all_not_null
from scopeline.functions.scoring import HOTSPOT_THRESHOLD
from scopeline.operators.joins import left_join_children, lookup_join
from scopeline.operators.ordering import with_window_columns
from scopeline.operators.selection import top_n_per_group
from scopeline.scratch import materialize

# Default supply-chain stages for the heatmap columns, sorted by name.
STAGES = (
    "Bulk Synthesis",
    "Chilled Freight",
    "Dose Making",
    "Feedstock Buying",
    "Fill & Pack",
    "Final Handover",
)

# The score at the top of the colour scale, and the minimum score for an emphasised label.
FULL_INTENSITY_SCORE = 25
EMPHASIS_SCORE = 15

_CELL_KEY = ("grid_id", "risk_type", "stage")
_SCORED_CELL_COLUMNS = (
    "grid_id",
    "cell_no",
    "stage",
    "risk_type",
    "likelihood",
    "impact",
    "inherent_score",
)


def cluster_hotspots(cells: DataFrame, threshold: int = HOTSPOT_THRESHOLD) -> DataFrame:
    """Return each grid's hotspots by descending score, with the grid's hotspot count."""
    hotspots = filter_hotspots(cells, threshold).select(*_SCORED_CELL_COLUMNS)
    counts = hotspots.groupBy("grid_id").agg(F.count("*").alias("grid_hotspots"))
    return lookup_join(hotspots, counts, ["grid_id"]).orderBy(
        "grid_id", F.desc("inherent_score"), "cell_no"
    )


def grid_preview(cells: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` cells of each grid, with their scores and the grid's total cell count."""
    cell_counts = cells.groupBy("grid_id").agg(F.count("*").alias("grid_cells"))
    preview_cells = top_n_per_group(
        with_inherent_score(cells), ["grid_id"], ["cell_no"], limit
    )
    return preview_cells.join(cell_counts, "grid_id").select(
        *_SCORED_CELL_COLUMNS, "narrative", "grid_cells"
    )


def find_duplicate_cells(cells: DataFrame) -> DataFrame:
    """Return the stage and risk-type pairs duplicated within a grid, with their row count in ``copies``."""
    keyed_cells = cells.filter(all_not_null("stage", "risk_type"))
    return (
        keyed_cells.groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def get_heatmap_scores(
    cells: DataFrame, duplicates: DataFrame | None = None, *, strict: bool = False
) -> DataFrame:
    """Return scores per grid, stage and risk type in long format, excluding grids with duplicate cells.

    ``duplicates`` is an optional precomputed ``find_duplicate_cells`` result. With ``strict``, any duplicate raises an error.
    """
    duplicates = find_duplicate_cells(cells) if duplicates is None else duplicates
    if strict and (duplicate_count := duplicates.count()):
        raise ContractViolation("one cell per stage and risk type", duplicate_count)
    scored_cells = (
        with_inherent_score(cells)
        .filter(all_not_null("stage", "risk_type"))
        .select(*_CELL_KEY, "cell_no", "inherent_score")
    )
    return lookup_join(
        scored_cells, duplicates.select("grid_id").distinct(), ["grid_id"], "left_anti"
    ).drop("cell_no")


def _stage_column_names(stages: Sequence[str]) -> list[str]:
    """Convert stages to snake_case column names, adding a numeric suffix on collision."""
    names: list[str] = []
    for stage in stages:
        name = base_name = "_".join(re.findall(r"\w+", stage.lower())) or "stage"
        suffix = 1
        while name in (*names, "grid_id", "risk_type"):
            suffix += 1
            name = f"{base_name}_{suffix}"
        names.append(name)
    return names


def risk_heatmap(
    cells: DataFrame, stages: Sequence[str] = STAGES, *, strict: bool = False
) -> DataFrame:
    """Return one row per grid and risk type, with a score column for each of ``stages``.

    Grids with duplicate cells are excluded; with ``strict`` they raise ``ContractViolation``.
    """
    return pivot_stages(get_heatmap_scores(cells, strict=strict), stages)


def pivot_stages(heatmap_scores: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Pivot the output of ``get_heatmap_scores`` to one column for each of ``stages``."""
    columns = [
        F.max(F.when(F.col("stage") == stage, F.col("inherent_score"))).alias(name)
        for stage, name in zip(stages, _stage_column_names(stages), strict=True)
    ]
    if not columns:
        return heatmap_scores.select("grid_id", "risk_type").distinct()
    return heatmap_scores.groupBy("grid_id", "risk_type").agg(*columns)


def heatmap_cells(cells: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return all heatmap cells, including empty ones, with their position, colour intensity and emphasis flag."""
    heatmap_scores = materialize(get_heatmap_scores(cells, strict=strict))
    labels = heatmap_scores.unpivot(
        "grid_id", ["risk_type", "stage"], "axis", "label"
    ).distinct()
    ticks = materialize(
        with_window_columns(
            labels, ["grid_id", "axis"], ["label"], running={"place": F.lit(1)}
        )
    )

    def get_axis_labels(axis_name: str, index_name: str) -> DataFrame:
        index = (F.col("place") - 1).cast("int").alias(index_name)
        return ticks.filter(F.col("axis") == axis_name).select(
            "grid_id", F.col("label").alias(axis_name), index
        )

    row_labels = get_axis_labels("risk_type", "row_index")
    column_labels = get_axis_labels("stage", "column_index")
    dense_grid = left_join_children(
        row_labels.filter(F.col("row_index") == 0).select("grid_id"),
        [row_labels, column_labels],
        ["grid_id"],
    )
    score = F.col("inherent_score")
    intensity = (
        F.when(score < 0, 0.0)
        .when(score > FULL_INTENSITY_SCORE, 1.0)
        .otherwise(score / FULL_INTENSITY_SCORE)
    )
    return dense_grid.join(heatmap_scores, list(_CELL_KEY), "left").select(
        *_CELL_KEY,
        "row_index",
        "column_index",
        score,
        intensity.alias("intensity"),
        (score >= EMPHASIS_SCORE).alias("emphasis"),
    )
