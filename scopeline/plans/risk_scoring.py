"""The risk-scoring analysis: every table that quarterly risk planning works from."""

from collections.abc import Sequence
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.grids import (
    STAGES,
    cluster_hotspots,
    get_heatmap_scores,
    pivot_stages,
    find_duplicate_cells,
)
from scopeline.analytics.opportunities import quantify_register
from scopeline.analytics.scores import composite_check
from scopeline.analytics.shares import latest_scope_breakdown
from scopeline.operators.sizes import count_stored_rows
from scopeline.operators.unions import union_by_name
from scopeline.plans.loads import load_risk_grids
from scopeline.session import run_concurrently
from scopeline.sources.delivery import Delivery, with_ids
from scopeline.sources.literals import empty_dataframe
from scopeline.sources.records import get_accepted_records, get_rejected_records
from scopeline.sources.versions import publish
from scopeline.tables import (
    PILLAR_SCORE,
    RISK_CELLS,
    RISK_REGISTER,
    SCOPE_EMISSIONS,
    Table,
)


def run_risk_scoring(
    cells: DataFrame,
    scores: DataFrame,
    emissions: DataFrame,
    register: DataFrame,
    output_dir: str,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Publish the analysis under ``output_dir`` and return a single row of headline metrics.

    The outputs are ``hotspots``, ``heatmap_scores`` (one row per cell, regardless of stage), ``heatmap``
    (one column for each of ``stages``), ``composites``, ``scope_breakdown``, ``register`` and ``headline``.
    Grids and tickers excluded for duplicate cells are listed in ``refused_grids`` and ``refused_tickers``.
    The headline metrics are computed from the published outputs.
    """
    published: dict[str, DataFrame] = {}

    def publish_output(name: str, df: DataFrame) -> DataFrame:
        published[name] = publish(df, f"{output_dir}/{name}")
        return published[name]

    def publish_heatmaps() -> None:
        heatmap_scores = get_heatmap_scores(
            cells, publish_output("refused_grids", find_duplicate_cells(cells))
        )
        publish_output(
            "heatmap",
            pivot_stages(publish_output("heatmap_scores", heatmap_scores), stages),
        )

    def publish_scope_breakdown() -> None:
        shares = publish_output(
            "scope_breakdown", latest_scope_breakdown(emissions, with_year=True)
        )
        publish_output("refused_tickers", shares.filter("refused").select("ticker"))

    tasks = [
        publish_heatmaps,
        publish_scope_breakdown,
        lambda: publish_output("hotspots", cluster_hotspots(cells)),
        lambda: publish_output("composites", composite_check(scores)),
        lambda: publish_output("register", quantify_register(register)),
    ]
    run_concurrently(cells.sparkSession, call, tasks)

    def count_rows(name: str) -> Column:
        return F.lit(count_stored_rows(published[name])).cast("bigint")

    metrics = union_by_name(
        [
            cells.agg(
                F.count("*").alias("cells"),
                count_rows("hotspots").alias("hotspots"),
                count_rows("heatmap").alias("heatmap_rows"),
            ),
            published["composites"].agg(
                F.count("composite_check").alias("composites"),
                F.avg("composite_check").alias("avg_composite"),
            ),
            published["scope_breakdown"].agg(
                F.max("reporting_year").alias("latest_year"),
                F.avg("scope3_pct").alias("avg_scope3_pct"),
            ),
        ]
    )
    headline = metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
    return publish_output(
        "headline", headline.withColumn("register_entries", count_rows("register"))
    )


def score_delivery(
    delivery: Delivery,
    output_dir: str,
    stages: Sequence[str] = STAGES,
    *,
    quoted_grids: bool = False,
) -> DataFrame:
    """Run the analysis directly on delivered CSV files, bypassing the warehouse.

    A dataset without files is treated as empty, and rejected records are written to ``quarantine``.
    """
    spark = delivery.spark

    def load_dataset(table: Table) -> DataFrame | None:
        if table == RISK_CELLS:
            return load_risk_grids(delivery, output_dir, quoted=quoted_grids)
        validated = delivery.screen(table)
        if validated is None:
            return None
        publish(
            get_rejected_records(validated), f"{output_dir}/quarantine/{table.name}"
        )
        return with_ids(get_accepted_records(validated), table)

    def load_or_empty(table: Table) -> DataFrame:
        df = load_dataset(table)
        return (
            empty_dataframe(spark, table.ddl)
            if df is None
            else df.select(*table.columns)
        )

    cells, *other_inputs = run_concurrently(
        spark, load_or_empty, (RISK_CELLS, PILLAR_SCORE, SCOPE_EMISSIONS, RISK_REGISTER)
    )
    return run_risk_scoring(cells, *other_inputs, output_dir, stages)
