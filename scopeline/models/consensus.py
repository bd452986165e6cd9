"""Consensus ESG scores per company and year, corrected for rater bias.

A rating is modelled as a company-year effect plus a source offset. Eliminating the company-year
effects from the least-squares problem leaves ``L @ offsets = leaning``. ``L`` is the Laplacian
of the graph that connects sources which rate the same company-year, and a source's ``leaning``
is the sum of its ratings' deviations from their company-year means. The solver returns the
solution whose offsets sum to zero over each connected component.

``L`` depends only on which sources rated together, so the ratings are aggregated once into
weighted rater panels. Each solver iteration is one aggregation over those. As in Spark's own
linear models, only the coefficients are collected to the driver, here one per source.
"""

import json
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.errors import ConvergenceError
from scopeline.functions.columns import all_not_null
from scopeline.operators.joins import lookup_join
from scopeline.operators.sizes import count_stored_rows
from scopeline.scratch import materialize
from scopeline.session import rows_per_task
from scopeline.tables import COMPANY_YEAR

# Stop iterating once the residual has shrunk by this factor or is within the rounding error of the sums.
_RELATIVE_RESIDUAL = 1e-10
_ROUNDING_TOLERANCE = 1e-13


class Consensus(NamedTuple):
    scores: DataFrame
    offsets: DataFrame


def fit_consensus(scores: DataFrame) -> Consensus:
    """Fit company-year consensus scores and source offsets. Raises ``ConvergenceError`` if the solver stalls."""
    ratings = materialize(
        scores.filter(all_not_null("ticker", "source", "composite"))
        .groupBy(*COMPANY_YEAR, "source")
        .agg(F.count("*").alias("ratings"), F.sum("composite").alias("points"))
    )
    sources = _sum_source_deviations(ratings).toArrow().sort_by("source")

    def to_source_df(name: str, values: np.ndarray) -> DataFrame:
        return scores.sparkSession.createDataFrame(
            pa.table({"source": sources["source"], name: values})
        )

    panels = _build_rater_panels(
        lookup_join(
            ratings,
            to_source_df("rater", np.arange(len(sources), dtype=np.int32)),
            ["source"],
        )
    )
    deviations = sources["leaning"].to_numpy()
    atol = _ROUNDING_TOLERANCE * np.linalg.norm(sources["magnitude"].to_numpy())
    solution = conjugate_gradients(
        lambda vector: _laplacian_matvec(panels, vector), deviations, atol
    )
    offsets = to_source_df("offset", solution)
    rating_count = F.sum("ratings")
    consensus_scores = (
        lookup_join(ratings, offsets, ["source"])
        .groupBy(*COMPANY_YEAR)
        .agg(
            rating_count.alias("ratings"),
            (F.sum("points") / rating_count).alias("raw_mean"),
            (
                F.sum(F.col("points") - F.col("ratings") * F.col("offset"))
                / rating_count
            ).alias("consensus"),
        )
    )
    return Consensus(consensus_scores, offsets)


def _sum_source_deviations(ratings: DataFrame) -> DataFrame:
    means = ratings.groupBy(*COMPANY_YEAR).agg(
        (F.sum("points") / F.sum("ratings")).alias("mean")
    )
    sums = [
        F.expr("sum(points - ratings * mean) AS leaning"),
        F.expr("sum(abs(points)) AS magnitude"),
    ]
    return lookup_join(ratings, means, COMPANY_YEAR).groupBy("source").agg(*sums)


def _build_rater_panels(ratings: DataFrame) -> DataFrame:
    """Return each ``panel`` of two or more raters, with its ``size`` in ratings and its company-year ``count``."""
    panels = materialize(
        ratings.groupBy(*COMPANY_YEAR)
        .agg(
            F.sort_array(F.collect_list(F.struct("rater", "ratings"))).alias("panel"),
            F.sum("ratings").alias("size"),
        )
        .filter(F.size("panel") > 1)
        .groupBy("panel", "size")
        .count()
    )
    return panels.coalesce(
        count_stored_rows(panels) // rows_per_task(panels.sparkSession) + 1
    )


def _laplacian_matvec(panels: DataFrame, vector: np.ndarray) -> np.ndarray:
    """Compute ``L @ vector``: the summed deviations if each source's ratings all equalled its entry in ``vector``."""
    with_scores = panels.withColumn(
        "given", F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")
    )
    mean_sql = "aggregate(panel, 0D, (points, seat) -> points + seat.ratings * given[seat.rater]) / size AS mean"
    members_sql = "transform(panel, seat -> struct(seat.rater, seat.ratings * count AS ratings, given[seat.rater] AS given))"
    members = with_scores.selectExpr(mean_sql, f"{members_sql} AS seats").selectExpr(
        "mean", "inline(seats)"
    )
    raters, deviations = (
        members.groupBy("rater")
        .agg(F.expr("sum(ratings * (given - mean))"))
        .toArrow()
        .columns
    )
    return np.bincount(raters.to_numpy(), deviations.to_numpy(), len(vector))


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, atol: float
) -> np.ndarray:
    """Return the minimum-norm solution of ``matvec(x) = rhs``, with absolute tolerance ``atol``.

    In exact arithmetic this takes at most one iteration per unknown. Raises ``ConvergenceError`` if that
    many iterations plus a small margin fail to halve the residual, or if an iteration breaks down.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    norm_sq = baseline_sq = rhs @ rhs
    tol_sq = max(norm_sq * _RELATIVE_RESIDUAL**2, atol**2)
    stalled_steps = 0
    while not norm_sq <= tol_sq < math.inf:
        product = matvec(direction)
        if not 0 < direction @ product < math.inf or stalled_steps > len(rhs) + 10:
            raise ConvergenceError(
                f"the residual is stuck at {math.sqrt(norm_sq):.3g}, above {math.sqrt(tol_sq):.3g}"
            )
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ residual
        direction = residual + norm_sq / prev_norm_sq * direction
        baseline_sq, stalled_steps = (
            (norm_sq, 0)
            if 4 * norm_sq <= baseline_sq
            else (baseline_sq, stalled_steps + 1)
        )
    return solution
