"""Risk scores and the weighted ESG composite."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Likelihood and impact are rated on this scale; a product of at least 18 is a hotspot (critical risk).
RISK_SCALE = (1, 2, 3, 4, 5)
HOTSPOT_THRESHOLD = 18

# Materiality weights of the environmental, social and governance pillars.
PILLAR_WEIGHTS = {"E": 0.40, "S": 0.35, "G": 0.25}
PILLARS = ("pillar_e", "pillar_s", "pillar_g")

type Weights = Mapping[str, float | Column]


def inherent_score() -> Column:
    """Multiply likelihood by impact; null if either is null or the product overflows."""
    return F.try_multiply("likelihood", "impact")


def exact_inherent_score() -> Column:
    """Multiply likelihood by impact as ``bigint``, so the product of two ratings cannot overflow."""
    return F.col("likelihood").cast("bigint") * F.col("impact")


def is_hotspot(threshold: int = HOTSPOT_THRESHOLD) -> Column:
    return inherent_score() >= threshold


def weighted_composite(weights: Weights = PILLAR_WEIGHTS) -> Column:
    """Return the unrounded weighted sum of the three pillar scores; null if any score or weight is null."""
    environmental, social, governance = map(F.col, PILLARS)
    return (
        environmental * weights["E"] + social * weights["S"] + governance * weights["G"]
    )
