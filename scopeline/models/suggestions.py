"""Recommend opportunities for hotspots that have none, based on similar hotspots.

There are no pairwise comparisons. Each hotspot belongs to a few *neighbourhoods*, such as all
hotspots with the same risk type and stage or the same narrative theme. Opportunities are counted
over each neighbourhood's paired hotspots, and the most frequent are suggested for unpaired ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.risks import filter_hotspots
from scopeline.functions.scoring import HOTSPOT_THRESHOLD
from scopeline.functions.vocabulary import normalize_text, risk_code
from scopeline.models.narratives import theme_mentions
from scopeline.operators.joins import lookup_join
from scopeline.operators.selection import latest_per_key, top_n_per_group
from scopeline.scratch import materialize
from scopeline.tables import COMPANY_YEAR

# The grouping columns that define each kind of neighbourhood.
_CELL_NEIGHBOURHOODS = {
    "type and stage": ("code", "place"),
    "type": ("code",),
    "stage": ("place",),
    "any hotspot": (),
}
_THEME_NEIGHBOURHOODS = {"type and theme": ("code", "theme"), "theme": ("theme",)}

# Pseudo-count added to each neighbourhood's size, which shrinks confidence towards zero.
_SHRINKAGE = 50


def suggest_opportunities(
    risks: DataFrame,
    opportunities: DataFrame,
    count: int = 3,
    threshold: int = HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Return the top ``count`` opportunities for each unpaired hotspot, with their most common action.

    ``matched_on`` names the neighbourhood with the highest confidence for a suggestion: of its
    ``similar_hotspots`` that are paired, ``adopters`` have this opportunity. ``confidence`` is a
    shrinkage estimate of that ratio, so a very small neighbourhood does not rank first by chance.
    """
    hotspots = filter_hotspots(risks, threshold)
    paired_ids = opportunities.select("risk_id", F.lit(True).alias("paired")).distinct()
    members = materialize(
        _assign_neighbourhoods(hotspots).join(paired_ids, "risk_id", "left")
    )
    paired_members = members.filter("paired")

    sizes = paired_members.groupBy("neighbourhood").agg(
        F.count("*").alias("similar_hotspots")
    )
    adoptions = lookup_join(
        opportunities.select("risk_id", "opp_name").distinct(),
        paired_members,
        ["risk_id"],
    )
    adopter_counts = adoptions.groupBy("neighbourhood", "opp_name").agg(
        F.count("*").alias("adopters")
    )
    confidence = F.col("adopters") / (F.col("similar_hotspots") + _SHRINKAGE)
    scored = lookup_join(adopter_counts, sizes, ["neighbourhood"]).withColumn(
        "confidence", confidence
    )

    # A hotspot's top N are always among the top N of its neighbourhoods, so it is safe to prune here.
    rank_order = [F.desc("confidence"), "opp_name"]
    top_ranked = materialize(
        top_n_per_group(scored, ["neighbourhood"], rank_order, count).drop("position")
    )
    with_actions = lookup_join(
        top_ranked, _most_common_actions(opportunities), ["opp_name"], "left"
    )
    # Each hotspot has only a few candidates, so the next three steps can share one shuffle.
    candidates = lookup_join(
        members.filter("paired IS NULL"), with_actions, ["neighbourhood"]
    ).repartition("risk_id")
    deduplicated = latest_per_key(
        candidates, ["risk_id", "opp_name"], ["confidence", "neighbourhood"]
    )
    suggestions = top_n_per_group(deduplicated, ["risk_id"], rank_order, count)
    return suggestions.join(hotspots, "risk_id").select(
        "risk_id",
        *COMPANY_YEAR,
        "stage",
        "risk_type",
        "inherent_score",
        "position",
        "opp_name",
        "recommended_action",
        "neighbourhood.matched_on",
        "similar_hotspots",
        "adopters",
        "confidence",
    )


def _assign_neighbourhoods(hotspots: DataFrame) -> DataFrame:
    attributes = hotspots.select(
        "risk_id", risk_code().alias("code"), normalize_text("stage").alias("place")
    )
    with_themes = (
        theme_mentions(hotspots).select("risk_id", "theme").join(attributes, "risk_id")
    )

    def explode_neighbourhoods(
        df: DataFrame, columns_by_kind: dict[str, tuple[str, ...]]
    ) -> DataFrame:
        structs = [
            F.struct(
                F.lit(kind).alias("matched_on"),
                F.array(*columns).cast("array<string>").alias("traits"),
            )
            for kind, columns in columns_by_kind.items()
        ]
        exploded = df.select(
            "risk_id", F.explode(F.array(*structs)).alias("neighbourhood")
        )
        return exploded.filter(
            F.forall("neighbourhood.traits", lambda trait: trait.isNotNull())
        )

    return explode_neighbourhoods(attributes, _CELL_NEIGHBOURHOODS).unionByName(
        explode_neighbourhoods(with_themes, _THEME_NEIGHBOURHOODS)
    )


def _most_common_actions(opportunities: DataFrame) -> DataFrame:
    counts = (
        opportunities.filter(F.col("recommended_action") != "")
        .groupBy("opp_name", "recommended_action")
        .count()
    )
    return latest_per_key(counts, ["opp_name"], ["count", "recommended_action"]).drop(
        "count"
    )
