"""The star schema's three SQL views. They reference tables rather than files, so they reflect every reload."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scopeline.functions.scoring import HOTSPOT_THRESHOLD, inherent_score
from scopeline.tables import RISK_MATRIX

VIEWS = {
    "v_latest_composite": """
        WITH newest AS (
            SELECT ticker, composite, reporting_year FROM {prefix}pillar_score
            WHERE reporting_year = (SELECT max(reporting_year) FROM {prefix}pillar_score)
        )
        SELECT name, hq_city, composite, reporting_year FROM newest JOIN {prefix}company USING (ticker)
    """,
    "v_scope3_share": """
        SELECT *, try_divide(scope3, total) * 100 AS scope3_pct
        FROM (
            SELECT ticker, reporting_year,
                   coalesce(sum(co2e_mt_million) FILTER (WHERE scope = 3), 0) AS scope3,
                   sum(co2e_mt_million) AS total
            FROM {prefix}scope_emissions GROUP BY ALL
        )
    """,
    "v_top_hotspots": """
        SELECT ticker, stage, risk_type, inherent_score, narrative FROM {prefix}risk_matrix
        WHERE inherent_score >= {threshold} ORDER BY inherent_score DESC, risk_id
    """,
}


def create_views(spark: SparkSession, database: str) -> None:
    """Create any missing views in ``database``, which must contain the star schema tables."""
    for name, template in VIEWS.items():
        query = template.format(prefix=f"{database}.", threshold=HOTSPOT_THRESHOLD)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {query}")


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register the star schema tables, keyed by name, and their views as session-scoped temporary views.

    Unlike loading a warehouse, this copies no data.
    """
    for name, df in tables.items():
        view_df = (
            df.withColumn("inherent_score", inherent_score())
            if name == RISK_MATRIX.name
            else df
        )
        view_df.createOrReplaceTempView(name)
    for name, template in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {template.format(prefix='', threshold=HOTSPOT_THRESHOLD)}"
        )
