"""Streaming alerts for risks that become critical."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.functions.scoring import HOTSPOT_THRESHOLD, is_hotspot
from scopeline.operators.joins import lookup_join
from scopeline.scratch import materialize
from scopeline.sources.literals import empty_dataframe
from scopeline.streaming.runtime import RunningJob, deduplicate_stream, start
from scopeline.streaming.sinks import AppendSink
from scopeline.tables import COMPANY_YEAR


def raise_hotspot_alerts(
    risks: DataFrame,
    company: DataFrame,
    location: str,
    every: str | None = None,
    threshold: int = HOTSPOT_THRESHOLD,
) -> RunningJob:
    """Append an alert the first time each (ticker, year, stage, risk type) becomes critical.

    Deduplication runs before the company join, so repeated critical rows need only one lookup.
    """
    spark = risks.sparkSession
    critical_risks = risks.filter(F.col("ticker").isNotNull() & is_hotspot(threshold))
    hotspots = deduplicate_stream(
        critical_risks.select(*COMPANY_YEAR, "stage", "risk_type")
    )

    def enrich_with_company(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, company.select("ticker", "name", "hq_state"), ["ticker"], "left"
        )

    sink = AppendSink(
        spark,
        f"{location}/alerts",
        enrich_with_company(empty_dataframe(spark, hotspots.schema)).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: the join may read its input twice, and a stateful batch must be computed only once.
        sink.write(enrich_with_company(materialize(batch_df)), batch_id)

    return RunningJob(
        [start(hotspots, process_batch, f"{location}/checkpoints/alerts", every)],
        sink.read,
    )
