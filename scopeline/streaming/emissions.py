"""Streaming jobs that incrementally update the Scope 3 shares and the master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scopeline.analytics.master import MASTER, master_table
from scopeline.functions.columns import first_matching_label
from scopeline.functions.emissions import AMOUNT, contract_violations, share_sums
from scopeline.functions.percentages import percent
from scopeline.functions.scoring import PILLARS
from scopeline.operators.joins import lookup_join
from scopeline.operators.unions import union_by_name
from scopeline.streaming.runtime import RunningJob, start
from scopeline.streaming.sinks import (
    AppendSink,
    BucketedSumSink,
    ReplaceByKeySink,
    UpsertSink,
)
from scopeline.tables import COMPANY_YEAR

_FACT_KINDS = ("emissions", "score", "audit")


def track_scope3_share(
    emissions: DataFrame, location: str, every: str | None = None
) -> RunningJob:
    """Upsert the Scope 3 share per ticker and year, and quarantine rows that violate the data contract."""
    spark = emissions.sparkSession
    validated_df = emissions.withColumn(
        "reason", first_matching_label(contract_violations())
    )
    invalid_df = validated_df.filter(F.col("reason").isNotNull())
    shares = (
        validated_df.filter(F.col("reason").isNull())
        .groupBy(*COMPANY_YEAR)
        .agg(F.count("*").alias("row_count"), *share_sums())
        .withColumn("scope3_pct", percent("scope3", "total"))
    )
    sink = UpsertSink(spark, f"{location}/shares", shares.schema, COMPANY_YEAR)
    quarantine_sink = AppendSink(spark, f"{location}/quarantine", invalid_df.schema)
    queries = [
        start(shares, sink.write, f"{location}/checkpoints/shares", every),
        start(
            invalid_df,
            quarantine_sink.write,
            f"{location}/checkpoints/quarantine",
            every,
        ),
    ]
    return RunningJob(queries, sink.read, quarantine_sink.read)


def refresh_master(
    company: DataFrame,
    emissions: DataFrame,
    scores: DataFrame,
    audits: DataFrame,
    location: str,
    every: str | None = None,
    buckets: int = 64,
) -> RunningJob:
    """Incrementally refresh the master table from three fact streams and a static company table.

    Stream-stream outer joins require a watermark, but a score may arrive years before its emissions.
    Instead, each batch is added to a fact table, with its emission rows summed, and master rows are
    recomputed only for the companies in that batch. Facts are hash-partitioned by ticker, so a batch
    reads only the buckets it wrote to. The bucket count, ``buckets``, is fixed on the first run.
    """
    spark = company.sparkSession
    streams = (
        emissions.select(*COMPANY_YEAR, "scope", AMOUNT),
        scores.select(*COMPANY_YEAR, "score_id", *PILLARS, "composite"),
        audits.select(*COMPANY_YEAR, "audit_id", "pass_rate_pct"),
    )
    fact_stream = union_by_name(
        df.withColumn("kind", F.lit(kind))
        for kind, df in zip(_FACT_KINDS, streams, strict=True)
    )
    keys = [name for name in fact_stream.columns if name != AMOUNT]
    fact_sink = BucketedSumSink(
        spark, f"{location}/facts", fact_stream.schema, keys, buckets
    )
    master_sink = ReplaceByKeySink(
        spark, f"{location}/master", StructType.fromDDL(MASTER.ddl), ["ticker"]
    )

    def build_master(companies: DataFrame, facts: DataFrame) -> DataFrame:
        return master_table(
            companies, *(facts.filter(F.col("kind") == kind) for kind in _FACT_KINDS)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_sink.write(
            batch_df.groupBy(*keys).agg(F.sum(AMOUNT).alias(AMOUNT)), batch_id
        )
        companies, facts = company, fact_sink.read_touched_buckets()
        # The first batch skips this filter, so companies with no facts also get master rows.
        if batch_id > 0:
            changed_tickers = fact_sink.read_last_batch().select("ticker").distinct()
            companies, facts = (
                lookup_join(df, changed_tickers, ["ticker"], "left_semi")
                for df in (companies, facts)
            )
        master_sink.write(build_master(companies, facts), batch_id)

    def read_master() -> DataFrame:
        return (
            master_sink.read()
            if master_sink.last_batch() >= 0
            else build_master(company, fact_sink.read())
        )

    return RunningJob(
        [start(fact_stream, process_batch, f"{location}/checkpoints/master", every)],
        read_master,
    )
