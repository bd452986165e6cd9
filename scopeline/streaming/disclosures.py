"""Streaming jobs that consume the providers' disclosure feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.disclosures import FIGURE_KEY, FILING_ORDER, with_unit_factor
from scopeline.functions.columns import all_not_null
from scopeline.functions.emissions import SCOPES, contract_violations, valid_scope
from scopeline.functions.periods import SECONDS_PER_DAY, utc_date
from scopeline.operators.selection import latest_per_key
from scopeline.sources.literals import empty_dataframe
from scopeline.streaming.runtime import RunningJob, deduplicate_stream, start
from scopeline.streaming.sinks import AppendSink, SumSink, UpsertSink

_LATE_AFTER_MICROS = SECONDS_PER_DAY * 1_000_000


def track_current_figures(
    feed: DataFrame, location: str, every: str | None = None
) -> RunningJob:
    """Upsert the latest filing for each figure, and quarantine rows with a null key column.

    Withdrawals remain in the state store and the sink as tombstones, hidden from readers, so
    an older filing that arrives out of order cannot restore a withdrawn figure.
    """
    spark = feed.sparkSession
    has_key = all_not_null(*FIGURE_KEY)
    filings = feed.filter(has_key).select(
        *FIGURE_KEY,
        "disclosure_id",
        "provider",
        "amount",
        "unit",
        "filed_at",
        "withdrawn",
    )
    latest_filings = latest_per_key(filings, FIGURE_KEY, FILING_ORDER)
    sink = UpsertSink(spark, f"{location}/figures", latest_filings.schema, FIGURE_KEY)
    quarantine_sink = AppendSink(spark, f"{location}/quarantine", feed.schema)
    queries = [
        start(latest_filings, sink.write, f"{location}/checkpoints/figures", every),
        start(
            feed.filter(~has_key),
            quarantine_sink.write,
            f"{location}/checkpoints/quarantine",
            every,
        ),
    ]
    return RunningJob(
        queries,
        table=lambda: sink.read().filter(~F.col("withdrawn")).drop("withdrawn"),
        quarantine=lambda: quarantine_sink.read().distinct(),
    )


def monitor_contracts(
    feed: DataFrame, factors: DataFrame, location: str, every: str | None = None
) -> RunningJob:
    """Count filings, data contract violations and late arrivals per provider and UTC filing date."""
    spark = feed.sparkSession
    keys = ["provider", "filing_day"]
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("filed_at") > _LATE_AFTER_MICROS
    )
    flagged = feed.withColumns(
        {"filing_day": utc_date("filed_at"), **contract_violations(), "late": is_late}
    )
    dedup_columns = [
        "disclosure_id",
        *keys,
        "bad_scope",
        "bad_year",
        "late",
        "withdrawn",
        "unit",
    ]
    filings = deduplicate_stream(flagged.select(*dedup_columns))

    def count_filings(df: DataFrame) -> DataFrame:
        violation_counts = [
            F.count_if(name).alias(name)
            for name in ("bad_scope", "bad_year", "bad_unit", "late")
        ]
        return (
            with_unit_factor(df, factors)
            .withColumn("bad_unit", ~F.col("withdrawn") & F.col("factor").isNull())
            .groupBy(*keys)
            .agg(F.count("*").alias("filings"), *violation_counts)
        )

    sink = SumSink(
        spark,
        f"{location}/daily_counts",
        count_filings(empty_dataframe(spark, filings.schema)).schema,
        keys,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(count_filings(batch_df), batch_id)

    return RunningJob(
        [start(filings, process_batch, f"{location}/checkpoints/daily_counts", every)],
        sink.read,
    )


def track_filing_completeness(
    feed: DataFrame, location: str, every: str | None = None
) -> RunningJob:
    """Track the number of scopes filed per facility and year, and when all three were first complete."""
    facility_year = ["ticker", "facility_id", "reporting_year"]
    first_filing_times = [
        F.min(F.when(F.col("scope") == scope, F.col("filed_at"))) for scope in SCOPES
    ]
    status = (
        feed.filter(
            all_not_null(*facility_year, "amount") & valid_scope() & ~F.col("withdrawn")
        )
        .groupBy(*facility_year)
        .agg(F.array_compact(F.array(*first_filing_times)).alias("filed"))
        .select(
            *facility_year,
            F.array_size("filed").alias("scopes_filed"),
            F.array_min("filed").alias("first_filed_at"),
            F.when(F.array_size("filed") == len(SCOPES), F.array_max("filed")).alias(
                "completed_at"
            ),
        )
    )
    sink = UpsertSink(
        feed.sparkSession, f"{location}/filing_status", status.schema, facility_year
    )
    return RunningJob(
        [start(status, sink.write, f"{location}/checkpoints/filing_status", every)],
        sink.read,
    )
