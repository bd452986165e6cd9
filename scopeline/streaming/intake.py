"""Streaming ingestion of emissions CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scopeline.folders import make_folder
from scopeline.functions.emissions import AMOUNT, contract_violations
from scopeline.operators.unions import union_by_name
from scopeline.sources.delivery import with_dense_ids
from scopeline.sources.lines import stream_files, with_read_order
from scopeline.sources.records import (
    get_accepted_records,
    get_rejected_records,
    validate_lines,
)
from scopeline.streaming.runtime import RunningJob, start
from scopeline.streaming.sinks import AppendSink, SumSink
from scopeline.tables import SCOPE_EMISSIONS

_EMISSIONS_SCHEMA = f"file_id bigint, line_no int, {SCOPE_EMISSIONS.ddl}"
_QUARANTINE_SCHEMA = (
    "source_file string, file_id bigint, line_no int, reason string, line string"
)
_LEDGER_SCHEMA = (
    "file_id bigint, records bigint, rejected bigint, out_of_contract bigint"
)


class EmissionsIntake:
    """Ingests a landing folder into emissions, quarantine and ledger tables under ``location``.

    Files must be added to the landing folder atomically, by a move or an upload, and never modified.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._checkpoint = f"{location}/checkpoints/intake"
        self.emissions = AppendSink(
            spark,
            f"{location}/{SCOPE_EMISSIONS.name}",
            StructType.fromDDL(_EMISSIONS_SCHEMA),
        )
        self.quarantine = AppendSink(
            spark, f"{location}/quarantine", StructType.fromDDL(_QUARANTINE_SCHEMA)
        )
        self._receipts = SumSink(
            spark,
            f"{location}/receipts",
            StructType.fromDDL(_LEDGER_SCHEMA),
            ["file_id"],
        )

    def start(
        self, landing_dir: str, every: str | None = None, files_per_batch: int = 10_000
    ) -> RunningJob:
        """Start ingesting new files from ``landing_dir``. The returned job's table is the ledger."""
        make_folder(self._spark, landing_dir)
        query = start(
            stream_files(self._spark, landing_dir, files_per_batch),
            self._load,
            self._checkpoint,
            every,
        )
        return RunningJob([query], self.ledger, self.quarantine.read)

    def ledger(self) -> DataFrame:
        """Return per-file reconciliation counts, computing the loaded totals from the emissions table."""
        loaded_df = self.emissions.read().select(
            "file_id", F.lit(1).alias("loaded"), AMOUNT
        )
        counts = [
            F.sum(name).alias(name)
            for name in ("records", "rejected", "out_of_contract")
        ]
        return (
            union_by_name([self._receipts.read(), loaded_df])
            .groupBy("file_id")
            .agg(
                *counts,
                F.count("loaded").alias("loaded"),
                F.sum(AMOUNT).alias("loaded_co2e"),
            )
            .filter(F.col("records").isNotNull())
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest one batch of files. Record counts are written last, so a replay assigns the same IDs."""
        contract_checks = contract_violations()
        lines = validate_lines(
            with_read_order(batch_df), SCOPE_EMISSIONS, contract_checks
        )
        records = lines.filter("is_record")
        id_offset = (
            self._receipts.read()
            .agg(F.expr("sum(records - rejected - out_of_contract)"))
            .first()[0]
            or 0
        )
        self.emissions.write(
            with_dense_ids(
                get_accepted_records(records), SCOPE_EMISSIONS, after=id_offset
            ),
            batch_id,
        )
        self.quarantine.write(get_rejected_records(records), batch_id)

        is_record = F.col("is_record")
        violates_contract = F.col("reason").isin(*contract_checks)
        record_counts = lines.groupBy("file_id").agg(
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & ~violates_contract).alias("rejected"),
            F.count_if(is_record & violates_contract).alias("out_of_contract"),
        )
        self._receipts.write(record_counts, batch_id)
