"""Ingestion of deliveries: the CSV files that providers upload to a landing directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopeline.folders import has_data_files
from scopeline.operators.ordering import with_row_number
from scopeline.operators.unions import union_by_name
from scopeline.sources.lines import number_lines, scan_files, short_file_id
from scopeline.sources.literals import empty_dataframe
from scopeline.sources.records import POSITION, Rules, validate_files
from scopeline.tables import CSV_LINE, Table

_IDS_PER_FILE = 2**31


@dataclass(frozen=True)
class Delivery:
    """Locates and validates each dataset's files.

    A dataset is read from ``<name>.csv``, ``<name>/`` or ``dataset=<name>/`` under
    ``folder``, unless ``names`` maps it to another file or directory name. With
    ``supplied_ids``, headers may include the id column, which foreign keys require. With
    ``multiline``, quoted fields may contain line breaks, but each file is read by a single task.
    """

    spark: SparkSession
    folder: str
    names: Mapping[str, str] = field(default_factory=dict)
    supplied_ids: bool = False
    multiline: bool = False

    def scan(self, dataset: str) -> DataFrame | None:
        """Return the dataset's raw lines, or ``None`` if it has no files."""
        default_names = (f"{dataset}.csv", dataset, f"dataset={dataset}")
        for name in [self.names[dataset]] if dataset in self.names else default_names:
            if has_data_files(self.spark, path := f"{self.folder}/{name}"):
                return scan_files(self.spark, path, multiline=self.multiline)
        return None

    def screen(self, table: Table, rules: Rules | None = None) -> DataFrame | None:
        """Return the table's validated records, or ``None`` if it has no files."""
        raw_lines = self.scan(table.name)
        if raw_lines is None:
            return None
        return validate_files(
            raw_lines, table.with_own_ids() if self.supplied_ids else table, rules
        )

    def lines(self, datasets: Sequence[str]) -> DataFrame:
        """Return the datasets' lines in the ``csv_line`` archive schema, plus a ``source_file`` column."""
        dfs = [empty_dataframe(self.spark, f"{CSV_LINE.ddl}, source_file string")]
        for dataset in datasets:
            if (raw_lines := self.scan(dataset)) is not None:
                dfs.append(
                    number_lines(raw_lines).withColumn("dataset", F.lit(dataset))
                )
        lines = union_by_name(dfs)
        # Deduplicate headers, since every chunk of a file repeats its header.
        headers = (
            lines.filter("line_no = 1")
            .groupBy(*CSV_LINE.columns)
            .agg(F.min("source_file").alias("source_file"))
        )
        return headers.unionByName(lines.filter("line_no > 1"))


def read_inferred(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read well-formed CSV files that share a layout using schema inference, for exploratory analysis.

    ``multiline`` allows line breaks in quoted fields, but each file is then read by a single task.
    """
    options = {
        "header": True,
        "inferSchema": True,
        "enforceSchema": False,
        "escape": '"',
        "mode": "FAILFAST",
    }
    return spark.read.options(**options, multiLine=multiline).csv(path)


def get_max_id(df: DataFrame, table: Table) -> int:
    """Return the maximum id in use, or 0 if there is none."""
    return df.agg(F.max(table.key)).first()[0] or 0


def with_dense_ids(records: DataFrame, table: Table, after: int = 0) -> DataFrame:
    """Assign consecutive ids to accepted records in delivery order, starting at ``after + 1``."""
    return with_row_number(records, POSITION, table.key, start=after + 1)


def with_ids(records: DataFrame, table: Table, *, dense: bool = False) -> DataFrame:
    """Assign unique, deterministic surrogate keys to accepted records in delivery order.

    Supplied ids are preserved. Otherwise an id combines the low 32 bits of the file id with the
    line number, so it needs no shuffle and is independent of other files. ``dense`` ids are
    consecutive from 1, but require a sort.
    """
    if not table.surrogate:
        return records
    if table.key in records.columns:
        has_id = F.col(table.key).isNotNull()
        with_new_ids = with_dense_ids(
            records.filter(~has_id).drop(table.key), table, get_max_id(records, table)
        )
        return records.filter(has_id).unionByName(with_new_ids)
    if dense:
        return with_dense_ids(records, table)
    return records.withColumn(
        table.key, short_file_id() * _IDS_PER_FILE + F.col("line_no")
    )
