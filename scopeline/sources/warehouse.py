"""The star schema as Parquet tables and SQL views in Spark's catalog.

Yearly tables are partitioned by year, so single-year queries prune the other partitions and a merge
rewrites only the affected years. Spark moves partition columns to the end of the schema, so each
yearly table is exposed in SQL as a view that restores the declared column order. Replacing the view
switches all partitions atomically.
"""

import hashlib
import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopeline.folders import exists, make_folder, qualify_path, list_subfolders
from scopeline.functions.scoring import PILLAR_WEIGHTS, inherent_score
from scopeline.operators.sizes import fits_one_task
from scopeline.operators.unions import union_by_name
from scopeline.sources.literals import literal_table, empty_dataframe
from scopeline.sources.versions import VersionedFolder, publish, read_published
from scopeline.sources.views import create_views
from scopeline.tables import RISK_MATRIX, SASB_WEIGHTS, STAR_SCHEMA, Table

# Years outside this range are data errors. They share one partition to keep the partition count bounded.
_FIRST_YEAR, _LAST_YEAR = 2000, 2099
_OUT_OF_RANGE_PARTITION = "other"

# Labels a version that overwrites only some year partitions; the rest are read from earlier versions.
_PARTIAL_VERSION_LABEL = "years"

_WEIGHT_RATIONALES = {
    "E": "Making active ingredients takes much energy, water and solvent",
    "S": "Patients and workers bear the cost of unsafe or scarce medicines",
    "G": "Trials, purchasing and suppliers all rest on honest records",
}


def _stored_columns(table: Table) -> dict[str, str]:
    """Return the declared columns, adding ``inherent_score`` after ``impact`` for the risk matrix."""
    columns = list(table.columns.items())
    if table.name == RISK_MATRIX.name:
        columns.insert(
            list(table.columns).index("impact") + 1, ("inherent_score", "int")
        )
    return dict(columns)


def _stored_ddl(table: Table) -> str:
    return Table(table.name, _stored_columns(table)).ddl


def _short_hash(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:12]


def _is_partitioned_by_year(table: Table) -> bool:
    return "reporting_year" in table.columns


def _yearly_branches(columns: Collection[str]) -> list[tuple[list[str], str]]:
    """Return (projection, predicate) pairs for the per-year partitions and the out-of-range partition.

    The first derives the year from the partition column, so filters on it enable partition pruning.
    The second has an explicit out-of-range predicate, so the optimizer can drop it for in-range years.
    """
    in_range_projection = [
        f"try_cast(year AS int) AS {name}" if name == "reporting_year" else name
        for name in columns
    ]
    out_of_range = f"year = '{_OUT_OF_RANGE_PARTITION}' AND (reporting_year BETWEEN {_FIRST_YEAR} AND {_LAST_YEAR}) IS NOT TRUE"
    return [
        (in_range_projection, f"year != '{_OUT_OF_RANGE_PARTITION}'"),
        (list(columns), out_of_range),
    ]


class Warehouse:
    """Manages the tables under ``location``, replacing each one atomically.

    The files are the source of truth and the catalog only references them, so a new session can
    re-register everything by calling ``create``. ``database`` is the name to use in SQL; by default
    it is derived from the location, so two warehouses in one session do not collide.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.database = database or f"esg_{_short_hash(self.location)}"
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"a database name may hold only ASCII letters, digits and '_': {database!r}"
            )
        if spark.catalog.databaseExists(self.database):
            registered_location = unquote(
                spark.catalog.getDatabase(self.database).locationUri
            )
            if qualify_path(spark, registered_location) != self.location:
                raise ValueError(
                    f"the database {self.database} already belongs to {registered_location}"
                )

    def create(self) -> "Warehouse":
        """Create any missing tables and views, and seed the SASB weights if they were never written."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path",
            {"path": self.location},
        )
        for table in STAR_SCHEMA:
            self._register(table)
        create_views(self.spark, self.database)
        if not self.is_filled(SASB_WEIGHTS):
            seeds = [
                {"pillar": p, "weight": w, "rationale": _WEIGHT_RATIONALES[p]}
                for p, w in PILLAR_WEIGHTS.items()
            ]
            self.replace(SASB_WEIGHTS, literal_table(self.spark, SASB_WEIGHTS, seeds))
        return self

    def sql_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def has(self, table: Table) -> bool:
        """Return whether the table has been created or written in this warehouse."""
        return self.is_filled(table) or exists(self.spark, self._empty_folder(table))

    def is_filled(self, table: Table) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._folder(table).current() is not None

    def was_written_by(self, table: Table, run_id: str) -> bool:
        """Return whether the given run wrote the table's current version."""
        current = self._folder(table).current()
        return current is not None and current.label == f"run-{run_id}"

    def read(self, table: Table, *, with_origin: bool = False) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later overwrites.

        ``with_origin`` adds the ``file_id`` and ``line_no`` lineage columns for rows loaded from files.
        """
        columns = (
            {"file_id": "bigint", "line_no": "int"} if with_origin else {}
        ) | _stored_columns(table)
        ddl, dfs = Table(table.name, columns).ddl, []
        if _is_partitioned_by_year(table):
            versions = self._year_versions(table)
            branches = _yearly_branches(columns)
            for path, out_of_range in sorted(
                {
                    (path, year == _OUT_OF_RANGE_PARTITION)
                    for year, path in versions.items()
                }
            ):
                years = [
                    year
                    for year in versions
                    if (versions[year], year == _OUT_OF_RANGE_PARTITION)
                    == (path, out_of_range)
                ]
                reader = self.spark.read.schema(f"{ddl}, year string").option(
                    "basePath", path
                )
                projection, predicate = branches[out_of_range]
                df = reader.parquet(*(f"{path}/year={year}" for year in years))
                dfs.append(df.filter(predicate).selectExpr(*projection))
        elif current := self._folder(table).current():
            dfs.append(self.spark.read.schema(ddl).parquet(current.path))
        return union_by_name(dfs) if dfs else empty_dataframe(self.spark, ddl)

    def replace(
        self, table: Table, df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._write(table, df, run_id and f"run-{run_id}")

    def replace_years(
        self, table: Table, df: DataFrame, years: Collection[int]
    ) -> DataFrame:
        """Overwrite the partitions in ``years`` that have rows in ``df``, and return the full table."""
        if not all(_FIRST_YEAR <= year <= _LAST_YEAR for year in years):
            raise ValueError(
                f"only the years {_FIRST_YEAR} to {_LAST_YEAR} can be replaced singly"
            )
        return self._write(
            table,
            df.filter(F.col("reporting_year").isin(list(years))),
            _PARTIAL_VERSION_LABEL,
        )

    def quarantine(self, table: Table, rejected_df: DataFrame) -> DataFrame:
        """Store the records rejected by the table's latest load."""
        return publish(rejected_df, f"{self.location}/quarantine/{table.name}")

    def read_quarantine(self, table: Table) -> DataFrame:
        return read_published(self.spark, f"{self.location}/quarantine/{table.name}")

    def _folder(self, table: Table) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/{table.name}")

    def _empty_folder(self, table: Table) -> str:
        """Return the placeholder location the catalog uses until the table's first write."""
        return f"{self.location}/{table.name}/empty"

    def _write(self, table: Table, df: DataFrame, label: str | None) -> DataFrame:
        if table.name == RISK_MATRIX.name:
            df = df.withColumn("inherent_score", inherent_score())
        lineage_columns = [
            name for name in ("file_id", "line_no") if name in df.columns
        ]
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in _stored_columns(table).items()
        ]
        df = df.selectExpr(*cast_exprs, *lineage_columns)
        partition_columns = []
        if _is_partitioned_by_year(table):
            year = F.col("reporting_year")
            partition = F.when(
                year.between(_FIRST_YEAR, _LAST_YEAR), year.cast("string")
            ).otherwise(_OUT_OF_RANGE_PARTITION)
            df, partition_columns = df.withColumn("year", partition), ["year"]
        if fits_one_task(df):
            # Compact small tables into a few files; for large tables the shuffle is not worth the cost.
            df = df.hint("rebalance", *partition_columns)
        self._folder(table).add(
            df.write.format("parquet").partitionBy(*partition_columns), label=label
        )
        if self.spark.catalog.tableExists(self.sql_name(table.name)):
            self._register(table)
        return self.read(table)

    def _year_versions(self, table: Table) -> dict[str, str]:
        """Map each year partition to the path of the latest version that contains it."""
        versions = self._folder(table).since(
            lambda version: version.label != _PARTIAL_VERSION_LABEL
        )
        return {
            name.removeprefix("year="): path
            for _, path, _ in versions
            for name in list_subfolders(self.spark, path)
        }

    def _register(self, table: Table) -> None:
        """Create or update the table's catalog entry to point to its current files."""
        name = self.sql_name(table.name)
        current = self._folder(table).current()
        if current is None:
            make_folder(self.spark, self._empty_folder(table))
        path = current.path if current else self._empty_folder(table)
        if _is_partitioned_by_year(table):
            self._register_years(table, path)
        elif self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({_stored_ddl(table)}) USING parquet LOCATION :path",
                {"path": path},
            )

    def _register_years(self, table: Table, path: str) -> None:
        sql = self.spark.sql
        view = self.sql_name(table.name)
        prefix = f"{table.name}_by_year_"
        base_table = self.sql_name(prefix + _short_hash(path))
        catalog_rows = sql(
            f"SHOW TABLES IN {self.database} LIKE '{table.name}|{prefix}*'"
        ).collect()
        existing = {
            self.sql_name(row.tableName) for row in catalog_rows if not row.isTemporary
        }
        if existing == {view, base_table}:
            return
        table_ddl = (
            f"({_stored_ddl(table)}, year string) USING parquet PARTITIONED BY (year)"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {base_table} {table_ddl} LOCATION :path",
            {"path": path},
        )
        if versions := self._year_versions(table):
            partition_specs = " ".join(
                f"PARTITION (year = '{year}') LOCATION :at_{year}" for year in versions
            )
            partition_paths = {
                f"at_{year}": f"{version_path}/year={year}"
                for year, version_path in versions.items()
            }
            sql(
                f"ALTER TABLE {base_table} ADD IF NOT EXISTS {partition_specs}",
                partition_paths,
            )
        branches = _yearly_branches(_stored_columns(table))
        query = " UNION ALL ".join(
            f"SELECT {', '.join(cols)} FROM {base_table} WHERE {cond}"
            for cols, cond in branches
        )
        sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        # These are external tables, so dropping them does not delete any data files.
        for stale_table in existing - {view, base_table}:
            sql(f"DROP TABLE {stale_table}")
