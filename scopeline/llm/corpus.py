"""Row keys, fold assignment and filtering for a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.operators.sizes import fits_one_task, count_stored_rows
from scopeline.scratch import materialize
from scopeline.session import rows_per_task


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``n_folds`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_hash"
    )


def row_key(hash_col: Column | str = "text_hash") -> Column:
    """Build a composite key that distinguishes documents with null or non-unique ids. Duplicate rows share a key."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), hash_col).alias(
        "row_key"
    )


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize ``df``. A small table is written as one file per core instead of one per shuffle partition."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.repartition(n_cores) if fits_one_task(df) else df)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows for a join, adding a broadcast hint if they fit in one task."""
    materialized = materialize_compact(df)
    return (
        F.broadcast(materialized)
        if count_stored_rows(materialized) <= rows_per_task(df.sparkSession)
        else materialized
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept``, preserving all columns.

    ``keep_flags`` has the ``doc_id`` and ``text_hash`` of every row. The result is deduplicated on that pair.
    """
    flags_by_key = keep_flags.groupBy(row_key()).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicate_keys = materialize_for_join(
        flags_by_key.filter("NOT kept OR rows > 1")
    )
    keyed_docs = docs.select(row_key(text_hash()), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        dropped_or_duplicate_keys.filter("kept"), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return (
        keyed_docs.join(dropped_or_duplicate_keys, "row_key", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )
