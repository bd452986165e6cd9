"""Small synthetic corpora for the tests."""

import random

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "x",
    "\0",
    "Ünïcödé and more 😀 漢字 ▁mark İ",
    "it's  WE'LL\n\n\n  go   \n",
    "a" * 30_000,
    " " * 5_000,
    "one two " * 20_000,
]

# Column names that collide with the columns the operators create.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "text_hash",
    "kept",
    "score",
    "node",
    "bucket",
    "spans",
    "n_hit",
    "lang_pred",
    "label",
]


def make_documents(spark, texts, partitions: int = 3):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(partitions)


def make_documents_with_conflicts(spark, rows):
    """Create documents from (doc_id, text[, lang]) rows, adding conflicting columns that must be preserved."""
    schema = "doc_id bigint, text string, lang string, " + ", ".join(
        f"{name} string" for name in CONFLICTING_COLUMNS
    )
    return make_df(
        spark, schema, [(*(*row, None)[:3], *CONFLICTING_COLUMNS) for row in rows]
    ).repartition(2)


def collect_retained_documents(docs) -> list[tuple]:
    """Return sorted (doc_id, text) pairs, asserting that the ``make_documents_with_conflicts`` columns are intact."""
    rows = docs.collect()
    assert docs.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in rows)
    return sorted(((row.doc_id, row.text) for row in rows), key=str)


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]
