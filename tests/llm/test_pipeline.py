import random
import zlib

import pytest

import corpus_pipeline
from scopeline.llm import queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_with_conflicts,
    random_words,
    collect_retained_documents,
)
from tests.support import (
    assert_matches_plain_sql,
    assert_scalable,
    make_df,
    only_scalable_writes,
)

REPORTS = [
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.secret_report,
    queries.packed_sequences,
    queries.language_model_scores,
    queries.token_counts,
    queries.benchmark_overlaps,
    queries.quality_scores,
    queries.predicted_languages,
]


def write_input_tables(spark, data_dir, document_rows, benchmark_rows) -> str:
    make_documents_with_conflicts(spark, document_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(18)
    clean, duplicate, near_duplicate, prefix, question = (
        " ".join(random_words(rng, 80)) for _ in range(5)
    )
    texts = [
        clean,
        None,
        "1234 !!",
        duplicate,
        duplicate,
        near_duplicate,
        f"{near_duplicate} more",
        f"{prefix} {question}",
    ]
    rows = [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    data_dir = write_input_tables(spark, tmp_path, [*rows, rows[0]], [(1, question)])

    docs, retained_ids = queries.read_corpus(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        retained_ids.append([doc_id for doc_id, _ in collect_retained_documents(docs)])
    assert retained_ids == [
        [0, 0, 3, 4, 5, 6, 7],
        [0, 4, 5, 6, 7],
        [0, 4, 5, 7],
        [0, 4, 5],
    ]


def test_pipeline_handles_edge_cases_and_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rows = [(doc_id, text, "xx") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "one x", None)
    ]
    data_dir = write_input_tables(spark, tmp_path, rows * 2, [(None, None)])
    with only_scalable_writes():
        sequences = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    assert {row.doc_id for row in sequences} == {3, 5, 6, 7, 9, None}
    assert sum(row.start == 0 for row in sequences) == 6
    assert all(
        row.ids_crc32 == zlib.crc32(row.ids) and row.offset == 0 for row in sequences
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect() == sequences
    )


@pytest.mark.parametrize("job", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_input_tables(spark, tmp_path, [], [])).collect() == []


@pytest.mark.parametrize(
    "report",
    [queries.exact_duplicates, queries.near_duplicates, queries.benchmark_overlaps],
)
def test_reports_match_plain_sql(spark, sample_dir, report):
    result = report(spark, sample_dir)
    assert_scalable(result)
    assert_matches_plain_sql(result, report.__name__, sample_dir)
