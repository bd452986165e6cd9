"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from scopeline.catalog import QUERIES
from scopeline.sources.parquet import stream_table
from scopeline.sources.versions import VersionedFolder
from scopeline.streaming.disclosures import track_current_figures
from scopeline.streaming.emissions import refresh_master, track_scope3_share
from scopeline.streaming.intake import EmissionsIntake
from scopeline.streaming.sinks import (
    BucketedSumSink,
    ReplaceByKeySink,
    SumSink,
    UpsertSink,
)
from scopeline.tables import (
    COMPANY,
    CSV_LINE,
    DISCLOSURE_FEED,
    PILLAR_SCORE,
    SCOPE_EMISSIONS,
    SUPPLIER_AUDIT,
)
from tests.awkward import write_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_plain_sql,
    assert_same_rows,
    make_df,
    settings,
    collect_tuples,
    write_files,
)

TABLE_STREAMS = [
    name
    for name in QUERIES
    if name.startswith("stream_") and name != "stream_csv_intake"
]
STATIC_TABLES = ("company.parquet", "unit_factor.parquet")


@pytest.fixture(autouse=True, scope="module")
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def _crash_after_storing(patch, batch_id: int):
    """Inject a failure after the batch is written to a sink but before it is committed to the checkpoint."""
    original_add = VersionedFolder.add

    def add_and_crash(folder, writer, **options):
        version = original_add(folder, writer, **options)
        if options.get("number") == batch_id:
            raise OSError("power cut")
        return version

    patch.setattr(VersionedFolder, "add", add_and_crash)


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Run each stream on half its files, then crash it on the rest so the test can restart it."""
    full_data_dir = Path(
        write_edge_case_tables(tmp_path_factory.mktemp("complete"), seed=2)
    )

    def run_until_crash(name, folder):
        def ignore_second_half(parent, names):
            return (
                []
                if parent.endswith(STATIC_TABLES)
                else [file for file in names if file == "part-1.parquet"]
            )

        data_dir = str(folder / "tables")
        output_dir = str(folder / "output")
        shutil.copytree(full_data_dir, data_dir, ignore=ignore_second_half)
        assert_matches_plain_sql(
            QUERIES[name](spark, data_dir, output_dir), name, data_dir
        )
        shutil.copytree(full_data_dir, data_dir, dirs_exist_ok=True)
        with pytest.raises(StreamingQueryException, match="power cut"):
            QUERIES[name](spark, data_dir, output_dir)
        return data_dir, output_dir

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        _crash_after_storing(patch, batch_id=1)
        return {
            name: pool.submit(run_until_crash, name, tmp_path_factory.mktemp(name))
            for name in TABLE_STREAMS
        }


@pytest.mark.parametrize("name", TABLE_STREAMS)
def test_crash_recovery_does_not_lose_or_duplicate_rows(spark, resumed, name):
    data_dir, output_dir = resumed[name].result()
    assert_matches_plain_sql(QUERIES[name](spark, data_dir, output_dir), name, data_dir)


def test_late_filing_does_not_restore_withdrawn_figure(spark, tmp_path):
    def make_filing(disclosure_id, facility_id, day, withdrawn=False):
        filed_at = datetime(2024, 1, day, tzinfo=UTC)
        return (
            disclosure_id,
            "p",
            "A",
            facility_id,
            2023,
            3,
            1.0,
            "t",
            None,
            withdrawn,
            filed_at,
            filed_at,
        )

    def process_filings(*rows):
        append_parquet_file(tmp_path, DISCLOSURE_FEED, rows)
        for query in job.queries:
            query.processAllAvailable()
        return sorted(collect_tuples(job.table(), "facility_id", "disclosure_id"))

    append_parquet_file(
        tmp_path,
        DISCLOSURE_FEED,
        [make_filing(1, 1, 2), make_filing(2, 2, 2), make_filing(3, None, 2)],
    )
    feed_df = stream_table(spark, str(tmp_path), DISCLOSURE_FEED)
    job = track_current_figures(feed_df, f"{tmp_path}/out", every="1 second")
    try:
        assert process_filings(
            make_filing(4, 1, 5, withdrawn=True), make_filing(5, 2, 5)
        ) == [(2, 5)]
        assert process_filings(
            make_filing(6, 1, 3), make_filing(7, 2, 3), make_filing(3, None, 2)
        ) == [(2, 5)]
        assert collect_tuples(job.quarantine(), "disclosure_id") == [(3,)]
    finally:
        job.stop()


def test_share_stream_quarantines_contract_violations(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        SCOPE_EMISSIONS,
        [(1, None, 2023, 3, 2.0), (2, "A", 2023, 4, 1.0), (3, "A", 2031, 1, 1.0)],
    )
    job = track_scope3_share(
        stream_table(spark, str(tmp_path), SCOPE_EMISSIONS), f"{tmp_path}/out"
    )
    assert collect_tuples(job.finish()) == [(None, 2023, 1, 2.0, 2.0, 100.0)]
    assert_same_rows(
        collect_tuples(job.quarantine(), "em_id", "reason"),
        [(2, "bad_scope"), (3, "bad_year")],
    )


def test_score_is_joined_once_matching_emissions_arrive(spark, tmp_path):
    fact_tables = (SCOPE_EMISSIONS, PILLAR_SCORE, SUPPLIER_AUDIT)
    company_df = make_df(spark, COMPANY, [("A", "Acme"), ("B", "Bee")])

    def refresh():
        streams = [stream_table(spark, str(tmp_path), table) for table in fact_tables]
        master_df = refresh_master(company_df, *streams, f"{tmp_path}/out").finish()
        return collect_tuples(master_df, "ticker", "reporting_year", "composite")

    append_parquet_file(tmp_path, PILLAR_SCORE, [(1, "A", 2023, 1, 1, 1, 70)])
    assert_same_rows(refresh(), [("A", None, None), ("B", None, None)])
    append_parquet_file(tmp_path, SCOPE_EMISSIONS, [(1, "A", 2023, 1, 1.0)])
    assert_same_rows(refresh(), [("A", 2023, 70.0), ("B", None, None)])


def test_each_landed_file_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    # The invalid records are synthetic.
    initial_files = {
        "a.csv": "ticker,reporting_year,scope,co2e_mt_million\nA,2023,1,1\nA,2023,4,1\nA,x,1,1\n",
        "b.csv": "ticker\n",
    }
    landing_dir = write_files(tmp_path / "landing", initial_files)
    intake = EmissionsIntake(spark, f"{tmp_path}/out")
    intake.start(landing_dir).finish()

    write_files(
        landing_dir,
        {"later/c.csv": "co2e_mt_million,scope,reporting_year\n2,3,2024\n\n2,3,2024\n"},
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        _crash_after_storing(patch, batch_id=1)
        intake.start(landing_dir).finish()

    ledger_df = intake.start(landing_dir).finish().drop("file_id")
    assert_same_rows(
        ledger_df, [(3, 1, 1, 1, 1.0), (0, 0, 0, 0, None), (2, 0, 0, 2, 4.0)]
    )
    assert_same_rows(
        collect_tuples(intake.emissions.read(), "em_id", "line_no", "scope"),
        [(1, 2, 1), (2, 2, 3), (3, 4, 3)],
    )
    assert_same_rows(
        collect_tuples(intake.quarantine.read(), "line_no", "reason"),
        [(3, "bad_scope"), (4, "bad_number")],
    )


def test_archive_ingestion_resumes_after_crash_and_preserves_tables(
    spark, tmp_path, monkeypatch
):
    def append_archived_file(file_id):
        lines = ["reporting_year,scope,co2e_mt_million", f"2023,3,{file_id}"]
        append_parquet_file(
            tmp_path,
            CSV_LINE,
            [
                (file_id, "scope_emissions", n, line)
                for n, line in enumerate(lines, start=1)
            ],
        )

    def run_ingestion():
        return collect_tuples(
            QUERIES["stream_csv_intake"](spark, str(tmp_path), f"{tmp_path}/out")
        )

    append_archived_file(5)
    assert run_ingestion() == [(5, 1, 0, 0, 1, 5.0)]
    append_archived_file(3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        _crash_after_storing(patch, batch_id=1)
        run_ingestion()
    assert_same_rows(run_ingestion(), [(5, 1, 0, 0, 1, 5.0), (3, 1, 0, 0, 1, 3.0)])
    stored_df = EmissionsIntake(spark, f"{tmp_path}/out").emissions.read()
    assert_same_rows(collect_tuples(stored_df, "em_id", "file_id"), [(1, 5), (2, 3)])


def test_single_company_batch_reads_only_its_bucket(spark, tmp_path):
    schema = "ticker string, n bigint"
    sink = BucketedSumSink(
        spark, str(tmp_path), StructType.fromDDL(schema), ["ticker"], buckets=8
    )
    sink.write(make_df(spark, schema, [(f"T{i}", 1) for i in range(80)]), 0)
    sink.write(make_df(spark, schema, [("T7", 2)]), 1)
    touched_df = sink.read_touched_buckets()
    assert len({Path(file).parent.name for file in touched_df.inputFiles()}) == 1
    assert_same_rows(touched_df.filter("ticker = 'T7'"), [("T7", 1), ("T7", 2)])
    assert sink.read().count() == 80
    with pytest.raises(ValueError, match="another number of buckets"):
        BucketedSumSink(
            spark, str(tmp_path), StructType.fromDDL(schema), ["ticker"], buckets=9
        )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (UpsertSink, [("a", 4), (None, 3), ("once", 1)]),
        (ReplaceByKeySink, [("a", 4), (None, 3), ("once", 1)]),
        (SumSink, [("a", 7), (None, 4), ("once", 1)]),
    ],
)
def test_snapshots_and_replays_do_not_change_sink_contents(
    spark, tmp_path, kind, expected
):
    schema = "key string, n bigint"
    sink = kind(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], snapshot_every=2
    )
    batches = [[("a", 1), (None, 1), ("once", 1)], [("a", 2)], [(None, 3)], [("a", 4)]]
    for batch_id in (0, 1, 2, 2, 3, 3):
        sink.write(make_df(spark, schema, batches[batch_id]), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        sink.write(make_df(spark, schema, batches[0]), 0)
    assert_same_rows(sink.read(), expected)
    assert {Path(file).parent.name[:9] for file in sink.read().inputFiles()} == {
        "v00000002",
        "v00000003",
    }
