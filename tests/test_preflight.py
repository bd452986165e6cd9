"""Test preflight results and scan counts on edge-case files. All records, including invalid ones, are synthetic."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from scopeline.plans.preflight import check_delivery
from scopeline.sources.delivery import Delivery
from scopeline.sources.parquet import read_tables_by_name
from scopeline.sources.versions import read_published
from scopeline.tables import (
    BATCH_TABLES,
    COMPANY,
    PILLAR_SCORE,
    SCOPE_EMISSIONS,
    SUPPLIER_AUDIT,
)
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    physical_plan,
    collect_tuples,
    write_files,
)

_EMISSIONS_HEADER = "ticker,reporting_year,scope,co2e_mt_million\n"
_FILES = {
    "company/1.csv": "ticker,name\nA,Acme\nB,Bolt\nA,Again\n,Nameless\n",
    "company/2.csv": "ticker,name\nB,Bolt\n",
    "scope_emissions/file_id=1/line_offset=0/a.csv": _EMISSIONS_HEADER
    + ",2023,3,5e0\n\nA,2023,1,-0.0\nN,2024,3,1\n",
    "scope_emissions/file_id=1/line_offset=4/a.csv": _EMISSIONS_HEADER
    + 'N,2024,3,1\n"open,2024,3,1\n,2023,3,5\n',
    "scope_emissions/file_id=2/line_offset=0/a.csv": _EMISSIONS_HEADER
    + "N,2024,3,1\n,2023,3,5\n,2024,4,1\n,2024,4,1\n",
    "scope_emissions/file_id=3/line_offset=0/a.csv": _EMISSIONS_HEADER
    + ",2024,4,1\nM,2024,3,1\nM,2024,3,1\nN,2024,3,1\n",
    "scope_emissions/file_id=4/line_offset=0/a.csv": "\nA,2023,1,0\n",
    "supplier_audit.csv": "ticker,reporting_year\n",
}


@pytest.fixture(scope="module")
def preflight(spark, tmp_path_factory):
    """Run preflight once; return a reader for its named outputs and the plans of all writes, including scratch."""
    data_dir = tmp_path_factory.mktemp("preflight")
    append_parquet_file(
        data_dir,
        COMPANY,
        [("A", "Acme", None, None, None, 0, None, None, 1), (None, None)],
    )
    emissions = [(1, None, 2023, 3, 5.0, None, 0)] * 2 + [
        (2, "A", 2023, 1, 0.0, None, 0),
        (3,),
    ]
    append_parquet_file(
        data_dir, SCOPE_EMISSIONS, [*emissions, (4, "", 2024, 4, 1.0, None, 0)]
    )
    append_parquet_file(data_dir, PILLAR_SCORE, [(1, "A", 2023)])
    append_parquet_file(data_dir, SUPPLIER_AUDIT, [(1, "A", 2023)])
    delivery = Delivery(spark, write_files(data_dir / "in", _FILES))
    plans = []
    get_original_writer = DataFrame.write.fget

    def record_plan_and_get_writer(df):
        plans.append(physical_plan(df))
        return get_original_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(record_plan_and_get_writer))
        check_delivery(
            delivery,
            read_tables_by_name(spark, str(data_dir), BATCH_TABLES),
            f"{data_dir}/out",
        )
    return SimpleNamespace(
        plans=plans, read=lambda name: read_published(spark, f"{data_dir}/out/{name}")
    )


def test_verdicts_for_nulls_duplicates_and_empty_files(preflight):
    assert_same_rows(
        preflight.read("verdicts"),
        [
            ("company", 1, 4, 2, 0, 1, 2, "faulty"),
            ("company", 2, 1, 1, 0, 0, 2, "refused"),
            ("scope_emissions", 1, 6, 1, 0, 2, 1, "faulty"),
            ("scope_emissions", 2, 4, 0, 2, 3, 1, "faulty"),
            ("scope_emissions", 3, 4, 0, 1, 4, 1, "faulty"),
            ("scope_emissions", 4, 1, 1, 0, 0, 0, "refused"),
            ("supplier_audit", 1, 0, 0, 0, 0, 0, "empty"),
        ],
    )


def test_reload_preview_counts_duplicates_and_skips_tables_without_files(preflight):
    emissions = [
        ("scope_emissions", *counts)
        for counts in ((None, 0, 1, 0), (2023, 3, 0, 1), (2024, 0, 1, 9))
    ]
    assert_same_rows(
        preflight.read("reload_preview"),
        [*emissions, ("supplier_audit", 2023, 0, 1, 0)],
    )


def test_chunked_file_counts_as_one_file_with_continuous_line_numbers(preflight):
    assert preflight.read("files").count() == 7
    assert_same_rows(
        collect_tuples(
            preflight.read("rejected_records"),
            "dataset",
            "file_id",
            "line_no",
            "reason",
            "line",
        ),
        [
            ("company", 1, 4, "repeated_key", "A,Again"),
            ("company", 1, 5, "missing_value", ",Nameless"),
            ("company", 2, 2, "repeated_key", "B,Bolt"),
            ("scope_emissions", 1, 7, "ragged", '"open,2024,3,1'),
            ("scope_emissions", 4, 2, "bad_header", "A,2023,1,0"),
        ],
    )


def test_lines_are_numbered_once_for_all_checks(preflight):
    assert (
        sum(
            bool(re.search(r"_read_order#\w+ \+ _shift", plan))
            for plan in preflight.plans
        )
        == 1
    )


@pytest.mark.parametrize("name", [table.name for table in BATCH_TABLES])
def test_stored_table_is_scanned_once_for_preview_and_verdicts(preflight, name):
    assert sum(plan.count(f"/{name}.parquet]") for plan in preflight.plans) == 1


def test_duplicate_ticker_check_runs_once(preflight):
    assert sum("repeated_key" in plan for plan in preflight.plans) == 1
