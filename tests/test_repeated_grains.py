"""Test duplicate grain detection on edge-case rows and the shuffles it requires. All rows are synthetic."""

import math
import re

import pytest

from scopeline.catalog import QUERIES
from scopeline.quality.integrity import GRAINS
from scopeline.tables import PILLAR_SCORE, RISK_MATRIX, SCOPE_EMISSIONS, SUPPLIER_AUDIT
from tests.support import append_parquet_file, assert_same_rows, physical_plan


def _run_report(spark, data_dir, rows_by_table):
    for table, _ in GRAINS:
        append_parquet_file(data_dir, table, rows_by_table.get(table.name, []))
    return QUERIES["repeated_grains"](spark, str(data_dir))


def _make_unique_rows(count):
    return [(1000 + i, f"T{i}", 2023) for i in range(count)]


def test_table_without_hot_keys_is_shuffled_once(spark, tmp_path):
    report_df = _run_report(
        spark, tmp_path, {table.name: _make_unique_rows(1000) for table, _ in GRAINS}
    )
    assert physical_plan(report_df).count("Exchange") == len(GRAINS)
    assert report_df.isEmpty()


def test_hot_key_is_partitioned_by_value_columns(spark, tmp_path):
    hot_key_rows = [(row_id, None, 2023, float(row_id % 50)) for row_id in range(200)]
    report_df = _run_report(
        spark,
        tmp_path,
        {SUPPLIER_AUDIT.name: hot_key_rows + _make_unique_rows(400) * 2},
    )
    assert re.search(
        r"Exchange hashpartitioning\(.*pass_rate_pct", physical_plan(report_df)
    )
    assert_same_rows(
        report_df.select("ticker", "row_count", "versions", "first_id", "last_id"),
        [
            (None, 200, 50, 0, 199),
            *(
                (ticker, 2, 1, row_id, row_id)
                for row_id, ticker, _ in _make_unique_rows(400)
            ),
        ],
    )


@pytest.mark.parametrize("others", [0, 1000], ids=["crowded", "even"])
def test_handles_nulls_duplicate_ids_and_edge_case_values(spark, tmp_path, others):
    amounts = (0.0, -0.0, math.nan, -math.nan, None, None, math.inf, 0.0)
    narratives = (None, "", " ", "a", "A", "a", None)
    rows_by_table = {
        PILLAR_SCORE.name: [
            (1, "A", 2023, 1.0, None),
            (1, "A", 2023, None, 1.0),
            (2, "a", 2023),
            (3, "A ", 2023),
        ],
        SUPPLIER_AUDIT.name: [
            (None,),
            (None,),
            (1, "", 0, -0.0, 2),
            (None, "", 0, 0.0, 1),
            (3, "", 0, 0.0, 2),
        ],
        SCOPE_EMISSIONS.name: [
            (row_id, None, 2023, None, amount) for row_id, amount in enumerate(amounts)
        ],
        RISK_MATRIX.name: [
            (row_id, "A", 2023, None, "op", 1, 1, 1, text)
            for row_id, text in enumerate(narratives)
        ],
    }
    assert_same_rows(
        _run_report(
            spark,
            tmp_path,
            {
                name: rows + _make_unique_rows(others)
                for name, rows in rows_by_table.items()
            },
        ),
        [
            ("pillar_score", "A", 2023, None, None, None, 2, 2, 1, 1),
            ("supplier_audit", None, None, None, None, None, 2, 1, None, None),
            ("supplier_audit", "", 0, None, None, None, 3, 2, 1, 3),
            ("scope_emissions", None, 2023, None, None, None, 8, 4, 0, 7),
            ("risk_matrix", "A", 2023, None, None, "op", 7, 5, 0, 6),
        ],
    )
