"""Test linked loads, preflight, the dashboard and source lineage. All records, valid or not, are synthetic."""

import json

import pytest

from scopeline.analytics.opportunities import risk_links
from scopeline.catalog import QUERIES
from scopeline.cli import main
from scopeline.errors import ContractViolation
from scopeline.plans.dashboard import publish_dashboard, read_dashboard
from scopeline.plans.loads import load_linked_risks
from scopeline.sources.delivery import Delivery
from scopeline.sources.versions import VersionedFolder, read_published
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import (
    COMPANY,
    OPPORTUNITY,
    PILLAR_SCORE,
    RISK_MATRIX,
    SCOPE_EMISSIONS,
    SUPPLIER_AUDIT,
)
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_df,
    make_df_with_ids,
    part_files,
    collect_tuples,
    write_files,
)


def _collect_links(warehouse):
    links_df = risk_links(warehouse.read(RISK_MATRIX), warehouse.read(OPPORTUNITY))
    return collect_tuples(links_df, "risk_id", "link", "stage", "opp_name")


def test_reload_preserves_supplied_ids_and_links(spark, tmp_path):
    risks_csv = "risk_id,reporting_year,stage,risk_type\n"
    risks_csv += "7,soon,a,op\n007,2023,b,op\n+7,2023,c,op\n,2023,d,op\n9,2023,e,op\n"
    opportunities_csv = "opp_id,risk_id,opp_name\n9223372036854775807, 7 ,x\n2,8,y\n3,,z\n9223372036854775808,7,too long\n"
    delivery = Delivery(
        spark,
        write_files(
            tmp_path,
            {"risk_matrix.csv": risks_csv, "opportunity.csv": opportunities_csv},
        ),
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    expected = [
        (7, "paired", "b", "x"),
        (8, "unknown_risk", None, "y"),
        (None, "no_risk", None, "z"),
    ]
    for _ in range(2):
        assert load_linked_risks(warehouse, delivery) == (2, 3, 1)
        assert_same_rows(
            _collect_links(warehouse), [*expected, (9, "no_opportunity", "e", None)]
        )
    rejected = collect_tuples(
        warehouse.read_quarantine(RISK_MATRIX), "line_no", "reason"
    )
    assert_same_rows(
        rejected, [(2, "bad_number"), (4, "repeated_key"), (5, "missing_value")]
    )


def test_links_use_record_position_when_risk_ids_are_not_supplied(spark, tmp_path):
    files = {
        "risk_matrix.csv": "reporting_year,stage,risk_type\n2023,a,op\nsoon,b,op\n\n2023,c,op\n",
        "opportunity.csv": "risk_id,opp_name\n1,x\n2,y\n3,z\n",
    }
    path_args = [
        "--input",
        write_files(tmp_path, files),
        "--warehouse",
        f"{tmp_path}/w",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["batch", "--all-tables", *path_args]) == 0
    expected = [
        (1, "paired", "a", "x"),
        (2, "unknown_risk", None, "y"),
        (3, "paired", "c", "z"),
    ]
    assert_same_rows(_collect_links(Warehouse(spark, f"{tmp_path}/w")), expected)


def test_preflight_validates_each_file_in_directory(spark, tmp_path):
    for table in (COMPANY, PILLAR_SCORE, SUPPLIER_AUDIT):
        append_parquet_file(tmp_path, table, [])
    append_parquet_file(
        tmp_path,
        SCOPE_EMISSIONS,
        [(1, None, 2023, 3, 5.0, None, 0), (2, "A", 2022, 3, 1.0)],
    )
    header = "reporting_year,scope,co2e_mt_million\n"
    contents = [
        header + "2023,3,5e0\n2024,3,1\n2024,3,1\n",
        header,
        header + "2023,4,1\nx,y,1\n",
        "remarks\nhello\n",
    ]
    input_dir = write_files(
        tmp_path / "in",
        {f"scope_emissions/{n}.csv": text for n, text in enumerate(contents)},
    )
    assert (
        main(
            [
                "preflight",
                "--input",
                input_dir,
                "--tables",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )

    def read_output(name):
        return read_published(spark, f"{tmp_path}/out/{name}").drop(
            "dataset", "table_name"
        )

    verdicts = [
        (1, 3, 0, 0, 2, 0, "clean"),
        (2, 0, 0, 0, 0, 0, "empty"),
        (3, 2, 1, 1, 1, 2, "faulty"),
    ]
    assert_same_rows(
        read_output("verdicts"), [*verdicts, (4, 1, 1, 0, 0, 1, "refused")]
    )
    rejected = collect_tuples(
        read_output("rejected_records").selectExpr(
            "right(source_file, 5)", "line_no", "reason", "line"
        )
    )
    assert_same_rows(
        rejected,
        [("2.csv", 3, "bad_number", "x,y,1"), ("3.csv", 2, "bad_header", "hello")],
    )
    assert_same_rows(
        read_output("reload_preview"),
        [(2022, 0, 1, 0), (2023, 1, 0, 1), (2024, 0, 0, 2)],
    )
    types = collect_tuples(
        read_output("inferred_types").filter("file_id = 1").orderBy("column_no"),
        "inferred_type",
    )
    assert types == [("integer",), ("integer",), ("double",)]


def test_publish_dashboard_respects_filters_and_strict_mode(spark, tmp_path):
    emissions = [
        ("A", 2023, 3, 1.5),
        ("A", 2023, 3, 1.5),
        ("A", 2014, 3, 9.0),
        ("Z", 2023, 0, 9.0),
        ("A", 0, 4, 9.0),
    ]
    tables = [
        make_df(spark, COMPANY, [("A", 'Żółć "&"\r\nSons'), ("B", "")]),
        make_df_with_ids(spark, SCOPE_EMISSIONS, emissions),
        make_df_with_ids(
            spark, PILLAR_SCORE, [("A", 2023, 60.0), ("A", 2023, 70.0), ("A", 2022)]
        ),
        make_df_with_ids(spark, SUPPLIER_AUDIT, [("A", 2021, 90.0), ("a", 2021, 1.0)]),
        make_df_with_ids(
            spark,
            RISK_MATRIX,
            [("A", 2023, s, "op", 4, n) for s, n in (("x", 5), ("x", 1), ("y", 2))],
        ),
    ]
    expected = [
        ("emissions", 2023, None, "scope3", 3.0),
        ("score", 2023, None, "pillar_e", 65.0),
    ]
    expected += [
        ("compliance", 2021, None, "pass_rate_pct", 90.0),
        ("risk", 2023, "x", "op", 20.0),
    ]

    def read_dashboard_rows():
        return collect_tuples(
            read_dashboard(spark, str(tmp_path)).drop("ticker", "name")
        )

    assert publish_dashboard(*tables, str(tmp_path)) == 3
    assert_same_rows(
        read_dashboard_rows(), [*expected, ("risk", 2023, "y", "op", 8.0), (None,) * 5]
    )
    publish_dashboard(*tables, str(tmp_path), tickers=["A", "Z"], min_score=20)
    with pytest.raises(ContractViolation, match="'scope' is broken 2"):
        publish_dashboard(*tables, str(tmp_path), strict=True)
    assert_same_rows(read_dashboard_rows(), expected)
    parts = part_files(VersionedFolder(spark, f"{tmp_path}/dashboard").current_path())
    document = json.loads(b"".join(part.read_bytes() for part in parts))
    assert document["name"] == 'Żółć "&"\r\nSons'
    assert document["risk"] == [
        {"reporting_year": 2023, "stage": "x", "series": "op", "value": 20.0}
    ]


def test_lineage_identifies_source_rows_for_each_metric(spark, tmp_path):
    append_parquet_file(tmp_path, COMPANY, [("A", "Acme")])
    emissions = [
        ("A", 2023, 3, 1.0, "Report", 1),
        ("A", 2023, 3, 2.0, "", None),
        ("A", 2023, 3, 4.0, None, 2),
    ]
    emissions += [("A", 2022, 4, 1.0, "Report", 1), ("Z", 2023, 3, 1.0, "Report", 1)]
    append_parquet_file(
        tmp_path,
        SCOPE_EMISSIONS,
        [(row_id, *row) for row_id, row in enumerate(emissions, start=1)],
    )
    scores = [(2022, 70.0), (2021, 70.0), (2023, None)]
    append_parquet_file(
        tmp_path,
        PILLAR_SCORE,
        [
            (year, "A", year, 1, 1, 1, score, "R", " THIRD-party")
            for year, score in scores
        ],
    )
    assert_same_rows(
        QUERIES["master_source_trail"](spark, str(tmp_path), f"{tmp_path}/out").drop(
            "ticker"
        ),
        [(2023, "scope3", "Report", 1, 1, 1.0, 1), (2023, "scope3", None, 2, 0, 6.0, 1)]
        + [(2022, "composite", "R", 1, 1, None, 1)],
    )
    lineage_records = collect_tuples(
        read_published(spark, f"{tmp_path}/out/backing_rows"), "source", "fact_id"
    )
    assert_same_rows(
        lineage_records, [("Report", 1), (None, 2), (None, 3), ("R", 2022)]
    )
