"""Tests for incremental load jobs and the records they quarantine. All data is synthetic."""

from datetime import UTC, datetime

from scopeline.plans.ingest import conform_risks, convert_units, ingest_disclosures
from scopeline.plans.loads import seed_tables, initialize_warehouse
from scopeline.plans.merges import merge_emissions, merge_rules, upsert_companies
from scopeline.sources.records import validate_archive
from scopeline.sources.versions import read_published
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import (
    COMPANY,
    CSV_LINE,
    DISCLOSURE_FEED,
    RISK_MATRIX,
    SCOPE_EMISSIONS,
    UNIT_FACTOR,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def _make_archive(spark, table, lines):
    return make_df(
        spark,
        CSV_LINE,
        [(1, table.name, line_no, line) for line_no, line in enumerate(lines, start=1)],
    )


def test_merge_emissions_is_idempotent_with_stable_ids(spark, tmp_path):
    existing_rows = [
        (10, "A", 2023, 1, 1.0),
        (11, "A", 2023, 1, 2.0),
        (5, "A", 2023, 2, 4.0),
        (6, None, 0, 9, 8.0),
    ]
    existing_rows += [(7, "A", 2020, 1, 3.0)]
    warehouse = initialize_warehouse(
        Warehouse(spark, str(tmp_path)),
        {"scope_emissions": make_df(spark, SCOPE_EMISSIONS, existing_rows)},
    )
    lines = [
        "ticker,reporting_year,scope,co2e_mt_million",
        "A,2023,1,7",
        "B,2024,3,1",
        "B,2024,3,1",
        ",2024,3,1",
    ]
    validated = validate_archive(
        _make_archive(spark, SCOPE_EMISSIONS, lines), SCOPE_EMISSIONS, merge_rules()
    )
    expected_rows = [
        *existing_rows[2:],
        (12, "A", 2023, 1, 7.0),
        (13, "B", 2024, 3, 1.0),
        (14, "B", 2024, 3, 1.0),
    ]

    for new_group_action in ("inserted", "replaced"):
        actions = collect_tuples(
            merge_emissions(warehouse, validated), "reporting_year", "scope", "action"
        )
        kept_actions = [(2023, 2, "kept"), (0, 9, "kept"), (2020, 1, "kept")]
        assert_same_rows(
            actions, [*kept_actions, (2023, 1, "replaced"), (2024, 3, new_group_action)]
        )
        assert_same_rows(
            [row[:5] for row in collect_tuples(warehouse.read(SCOPE_EMISSIONS))],
            expected_rows,
        )
        assert_same_rows(
            [
                row[:5]
                for row in collect_tuples(
                    spark.table(warehouse.sql_name("scope_emissions"))
                )
            ],
            expected_rows,
        )
    rewritten_partitions = sorted(
        path.name for path in tmp_path.glob("scope_emissions/*-years/year=*")
    )
    assert rewritten_partitions == ["year=2023", "year=2024"]
    assert collect_tuples(
        warehouse.read_quarantine(SCOPE_EMISSIONS), "line_no", "reason"
    ) == [(5, "no_ticker")]


def test_upsert_companies_is_idempotent(spark, tmp_path):
    existing_rows = [
        {
            "ticker": t,
            "name": "Old",
            "hq_city": "Town",
            "sbti_validated": 0,
            "public_listed": 1,
        }
        for t in "ABC"
    ]
    warehouse = seed_tables(
        Warehouse(spark, str(tmp_path)),
        {"company": make_df(spark, COMPANY, existing_rows)},
    )
    lines = [
        "ticker,name,hq_city",
        "A,Old,Town",
        "B,Old,",
        "D,New,Port",
        "D,Newer,Port",
    ]
    validated = validate_archive(_make_archive(spark, COMPANY, lines), COMPANY)

    first_actions = collect_tuples(
        upsert_companies(warehouse, validated).orderBy("ticker"), "action"
    )
    second_actions = collect_tuples(
        upsert_companies(warehouse, validated).orderBy("ticker"), "action"
    )
    assert first_actions == [("unchanged",), ("updated",), ("kept",), ("inserted",)]
    assert second_actions == [("unchanged",), ("unchanged",), ("kept",), ("unchanged",)]
    cities = collect_tuples(warehouse.read(COMPANY), "ticker", "hq_city")
    assert_same_rows(cities, [("A", "Town"), ("B", None), ("C", "Town"), ("D", "Port")])
    assert collect_tuples(warehouse.read_quarantine(COMPANY), "line") == [
        ("D,Newer,Port",)
    ]


def _make_feed(spark):
    def filing(disclosure_id, facility_id, amount, unit, day, withdrawn=False):
        filed_at = datetime(2024, 1, day, tzinfo=UTC)
        return (
            disclosure_id,
            "p",
            "A",
            facility_id,
            2023,
            3,
            amount,
            unit,
            " third-PARTY",
            withdrawn,
            filed_at,
            filed_at,
        )

    restated = [
        filing(9, 1, 1.0, "Mt", 1),
        filing(2, 1, 3000.0, " kt", 2),
        *[filing(3, 1, 5.0, "mt", 3)] * 2,
    ]
    withdrawn = [
        filing(4, 2, 1.0, "Mt", 1),
        filing(5, 2, None, None, 1, withdrawn=True),
    ]
    rows = [
        *restated,
        *withdrawn,
        filing(6, 3, 2.0, "Mt", 1),
        filing(7, None, 2.0, "Mt", 1),
    ]
    return make_df(spark, DISCLOSURE_FEED, rows), make_df(
        spark, UNIT_FACTOR, [("Mt", 1.0), ("kt", 0.001)]
    )


def test_ingest_records_lineage_from_facts_to_disclosures(spark, tmp_path):
    assert_same_rows(
        ingest_disclosures(*_make_feed(spark), str(tmp_path)),
        [("A", 2023, 3, 2, 5.0, 1)],
    )
    current_df = read_published(spark, f"{tmp_path}/standing_disclosures")
    assert_same_rows(
        collect_tuples(current_df, "facility_id", "disclosure_id"), [(1, 2), (3, 6)]
    )
    quarantined_df = read_published(spark, f"{tmp_path}/quarantine/disclosure_feed")
    assert_same_rows(
        collect_tuples(quarantined_df, "disclosure_id", "reason"),
        [(3, "unknown_unit"), (7, "no_facility")],
    )


def test_unknown_units_are_counted_once_per_disclosure(spark, tmp_path):
    convert_units(*_make_feed(spark), str(tmp_path))
    assert collect_tuples(read_published(spark, f"{tmp_path}/unknown_units")) == [
        ("mt", 1)
    ]


def test_conform_risks_is_idempotent(spark, tmp_path):
    risks_df = make_df(
        spark,
        RISK_MATRIX,
        [(1, "A", 2023, "s", " Operational"), (2, "A", 2023, "s", "weather")],
    )
    conform_risks(risks_df, str(tmp_path))
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/quarantine/unknown_risk_types"), "risk_type"
    ) == [("weather",)]
    rerun_df = conform_risks(
        read_published(spark, f"{tmp_path}/conformed_risks"), str(tmp_path)
    )
    assert collect_tuples(rerun_df) == [(1, "op", "op", "valid")]
