"""Hand-calculated expected results for edge cases where similar reports must differ."""

import pytest

from scopeline.analytics import grids, risks, scores, shares
from scopeline.analytics.master import master_table
from scopeline.analytics.opportunities import quantify_register
from scopeline.analytics.suppliers import supplier_engagement_watchlist
from scopeline.errors import ContractViolation
from scopeline.quality.gate import enforce_contract
from scopeline.quality.integrity import constraint_report
from scopeline.sources.literals import literal_table
from scopeline.tables import (
    COMPANY,
    PILLAR_SCORE,
    RISK_CELLS,
    RISK_MATRIX,
    RISK_REGISTER,
    SASB_WEIGHTS,
    SCOPE_EMISSIONS,
    SUPPLIER_AUDIT,
)
from tests.support import assert_same_rows, make_df, make_df_with_ids, collect_tuples

# Per ticker: the (scope, amount) input rows, then the expected (total, share) in the master table, the
# share view and the latest-year breakdown. An empty tuple means the ticker has no row in that report.
SHARE_CASES = {
    "FULL": ([(1, 1), (2, 1), (3, 6)], (8.0, 75.0), (8.0, 75.0), (8.0, 75.0)),
    "NO2": ([(1, 3), (3, 7)], (None, None), (10.0, 70.0), (10.0, 70.0)),
    "NO3": ([(1, 1), (2, 3)], (None, None), (4.0, 0.0), (4.0, None)),
    "ZERO": ([(1, 0), (2, 0), (3, 0)], (0.0, None), (0.0, None), (0.0, None)),
    "OLD": ([(1, 1), (2, 1), (3, 2)], (4.0, 50.0), (4.0, 50.0), ()),
    "SILENT": ([], (None, None), (), ()),
    "ORPHAN": ([(3, 4)], (), (4.0, 100.0), (4.0, 100.0)),
    "SCOPE4": ([(1, 1), (2, 1), (3, 2), (4, 4)], (4.0, 50.0), (8.0, 25.0), (8.0, 25.0)),
    "TWICE": ([(1, 1), (2, 1), (3, 3), (3, 3)], (8.0, 75.0), (8.0, 75.0), (None, None)),
    "HALFWAY": ([(1, 14), (2, 1), (3, 1)], (16.0, 6.3), (16.0, 6.25), (16.0, 6.25)),
}


@pytest.fixture(scope="module")
def emissions(spark):
    rows = [
        (t, 2022 if t == "OLD" else 2023, *row)
        for t, case in SHARE_CASES.items()
        for row in case[0]
    ]
    return make_df_with_ids(spark, SCOPE_EMISSIONS, rows)


def _expected_shares(report_index: int):
    return [
        (ticker, *case[report_index])
        for ticker, case in SHARE_CASES.items()
        if case[report_index]
    ]


def test_master_share_requires_all_three_scopes(spark, emissions):
    company_df = make_df(
        spark,
        COMPANY,
        [(ticker, "name") for ticker in SHARE_CASES if ticker != "ORPHAN"],
    )
    master_df = master_table(
        company_df,
        emissions,
        make_df(spark, PILLAR_SCORE, []),
        make_df(spark, SUPPLIER_AUDIT, []),
    )
    assert_same_rows(
        collect_tuples(master_df, "ticker", "total_co2e", "scope3_pct"),
        _expected_shares(1),
    )


def test_yearly_share_uses_available_scopes(emissions):
    assert_same_rows(
        collect_tuples(shares.scope3_share(emissions), "ticker", "total", "scope3_pct"),
        _expected_shares(2),
    )


def test_breakdown_rejects_duplicates_and_sorts_null_shares_last(emissions):
    breakdown = collect_tuples(
        shares.latest_scope_breakdown(emissions), "ticker", "total", "scope3_pct"
    )
    assert_same_rows(breakdown, _expected_shares(3))
    assert [row[0] for row in breakdown] == [
        "ORPHAN",
        "FULL",
        "NO2",
        "SCOPE4",
        "HALFWAY",
        "NO3",
        "TWICE",
        "ZERO",
    ]
    with pytest.raises(ContractViolation) as exc_info:
        shares.latest_scope_breakdown(emissions, strict=True)
    assert exc_info.value.violations == 1


def test_report_lines_are_padded_without_truncation(emissions):
    lines = dict(collect_tuples(shares.scope3_ranking(emissions), "position", "line"))
    assert (lines[1], lines[2], lines[6], lines[8]) == (
        "  ORPHAN 100.0%",
        "  FULL    75.0%",
        "  HALFWAY   6.3%",
        None,
    )


def test_mean_of_shares_differs_from_share_of_sums(spark):
    emissions_df = make_df_with_ids(
        spark,
        SCOPE_EMISSIONS,
        [("BIG", 2023, 3, 1990), ("SMALL", 2023, 1, 5), ("SMALL", 2023, 3, 5)],
    )
    assert collect_tuples(shares.cluster_scope3_average(emissions_df)) == [
        (2023, 2, 0, 75.0)
    ]
    assert collect_tuples(
        shares.cluster_footprint(emissions_df), "scope3_pct", "total_text"
    ) == [(99.75, "2,000.00")]


def test_concentration_curve_sorts_by_full_precision_tonnage_then_ticker(spark):
    amounts = [("B", 1000.000000001), ("A", 1000.000000001), ("C", 1000.000000004)]
    emissions_df = make_df_with_ids(
        spark,
        SCOPE_EMISSIONS,
        [(ticker, 2023, 3, amount) for ticker, amount in amounts],
    )
    curve_df = shares.scope3_concentration_curve(emissions_df)
    assert_same_rows(
        collect_tuples(curve_df, "position", "ticker"), [(1, "C"), (2, "A"), (3, "B")]
    )


def test_master_join_fans_out_and_keeps_only_emission_years(spark, emissions):
    scores_df = make_df_with_ids(
        spark, PILLAR_SCORE, [("FULL", 2023, 1, 1, 1, score) for score in (10, 20)]
    )
    audits_df = make_df_with_ids(
        spark,
        SUPPLIER_AUDIT,
        [("FULL", 2023, 80), ("FULL", 2023, 90), ("FULL", 2021, 70)],
    )
    master_df = master_table(
        make_df(spark, COMPANY, [("FULL", "name")]), emissions, scores_df, audits_df
    )
    expected = [(2023, score, rate) for score in (10.0, 20.0) for rate in (80.0, 90.0)]
    assert_same_rows(
        collect_tuples(
            master_df, "reporting_year", "composite", "supplier_compliance_pct"
        ),
        expected,
    )


def test_composite_check_compares_stored_and_recomputed_scores(spark):
    scores_df = make_df_with_ids(
        spark,
        PILLAR_SCORE,
        [("A", 2023, 70, 61, 50, stored) for stored in (61.9, 62.0, None)],
    )
    actual = collect_tuples(
        scores.composite_check(scores_df), "composite", "composite_check", "disagrees"
    )
    assert_same_rows(
        actual, [(61.9, 61.85, False), (62.0, 61.85, True), (None, 61.85, None)]
    )
    incomplete_weights = scores.get_pillar_weights(
        make_df(spark, SASB_WEIGHTS, [("E", 0.5), ("S", 0.5)])
    )
    assert set(
        collect_tuples(
            scores.composite_check(scores_df, incomplete_weights), "composite_check"
        )
    ) == {(None,)}


def test_watchlist_requires_strict_changes_between_consecutive_years(spark):
    # Per ticker: (year, Scope 3, pass rate), with the earlier year first.
    histories = {
        "WORSE": [(2022, 1, 90), (2023, 2, 80)],
        "CORRECTED": [(2022, 1, 90), (2023, 1, 80), (2023, 1, None)],
        "FLAT": [(2022, 2, 90), (2023, 2, 80)],
        "GAP": [(2021, 1, 90), (2023, 2, 80)],
    }
    rows = [
        (ticker, *record) for ticker, history in histories.items() for record in history
    ]
    emissions_df = make_df_with_ids(
        spark,
        SCOPE_EMISSIONS,
        [(ticker, year, 3, amount) for ticker, year, amount, _ in rows],
    )
    audits_df = make_df_with_ids(
        spark,
        SUPPLIER_AUDIT,
        [(ticker, year, rate, 10, 4) for ticker, year, _, rate in rows],
    )
    company_df = make_df(spark, COMPANY, [(ticker, "name") for ticker in histories])
    watchlist_df = supplier_engagement_watchlist(company_df, emissions_df, audits_df)
    assert collect_tuples(watchlist_df) == [
        ("WORSE", 2023, "name", 2.0, 1.0, 80.0, 90.0, 4)
    ]


def test_enforce_contract_reports_first_violated_rule(spark):
    emissions_df = make_df_with_ids(
        spark,
        SCOPE_EMISSIONS,
        [("A", year, 1, 1) for year in (2014, 2015, 2030, 2031)] + [("A", 2020, 0, 1)],
    )
    for df, rule, count in (
        (emissions_df, "scope", 1),
        (emissions_df.filter("scope = 1"), "year", 2),
    ):
        with pytest.raises(ContractViolation) as exc_info:
            enforce_contract(df)
        assert (exc_info.value.rule, exc_info.value.violations) == (rule, count)
    assert enforce_contract(emissions_df, enabled=False) is emissions_df
    enforce_contract(emissions_df.filter("scope = 1"), years=(2014, 2031))


def test_constraints_detect_nulls_and_duplicate_keys(spark):
    company_df = make_df(
        spark, COMPANY, [("A", "x"), ("A", None), ("A", None), (None, "y"), ("a", "z")]
    )
    violations = collect_tuples(
        constraint_report({"company": company_df}), "rule", "column_name", "violations"
    )
    assert_same_rows(
        violations,
        [("unique", "ticker", 2), ("not_null", "ticker", 1), ("not_null", "name", 2)],
    )


@pytest.fixture(scope="module")
def assessed(spark):
    ratings = [("A", 4, 4), ("A", 3, 6), ("B", 5, 5), (None, 4, 5), ("B", 5, None)]
    return make_df_with_ids(
        spark,
        RISK_MATRIX,
        [(ticker, 2023, "s", "env", *rating) for ticker, *rating in ratings],
    )


def test_hotspots_include_threshold_and_sort_by_score_descending(assessed):
    assert collect_tuples(risks.top_hotspots(assessed), "ticker", "inherent_score") == [
        ("B", 25),
        (None, 20),
        ("A", 18),
    ]
    assert risks.top_hotspots(assessed, threshold=16).count() == 4


def test_risk_filters_are_optional(spark, assessed):
    def get_risk_ids(**filters):
        return sorted(
            row.risk_id for row in risks.filter_risks(assessed, **filters).collect()
        )

    assert get_risk_ids() == [1, 2, 3, 4, 5]
    assert get_risk_ids(min_score=20) == [3, 4]
    assert get_risk_ids(tickers=["B", "B"]) == [3, 5]
    assert get_risk_ids(tickers=[]) == []
    assert get_risk_ids(
        tickers=make_df(spark, "ticker string", [("A",), ("A",), (None,)]), min_score=17
    ) == [2]


def test_heatmap_rejects_grid_with_duplicate_cell(spark):
    rows = [
        (1, 1, "Fill & Pack", "Carbon", 4, 5),
        (1, 2, "fill pack", "Carbon", 5, 5),
        (1, 3, "fill pack", "Social", 1, 2),
    ]
    cells_df = make_df(
        spark,
        RISK_CELLS,
        [
            *rows,
            (0, 1, "fill pack", "Social", 4, 5),
            (0, 2, "fill pack", "Social", 4, 5),
        ],
    )
    heatmap_df = grids.risk_heatmap(cells_df, ["Fill & Pack", "fill pack"])
    assert heatmap_df.columns == ["grid_id", "risk_type", "fill_pack", "fill_pack_2"]
    assert_same_rows(heatmap_df, [(1, "Carbon", 20, 25), (1, "Social", None, 2)])
    with pytest.raises(ContractViolation):
        grids.risk_heatmap(cells_df, strict=True)
    assert collect_tuples(
        grids.cluster_hotspots(cells_df), "grid_id", "inherent_score"
    ) == [(0, 20), (0, 20), (1, 25), (1, 20)]


def test_quantify_register_extracts_values_from_free_text(spark):
    expected = [
        ("−17% waste", 17.0, None, None),
        ("5–9% or $750K", 9.0, 0.75, 0.75),
        ("$1.5–2B, then $3M", None, 1500.0, 2000.0),
        ("€4M or $5m", None, None, None),
        (None, None, None, None),
    ]
    register_df = literal_table(
        spark,
        RISK_REGISTER,
        [{"entry_id": 1, "quantified_value": row[0]} for row in expected],
    )
    assert (
        collect_tuples(
            quantify_register(register_df),
            "quantified_value",
            "pct",
            "usd_m_low",
            "usd_m_high",
        )
        == expected
    )
