"""Small synthetic tables with hand-calculated expected results, covering gaps, ties, nulls and division by zero.

``EXAMPLES`` maps each query name to its expected rows and input tables. Input rows contain the
leading columns of their table, excluding the id, which auto-increments from 1.
"""

from datetime import UTC, date, datetime, timedelta

N = None
EXAMPLES: dict[str, tuple[list[tuple], dict[str, list]]] = {}


def register_example(
    query_name: str, *, gives: list[tuple], **input_tables: list
) -> None:
    EXAMPLES[query_name] = gives, input_tables


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after 2023-01-01."""
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def make_disclosure(
    disclosure_id,
    amount,
    filed_day,
    received_day=N,
    *,
    provider="p",
    site=1,
    year=2022,
    scope=3,
    unit="Mt",
):
    """Build a disclosure row. A null amount marks it as a withdrawal."""
    return (
        disclosure_id,
        provider,
        "A",
        site,
        year,
        scope,
        amount,
        unit,
        N,
        amount is N,
        day(filed_day),
        day(received_day or filed_day),
    )


def make_emissions_series(ticker, scope, amounts_by_year: dict) -> list[tuple]:
    return [(ticker, year, scope, amount) for year, amount in amounts_by_year.items()]


def make_risk(score, ticker="A", year=2023, stage="s", kind="op", residual=N) -> tuple:
    """Build a risk row with a likelihood of 1, so its score equals its impact."""
    return (ticker, year, stage, kind, 1, score, residual)


def file(file_id, dataset, *lines) -> list[tuple]:
    return [
        (file_id, dataset, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


UNITS = [("Mt", 1.0), ("kt", 0.001)]

register_example(
    "emissions_trend",
    scope_emissions=make_emissions_series("A", 1, {2014: 9, 2019: 4, 2020: 2, 2022: 1})
    + [
        ("A", 2020, 1, 3),
        (N, 2020, 1, 3),
        ("A", 2020, 4, 3),
        *make_emissions_series("A", 2, {2020: 0, 2021: 7}),
    ],
    gives=[
        ("A", 1, 2019, 4.0, N, N, 2019, 0.0),
        ("A", 1, 2020, 5.0, 4.0, 25.0, 2019, 25.0),
        ("A", 1, 2022, 1.0, N, N, 2019, -75.0),
        ("A", 2, 2020, 0.0, N, N, 2020, N),
        ("A", 2, 2021, 7.0, 0.0, N, 2020, N),
    ],
)
register_example(
    "compliance_trend",
    supplier_audit=[
        ("A", 2019, 80, 10, 2, 3),
        ("A", 2020, 1, 1, 1, 1),
        ("A", 2020, 105, 0, 0, N),
    ]
    + [("A", 2022, 50, 4, N, 1), (N, 2020, 50)],
    gives=[
        ("A", 2019, 80.0, N, 20.0, 150.0),
        ("A", 2020, 105.0, 25.0, N, N),
        ("A", 2022, 50.0, N, N, N),
    ],
)
register_example(
    "hotspot_concentration",
    risk_matrix=[
        make_risk(5, stage="d", residual=0),
        make_risk(5, N, stage="d"),
        make_risk(4, stage="c"),
        make_risk(4, stage="b"),
    ]
    + [make_risk(2, stage="a"), make_risk(N)],
    gives=[
        (2023, "inherent", 1, "d", "op", 10, 50.0, 50.0),
        (2023, "inherent", 2, "b", "op", 4, 20.0, 70.0),
        (2023, "inherent", 3, "c", "op", 4, 20.0, 90.0),
        (2023, "residual", 1, "d", "op", 0, N, N),
    ],
)
register_example(
    "risk_opportunities",
    risk_matrix=[make_risk(18), make_risk(17), make_risk(25, N)],
    opportunity=[
        ("other", 1, "x"),
        (N, 1, "x"),
        ("A", 2, "lesser"),
        ("A", N, "unlinked"),
        ("A", 9, "unknown"),
    ],
    gives=[
        (1, "A", 2023, "s", "op", 18, 1, "x", N, N, N, N, N),
        (1, "A", 2023, "s", "op", 18, 2, "x", N, N, N, N, N),
        (3, N, 2023, "s", "op", 25, N, N, N, N, N, N, N),
    ],
)
register_example(
    "target_coverage",
    company=[
        ("A", "a", N, N, "01", 1),
        ("B", "b", N, N, "01", 2),
        ("C", "c", N, N, "1", N),
        ("D", "d", N, N, N, 1),
    ],
    gives=[
        ("all", N, 4, 2, 50.0),
        ("industry", "01", 2, 1, 50.0),
        ("industry", "1", 1, 0, 0.0),
    ]
    + [("industry", N, 1, 1, 100.0)],
)
register_example(
    "domain_report",
    company=[("A", "a", N, N, N, 2, N, N, N)],
    pillar_score=[
        ("A", 2023, 0, 100, 100.5, N, N, "third-party"),
        ("A", 2023, -1, N, 50, N, N, "Synthesized"),
    ],
    risk_matrix=[make_risk(6, kind=""), make_risk(5, kind=" env")],
    opportunity=[("A", 1, "x", "High", N, N, "sbti")],
    gives=[
        ("company", "sbti_validated", 1, 0, 1),
        ("company", "public_listed", 1, 1, 0),
        ("pillar_score", "pillar_e", 2, 0, 1),
        ("pillar_score", "pillar_s", 2, 1, 0),
        ("pillar_score", "pillar_g", 2, 0, 1),
        ("pillar_score", "assurance", 2, 0, 1),
        ("scope_emissions", "third_party_verified", 0, 0, 0),
        ("supplier_audit", "pass_rate_pct", 0, 0, 0),
        ("risk_matrix", "likelihood", 2, 0, 0),
        ("risk_matrix", "impact", 2, 0, 1),
        ("risk_matrix", "risk_type", 2, 0, 2),
        ("opportunity", "impact_class", 1, 0, 0),
        ("opportunity", "framework_alignment", 1, 0, 1),
    ],
)
register_example(
    "orphan_references",
    company=[("A", "a")],
    supplier_audit=[("A", 2023), (N, 2023), ("a", 2023), ("", 2023)],
    risk_matrix=[make_risk(1)],
    opportunity=[("A ", 70, "x"), (N, 1, "y"), ("A", N, "z")],
    gives=[("supplier_audit", "ticker", 3, "a"), ("supplier_audit", "ticker", 4, "")]
    + [("opportunity", "ticker", 1, "A "), ("opportunity", "risk_id", 1, "70")],
)
register_example(
    "risk_heatmap_cells",
    risk_cells=[
        (1, 1, "a", "x", 3, 5),
        (1, 2, "B", "x", 6, 5),
        (1, 3, "a", "y", 1, -1),
        (1, 4, N, "z", 5, 5),
    ]
    + [(2, 1, "a", "x", 1, 1), (2, 2, "a", "x", 1, 1)],
    gives=[(1, "x", "B", 0, 0, 30, 1.0, True), (1, "x", "a", 0, 1, 15, 0.6, True)]
    + [(1, "y", "B", 1, 0, N, N, N), (1, "y", "a", 1, 1, -1, 0.0, False)],
)
register_example(
    "risk_grid_preview",
    risk_cells=[
        *((1, row_number, "s", "x", 2, 3) for row_number in range(12, 0, -1)),
        (2, 50, N, N, 4, N, "text"),
    ],
    gives=[
        *((1, row_number, "s", "x", 2, 3, 6, N, 12) for row_number in range(1, 11)),
        (2, 50, N, N, 4, N, N, "text", 1),
    ],
)
register_example(
    "csv_infer_schema",
    csv_line=file(
        1,
        "company",
        'a,"b",c,',
        " 12345678901234567890 ,1,1,",
        '-1,2e3,NaN,""',
        "x,x",
        'x,x,x,"x',
    )
    + file(2, "company", '"broken', "1"),
    gives=[
        ("company", 1, 1, "a", "integer", 2, 0),
        ("company", 1, 2, "b", "double", 2, 0),
    ]
    + [("company", 1, 3, "c", "string", 2, 0), ("company", 1, 4, N, "unknown", 0, 2)],
)
register_example(
    "emission_outliers",
    scope_emissions=make_emissions_series(
        "A", 1, {2018: 0, 2019: 1, 2020: 8, 2021: 12, 2022: 60}
    )
    + make_emissions_series("on the limits", 1, {2020: 2, 2021: 10, 2022: 50})
    + make_emissions_series("too short", 1, {2020: 1, 2021: 1000}),
    gives=[
        ("A", 1, 2019, 1.0, 10.0, 0.1, "low"),
        ("A", 1, 2022, 60.0, 10.0, 6.0, "high"),
    ],
)
register_example(
    "emissions_trajectory_fit",
    scope_emissions=make_emissions_series(
        "A", 1, {2024: 64, 2025: 32, 2027: 8, 2028: -1}
    )
    + make_emissions_series("A", 2, {2024: 1, 2025: 2}),
    gives=[("A", 1, 3, 2027, 0.5, 1.0)],
)
register_example(
    "footprint_change_bridge",
    scope_emissions=make_emissions_series("A", 1, {2020: 4, 2021: 3, 2023: 9})
    + [
        ("gone", 2020, 1, 5),
        ("new", 2021, 1, 7),
        *make_emissions_series("A", 2, {2020: 0, 2021: 1}),
    ],
    gives=[
        (1, 2021, 1, 4.0, 3.0, 7.0, 5.0, -25.0),
        (2, 2021, 1, 0.0, 1.0, 0.0, 0.0, N),
    ],
)
register_example(
    "target_cohort_progress",
    company=[
        ("A", "a", N, N, N, 1),
        ("B", "b", N, N, N, 1),
        ("C", "c"),
        ("late", "l", N, N, N, 1),
    ],
    scope_emissions=make_emissions_series("A", 1, {2019: 6, 2023: 3})
    + make_emissions_series("B", 1, {2019: 4, 2023: 4})
    + make_emissions_series("C", 3, {2019: 0, 2023: 1})
    + make_emissions_series("late", 1, {2020: 9, 2023: 1}),
    gives=[(True, 1, 2, 1, 10.0, 7.0, -30.0), (False, 3, 1, 0, 0.0, 1.0, N)],
)
register_example(
    "emissions_rollup",
    company=[("A", "a", N, N, "01"), ("B", "b", N, N, N)],
    scope_emissions=[("A", 2023, 1, 1, N, 1), ("A", 2023, 3, 3), ("B", 2023, 2, 0)]
    + [("a", 2023, 1, 9), ("A", 2023, 4, 9)],
    gives=[
        ("year", 2023, N, N, 2, 1.0, 0.0, 3.0, 4.0, 25.0),
        ("state", 2023, N, N, 2, 1.0, 0.0, 3.0, 4.0, 25.0),
        ("industry", 2023, N, "01", 1, 1.0, 0.0, 3.0, 4.0, 25.0),
        ("industry", 2023, N, N, 1, 0.0, 0.0, 0.0, 0.0, N),
    ],
)
register_example(
    "emission_intensity",
    company=[
        ("A", "a", N, N, N, N, 1, 2),
        ("B", "b", N, N, N, N, 3, 0),
        ("C", "c", N, N, N, N, -1),
        ("D", "d"),
    ],
    scope_emissions=[
        *((ticker, 2023, scope, 1) for ticker in "ABC" for scope in (1, 2, 3, 4)),
        ("D", 2023, 1, 1),
    ],
    gives=[
        ("A", N, 3.0, 3000.0, 1.5e6, 2000.0),
        ("B", N, 3.0, 1000.0, N, 2000.0),
        ("C", N, 3.0, N, N, 2000.0),
    ],
)
register_example(
    "footprint_as_known",
    # Q2 starts at day offset 90, Q3 at 181 and Q4 at 273.
    disclosure_feed=[
        make_disclosure(1, 5, 10),
        make_disclosure(2, 7000, 20, 90, unit=" kt"),
        make_disclosure(3, 9, 15, 200),
    ]
    + [
        make_disclosure(4, N, 280),
        *[make_disclosure(5, 1, 290, site=2)] * 2,
        make_disclosure(6, 1, 400, unit="mt"),
    ],
    unit_factor=UNITS,
    gives=[
        (f"2023Q{quarter}", 2022, 3, 1, total)
        for quarter, total in ((1, 5.0), (2, 7.0), (3, 7.0), (4, 1.0))
    ],
)
register_example(
    "provider_disagreement",
    disclosure_feed=[
        make_disclosure(1, 9, 1),
        make_disclosure(2, 4, 1),
        make_disclosure(3, 5000, 1, provider="q", unit="kt"),
    ]
    + [make_disclosure(4, 1, 1, provider="r"), make_disclosure(5, N, 2, provider="r")]
    + [
        make_disclosure(6, 100, 1, site=2),
        make_disclosure(7, 104, 1, provider="q", site=2),
    ],
    unit_factor=UNITS,
    gives=[("A", 1, 2022, 3, 2, 4.0, 5.0, 25.0)],
)
register_example(
    "restatement_history",
    disclosure_feed=[
        make_disclosure(8, 2, 1),
        make_disclosure(7, 1, 1),
        make_disclosure(7, 1, 1),
        make_disclosure(1, N, 5),
    ]
    + [make_disclosure(2, 3, 9, site=2), make_disclosure(3, 3, 9, site=N)],
    gives=[
        (7, "A", 1, 2022, 3, "p", 1.0, "Mt", False, 1, day(1), day(1), False),
        (8, "A", 1, 2022, 3, "p", 2.0, "Mt", False, 2, day(1), day(5), False),
        (1, "A", 1, 2022, 3, "p", N, "Mt", True, 3, day(5), N, False),
        (2, "A", 2, 2022, 3, "p", 3.0, "Mt", False, 1, day(9), N, True),
    ],
)
register_example(
    "peer_benchmark",
    company=[("A", "a"), ("B", "b"), ("C", "c"), ("D", "d", N, N, "01")],
    pillar_score=[
        (ticker, 2023, N, N, N, score)
        for ticker, score in zip("AAABCDZ", (1, 80, N, 80, 50, 30, 99), strict=True)
    ],
    gives=[
        ("A", 2023, N, 80.0, 3, 1, 70.0, 60.0),
        ("B", 2023, N, 80.0, 3, 1, 70.0, 60.0),
    ]
    + [
        ("C", 2023, N, 50.0, 3, 3, 70.0, 60.0),
        ("D", 2023, "01", 30.0, 1, 1, 30.0, 60.0),
    ],
)
register_example(
    "weight_sensitivity",
    pillar_score=[
        ("green", 2023, 100, 0, 0),
        ("even", 2023, 35, 35, 35),
        ("even", 2023, N, 99, 99),
    ]
    + [
        ("lower", 2023, 30, 30, 30),
        ("twin", 2023, 30, 30, 30),
        ("gone", 2022, 99, 99, 99),
    ],
    gives=[
        ("green", 40.0, 1, 1, 4),
        ("even", 35.0, 2, 1, 2),
        ("lower", 30.0, 3, 2, 3),
        ("twin", 30.0, 3, 2, 3),
    ],
)
register_example(
    "company_scorecard",
    company=[("A", "a"), ("B", "b")],
    scope_emissions=[("A", 2023, 3, 1), ("A", 2023, 4, 3), ("B", 2022, 3, 1)],
    pillar_score=[
        ("A", 2021, N, N, N, 60),
        ("A", 2021, N, N, N, 70),
        ("B", 2021, N, N, N, 50),
        ("B", 2021),
    ],
    supplier_audit=[("A", 2020, 10), ("B", 2024, 90)],
    risk_matrix=[make_risk(20), make_risk(N), make_risk(25, year=2022)],
    opportunity=[
        ("B", 1, "x", N, 2),
        ("B", 1, "x", N, 3),
        ("A", 2, "y", N, 9),
        ("A", 3, "z", N, 9),
    ],
    gives=[
        ("A", "a", 4.0, 25.0, 70.0, N, 2, 1, 5.0),
        ("B", "b", N, N, N, 90.0, 0, 0, N),
    ],
)
register_example(
    "metric_correlations",
    pillar_score=[
        (ticker, 2023, N, N, N, score)
        for ticker, score in zip("AABC", (0, 2, 2, 3), strict=True)
    ],
    supplier_audit=[("A", 2023, 10), ("B", 2023, 30), ("C", 2023, 20), (N, 2023, 99)],
    risk_matrix=[make_risk(4, "A"), make_risk(4, "B")],
    scope_emissions=[("A", 2023, 3, 0)],
    gives=[
        (2023, "composite", "pass_rate", 3, 0.5),
        (2023, "composite", "inherent_risk", 2, N),
    ]
    + [(2023, "inherent_risk", "pass_rate", 2, N)],
)
register_example(
    "company_top_risks",
    risk_matrix=[
        make_risk(2),
        make_risk(2),
        make_risk(2, stage="a"),
        make_risk(4),
        make_risk(N),
        make_risk(9, N),
        make_risk(0, "B"),
    ],
    gives=[("A", 2023, 1, 4, "s", "op", 4, 40.0), ("A", 2023, 2, 3, "a", "op", 2, 20.0)]
    + [("A", 2023, 3, 1, "s", "op", 2, 20.0), ("B", 2023, 1, 7, "s", "op", 0, N)],
)
register_example(
    "likelihood_impact_matrix",
    risk_matrix=[
        make_risk(2),
        make_risk(2),
        make_risk(2, N),
        make_risk(6),
        make_risk(N),
    ],
    gives=[(2023, 1, 2, 3, 1, False)]
    + [
        (2023, likelihood, impact, 0, 0, likelihood + impact >= 9)
        for likelihood in range(1, 6)
        for impact in range(1, 6)
        if (likelihood, impact) != (1, 2)
    ],
)
register_example(
    "stage_risk_profile",
    risk_matrix=[
        make_risk(20, residual=25),
        make_risk(10, N),
        make_risk(N, residual=1),
        make_risk(10, stage="t"),
    ]
    + [make_risk(0, year=2022, residual=0)],
    gives=[
        (2023, "s", 2, 1, 30, 75.0, 1, -25.0),
        (2023, "t", 1, 0, 10, 25.0, 0, N),
        (2022, "s", 1, 0, 0, N, 1, N),
    ],
)
register_example(
    "compound_hotspots",
    risk_matrix=[
        make_risk(20),
        make_risk(25),
        make_risk(18, kind="env"),
        make_risk(20, kind="Op"),
        make_risk(17, kind="gov"),
    ]
    + [make_risk(25, "B"), make_risk(25, "B"), make_risk(25, "B", kind="env")],
    gives=[("A", 2023, "s", 3, "Op,env,op", 63)],
)
register_example(
    "hotspot_streaks",
    risk_matrix=[
        make_risk(20, year=2017),
        make_risk(25, year=2018),
        make_risk(1, year=2018),
        make_risk(18, year=2020),
    ]
    + [make_risk(N, year=2021), make_risk(19, year=2022)],
    gives=[
        ("A", "s", "op", 2017, 2018, 2, 25, False),
        ("A", "s", "op", 2020, 2020, 1, 18, False),
    ]
    + [("A", "s", "op", 2022, 2022, 1, 19, True)],
)
register_example(
    "top_opportunities",
    risk_matrix=[
        make_risk(20),
        make_risk(25, year=2022),
        make_risk(20, "B"),
        make_risk(20, N),
    ],
    opportunity=[
        (N, risk_id, "x", N, value)
        for risk_id, value in ((1, 2), (1, 2), (1, 2), (1, 5), (2, 9), (3, 0), (4, 9))
    ],
    gives=[
        ("A", 1, 4, 1, "s", "op", 20, "x", 5.0, N),
        ("A", 2, 1, 1, "s", "op", 20, "x", 2.0, N),
    ]
    + [("A", 3, 2, 1, "s", "op", 20, "x", 2.0, N)],
)
register_example(
    "opportunity_portfolio",
    opportunity=[(N, 1, "x", "High", 5, 10), (N, N, "x", "High", -1, 20), (N, 1, "x")],
    gives=[
        *((level, N, "High", 2, 1, 2, 4.0, 15.0) for level in ("both", "class")),
        *((level, N, N, 1, 1, 0, N, N) for level in ("both", "class")),
        *((level, N, N, 3, 1, 2, 4.0, 15.0) for level in ("owner", "all")),
    ],
)
register_example(
    "ticker_repairs",
    company=[("AB", "one"), ("CD", "two"), ("cd", "three")],
    supplier_audit=[(ticker, 2023) for ticker in (" ab", " ab", "Cd", "ZZ", "AB", N)],
    gives=[
        ("supplier_audit", *correction)
        for correction in ((" ab", 2, 1, "AB"), ("Cd", 1, 2, N), ("ZZ", 1, 0, N))
    ],
)
register_example(
    "repeated_grains",
    scope_emissions=[
        (N, 2023, 1, 5),
        (N, 2023, 2, 5),
        (N, 2023, 1, 5),
        (N, 2023, 1, 6),
    ],
    risk_matrix=[make_risk(N), make_risk(N), make_risk(N, "a")],
    gives=[
        ("scope_emissions", N, 2023, 1, N, N, 3, 2, 1, 4),
        ("risk_matrix", "A", 2023, N, "s", "op", 2, 1, 1, 2),
    ],
)
register_example(
    "assurance_tagging",
    pillar_score=[
        ("A", 2023, N, N, N, N, N, assurance)
        for assurance in (" THIRD-party", "  ", N, "audited")
    ],
    disclosure_feed=[
        make_disclosure(1, 5, 1, year=N),
        make_disclosure(1, 5, 1, year=N),
        make_disclosure(2, N, 1),
    ],
    gives=[
        ("pillar_score", N, 2023, "Third-party", 1, 25.0),
        ("pillar_score", N, 2023, "Untagged", 2, 50.0),
    ]
    + [
        ("pillar_score", N, 2023, "Other", 1, 25.0),
        ("disclosure_feed", "p", N, "Untagged", 1, 100.0),
    ],
)
register_example(
    "master_dropped_rows",
    company=[("A", "a")],
    scope_emissions=[(N, 2023, 4, 1), ("a", 2023, 4, 1), ("A", 2023, 4, 1)],
    pillar_score=[("A", 2023), ("A", 2023), ("A", 2022)],
    gives=[
        ("scope_emissions", 2023, "no_ticker", 1, 0),
        ("scope_emissions", 2023, "no_company", 1, 1),
        ("scope_emissions", 2023, "other_scope", 1, 1),
        ("pillar_score", 2023, "used", 2, 1),
        ("pillar_score", 2022, "no_emissions_year", 1, 1),
    ],
)
register_example(
    "reporting_gaps",
    company=[("A", "a")],
    scope_emissions=[("A", year, 1, 0) for year in (2016, 2020, 2023)]
    + [("A", year, 2, 1) for year in range(2020, 2024)]
    + [("A", year, 3, 1) for year in range(2019, 2024)],
    gives=[
        ("A", 2019, 1, 2016),
        ("A", 2021, 1, 2020),
        ("A", 2022, 1, 2020),
        ("A", 2019, 2, N),
    ],
)
register_example(
    "scope3_share_reconciliation",
    # Each digit in a ticker is the scope of one of its emissions rows.
    scope_emissions=[
        (ticker, 2023, int(scope), 1)
        for ticker in ("123", "12", "1234", "1233")
        for scope in ticker
    ]
    + [("zero", 2023, 3, 0)],
    gives=[
        ("12", 2023, True, False, False, N, 0.0, N),
        ("1234", 2023, False, True, False, 100 / 3, 25.0, 25.0),
    ]
    + [
        ("1233", 2023, False, False, True, 50.0, 50.0, N),
        ("zero", 2023, True, False, False, N, N, N),
    ],
)
register_example(
    "reload_diff",
    supplier_audit=[(N, 2023, 90)] * 3 + [("", 2022, 90), ("A", 2021)],
    pillar_score=[("not delivered", 2023)],
    csv_line=file(
        1,
        "supplier_audit",
        "ticker,reporting_year,pass_rate_pct",
        ",2023,9e1",
        ",2022,90",
        "A,2021,",
        "A,2021,",
    ),
    gives=[
        ("supplier_audit", 2023, 1, 2, 0),
        ("supplier_audit", 2022, 0, 1, 1),
        ("supplier_audit", 2021, 1, 0, 1),
    ],
)
register_example(
    "stream_contract_monitor",
    disclosure_feed=[
        *[make_disclosure(1, 5, 0.5, 1.5, scope=N, unit="mt")] * 2,
        make_disclosure(2, N, 0.75, 2, year=2031, unit=N),
    ]
    + [make_disclosure(3, 5, 1, unit=" kt ")],
    unit_factor=UNITS,
    gives=[
        ("p", date(2023, 1, 1), 2, 1, 1, 1, 1),
        ("p", date(2023, 1, 2), 1, 0, 0, 0, 0),
    ],
)
register_example(
    "stream_filing_completeness",
    disclosure_feed=[
        make_disclosure(1, 5, 2, scope=1),
        make_disclosure(2, 5, 9, scope=2),
        make_disclosure(3, 5, 4, 99, scope=2),
        make_disclosure(4, 5, 3),
    ]
    + [
        make_disclosure(5, N, 20),
        make_disclosure(6, 5, 7, site=2),
        make_disclosure(7, N, 1, site=2, scope=1),
    ],
    gives=[("A", 1, 2022, 3, day(2), day(4)), ("A", 2, 2022, 1, day(7), N)],
)
register_example(
    "stream_hotspot_alerts",
    company=[("A", "Acme", N, "AA")],
    risk_matrix=[
        make_risk(18),
        make_risk(25),
        make_risk(20, "a"),
        make_risk(25, N),
        make_risk(17, kind="env"),
        make_risk(N, kind="gov"),
    ],
    gives=[("A", 2023, "s", "op", "Acme", "AA"), ("a", 2023, "s", "op", N, N)],
)
