"""Test models and estimates against brute-force results, synthetic ground truth and held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopeline.analytics.estimates import (
    reporting_coverage,
    share_quantiles,
    verification_sample,
)
from scopeline.catalog import QUERIES
from scopeline.errors import ConvergenceError
from scopeline.models.consensus import conjugate_gradients, fit_consensus
from scopeline.models.forecast import forecast_hotspots
from scopeline.models.gaps import estimate_residual_scores, estimate_scope3
from scopeline.models.narratives import classify_narratives, narrative_themes
from scopeline.models.peers import peer_clusters
from scopeline.models.suggestions import suggest_opportunities
from scopeline.session import run_concurrently
from scopeline.sources.parquet import read_tables
from scopeline.tables import (
    COMPANY,
    DISCLOSURE_FEED,
    OPPORTUNITY,
    PILLAR_SCORE,
    RISK_MATRIX,
    SCOPE_EMISSIONS,
)
from tests.awkward import write_edge_case_tables
from tests.support import (
    large_input_settings,
    assert_same_rows,
    make_df,
    make_df_with_ids,
    collect_tuples,
)

# Synthetic findings for each risk type, and boilerplate prefixes that are independent of the type.
FINDINGS = {
    "env": ["oily runoff", "solvent in the brook"],
    "gov": ["forged permits"],
    "op": ["jammed conveyor belts"],
}
OPENERS = [
    "Inspectors noticed",
    "Our agent describes",
    "Neighbours allege",
    "Visitors recall",
    "Staff mention",
]


def test_consensus_matches_least_squares_solution(spark):
    rng = random.Random(4)
    ratings = [
        (f"T{n % 9}", 2020 + n % 2, rng.choice("abc"), rng.uniform(40, 90))
        for n in range(50)
    ]
    ratings += [
        ("X", 2020, "x", 50.0),
        ("X", 2020, "y", 60.0),
        ("X", 2020, "y", 60.0),
        ("Y", 2020, "y", 10.0),
    ]
    ratings += [("Z", 2020, "alone", 70.0), ("Z", 2020, "alone", 80.0)]
    ignored = [(None, 2020, "a", 1.0), ("X", 2020, None, 1.0), ("X", 2020, "a", None)]
    keys = sorted({row[:2] for row in ratings})
    sources = sorted({row[2] for row in ratings})
    design = [
        [row[:2] == key for key in keys] + [row[2] == source for source in sources]
        for row in ratings
    ]
    constraints = [
        [0] * len(keys) + [s in component for s in sources]
        for component in ({"a", "b", "c"}, {"x", "y"}, {"alone"})
    ]
    solution = np.linalg.lstsq(
        np.array(design + constraints, float), [row[3] for row in ratings] + [0] * 3
    )[0].tolist()

    rows = [
        (ticker, year, None, None, None, score, source)
        for ticker, year, source, score in ratings + ignored
    ]
    fitted = fit_consensus(make_df_with_ids(spark, PILLAR_SCORE, rows))
    scores = collect_tuples(fitted.scores, "ticker", "reporting_year", "consensus")
    assert_same_rows(scores, [(*key, score) for key, score in zip(keys, solution)])
    assert_same_rows(fitted.offsets, list(zip(sources, solution[len(keys) :])))


def test_consensus_job_count_is_stable_when_adding_a_rater(spark):
    def count_jobs(num_raters):
        rng = random.Random(num_raters)
        job_group = f"{num_raters} raters"
        assignments = [
            (n, rater)
            for n in range(200)
            for rater in rng.sample(range(num_raters), 20)
        ]
        rows = [
            (f"T{n}", 2023, None, None, None, n + rater, f"R{rater}")
            for n, rater in assignments
        ]
        spark.sparkContext.setJobGroup(job_group, job_group)
        offsets = fit_consensus(make_df_with_ids(spark, PILLAR_SCORE, rows)).offsets
        assert_same_rows(
            offsets.withColumn("offset", F.col("offset") + 1000),
            get_expected_offsets(num_raters),
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    def get_expected_offsets(num_raters):
        return [
            (f"R{rater}", 1000 + rater - (num_raters - 1) / 2)
            for rater in range(num_raters)
        ]

    baseline_jobs, extra_rater_jobs = run_concurrently(spark, count_jobs, [64, 65])
    assert abs(extra_rater_jobs - baseline_jobs) <= 4 and extra_rater_jobs < 40


def test_conjugate_gradients_raises_on_non_convergence():
    laplacian = np.array([[1.0, -1.0], [-1.0, 1.0]])
    assert conjugate_gradients(laplacian.dot, np.array([2.0, -2.0]), 0.0).tolist() == [
        1.0,
        -1.0,
    ]
    for matrix, rhs in [
        (laplacian, [2.0, 1.0]),
        (laplacian, [math.nan, 1.0]),
        ([[1, 9], [-9, 1]], [1.0, 0.0]),
    ]:
        with pytest.raises(ConvergenceError):
            conjugate_gradients(np.array(matrix).dot, np.array(rhs), 0.0)


def test_scope3_estimates_recover_industry_ratios(spark):
    ratios = {"01": 4.0, "02": 20.0}
    companies = [
        (
            f"T{n}",
            "name",
            None,
            None,
            f"0{1 + n % 2}",
            None,
            [None, -1.0, 3.0][n % 3],
            0,
        )
        for n in range(30)
    ]
    rows, expected = [], {}
    for n, (ticker, _, _, _, industry, *_) in enumerate(companies):
        for year in (2021, 2022, 2023):
            expected[ticker, year] = (n + 3) * ratios[industry]
            rows += [
                (ticker, year, 1, n + 1),
                (ticker, year, 2, 1),
                (ticker, year, 2, 1),
            ]
            rows += {0: [], 1: [(ticker, year, 3, -1)]}.get(
                n, [(ticker, year, 3, expected[ticker, year])]
            )
    rows += [
        ("T5", 2024, 1, 1),
        ("T5", 2024, 2, 0),
        ("T5", 2031, 1, 1),
        ("T5", 2031, 2, 1),
        (None, 2023, 1, 1),
    ]

    result = estimate_scope3(
        make_df_with_ids(spark, SCOPE_EMISSIONS, rows),
        make_df(spark, COMPANY, companies),
    ).collect()
    assert {(row.ticker, row.reporting_year) for row in result} == expected.keys()
    for row in result:
        assert row.split == (
            "gap"
            if row.ticker in ("T0", "T1")
            else "test" if row.reporting_year == 2023 else "train"
        )
        assert row.estimated_scope3 == pytest.approx(
            expected[row.ticker, row.reporting_year], rel=0.02
        )


def test_residual_estimates_fall_back_for_unseen_stages(spark):
    history = [
        ("A", 2022, stage, "env", 4, 5, residual)
        for stage, residual in (("Tight", 5), ("Loose", 15))
    ] * 100
    latest = [
        ("A", 2023, " tight", "Environmental", 2, 5, 999),
        (None, 2023, "Loose", "?", 2, 5, None),
    ]
    latest += [
        ("A", 2023, "New", "env", 2, 5, None),
        ("A", 2023, "Tight", "env", -1, 5, 0),
        ("A", 2023, "x", "op", None, 1),
    ]
    result = estimate_residual_scores(
        make_df_with_ids(spark, RISK_MATRIX, history + latest)
    ).where("risk_id > 200")
    splits, estimates = zip(
        *collect_tuples(result.orderBy("risk_id"), "split", "estimated_residual")
    )
    assert splits == ("test", "gap", "gap", "test")
    assert estimates == pytest.approx([2.5, 7.5, 5.0, 0.0], abs=0.05)


def test_forecast_does_not_leak_future_data(spark):
    rng = random.Random(2)
    history = [
        (f"T{n}", year, "s", "op", 5, rng.randint(1, 2 + n % 4))
        for n in range(40)
        for year in (2020, 2021, 2022)
    ]
    history += [
        ("GAP", 2020, "s", "op", 5, 5),
        ("GAP", 2020, "s", "op", 1, 1),
        ("GAP", 2022, "s", "op", 5, None),
    ]

    def run_forecast(latest_impact):
        risks_df = make_df_with_ids(
            spark,
            RISK_MATRIX,
            history + [(f"T{n}", 2023, "s", "op", 5, latest_impact) for n in range(40)],
        )
        return collect_tuples(
            forecast_hotspots(risks_df)
            .where("reporting_year < 2023")
            .drop("hot_next_year")
        )

    baseline = run_forecast(1)
    assert_same_rows(run_forecast(5), baseline)
    assert [row[3:6] for row in baseline if row[0] == "GAP"] == [(2020, 25, "forecast")]


def test_models_predict_null_without_training_data(spark):
    risks_df = make_df_with_ids(
        spark, RISK_MATRIX, [("A", 2023, "s", "env", 4, 5, 9, "text")]
    )
    emissions_df = make_df_with_ids(
        spark, SCOPE_EMISSIONS, [("A", 2023, scope, 1) for scope in (1, 2, 3)]
    )
    results = [
        estimate_residual_scores(risks_df),
        forecast_hotspots(risks_df),
        classify_narratives(risks_df),
    ]
    for result in [
        *results,
        estimate_scope3(emissions_df, make_df(spark, COMPANY, [("A", "Acme")])),
    ]:
        assert [row[-1] for row in result.collect()] == [None]


def test_models_handle_single_training_row(spark):
    risks_df = make_df_with_ids(
        spark,
        RISK_MATRIX,
        [("A", year, "s", "gov", 1, 1, 1, "?") for year in (2021, 2022, 2023)],
    )
    emissions_df = make_df_with_ids(
        spark,
        SCOPE_EMISSIONS,
        [("A", year, scope, 1) for year in (2022, 2023) for scope in (1, 2, 3)],
    )
    assert {row.probability for row in forecast_hotspots(risks_df).collect()} == {0.0}
    assert {row.predicted_type for row in classify_narratives(risks_df).collect()} == {
        "gov"
    }
    estimates_df = estimate_scope3(
        emissions_df, make_df(spark, COMPANY, [("A", "Acme")])
    )
    assert_same_rows(collect_tuples(estimates_df, "estimated_scope3"), [(1.0,), (1.0,)])


@pytest.fixture(scope="module")
def narrated():
    findings = [
        (code, finding) for code, group in FINDINGS.items() for finding in group
    ]
    return [
        ("A", year, "s", code, 5, 5, None, f"{prefix} {finding}.")
        for year in (2021, 2022, 2023, 2024)
        for prefix in OPENERS
        for code, finding in findings
    ]


def test_classifier_does_not_truncate_long_narratives(spark, narrated):
    edge_case_texts = [
        "Staff mention. " * 1500 + "FORGED Permits",
        "ξένο κείμενο",
        " ",
        "",
        None,
    ]
    rows = narrated + [
        ("A", 2024, "s", "Governance", 1, 1, None, text) for text in edge_case_texts
    ]
    result = (
        classify_narratives(make_df_with_ids(spark, RISK_MATRIX, rows))
        .orderBy("risk_id")
        .collect()
    )
    assert len(result) == len(narrated) + 3
    assert all(row.predicted_type == row.label for row in result if row.split == "test")
    assert result[-3][1:] == ("unlabelled", None, "gov")
    assert all(row.predicted_type in FINDINGS for row in result)


def test_themes_include_findings_and_exclude_boilerplate(spark, narrated):
    extra_rows = [
        ("A", 2024, "s", "gov", 5, 5, None, text)
        for text in (None, "", "?!", "no news. " * 999 + "Forged permits")
    ]
    extra_rows += [("A", 2024, "s", "gov", 1, 1, None, "forged permits")]
    themes_df = narrative_themes(
        make_df_with_ids(spark, RISK_MATRIX, narrated + extra_rows)
    ).where("reporting_year = 2024")
    expected = [
        ("oily runoff", "env", 5),
        ("solvent brook", "env", 5),
        ("forged permits", "gov", 6),
    ]
    expected += [("jammed conveyor belts", "op", 5)]
    actual = collect_tuples(themes_df, "theme", "risk_code", "hotspots", "weight_pct")
    assert_same_rows(actual, [(*row, row[2] / 22 * 100) for row in expected])


def _collect_themes(spark, narratives):
    rows = [("A", 2024, "s", code, 5, 5, None, text) for code, text in narratives]
    return collect_tuples(
        narrative_themes(make_df_with_ids(spark, RISK_MATRIX, rows)),
        "theme",
        "risk_codes",
        "hotspots",
    )


def test_theme_can_span_all_risk_types(spark, narrated):
    shared = [
        (code, f"{prefix} river flooding.") for code in FINDINGS for prefix in OPENERS
    ]
    shared += [
        (code, f"River flooding at depot{n}{code}")
        for code in FINDINGS
        for n in range(30)
    ]
    actual = _collect_themes(spark, [(row[3], row[-1]) for row in narrated] + shared)
    single_type_themes = [
        "oily runoff",
        "solvent brook",
        "forged permits",
        "jammed conveyor belts",
    ]
    assert_same_rows(
        actual,
        [("river flooding", 3, 105), *((theme, 1, 20) for theme in single_type_themes)],
    )


def test_themes_for_single_risk_type_exclude_filler_phrases(spark, narrated):
    texts = [
        f"As before, {row[-1][:-1]}; cost unknown." if n % 3 else row[-1]
        for n, row in enumerate(narrated)
    ]
    themes = ["oily runoff", "solvent brook", "forged permits", "jammed conveyor belts"]
    assert_same_rows(
        _collect_themes(spark, [("env", text) for text in texts]),
        [(theme, 1, 20) for theme in themes],
    )


def test_suggestions_recover_held_out_opportunities(spark, narrated):
    opp_names = [f"fix {row[-1].split()[-1]}" for row in narrated]
    held_out_ids = range(61, len(narrated) + 1)
    training_rows = [
        ("A", n, name, None, None, None, None, f"go and {name}")
        for n, name in enumerate(opp_names[:60], start=1)
    ]
    training_rows += [
        ("A", None, "unlinked"),
        ("A", 999, "unlinked"),
        *training_rows[:1] * 30,
    ]
    extra_risks = [
        (None, 2024, "new stage", "?", 5, 5, None, None),
        ("A", 2024, "s", "env", 1, 1, None, "oily runoff"),
    ]
    risks_df = make_df_with_ids(spark, RISK_MATRIX, narrated + extra_risks)
    opportunities_df = make_df_with_ids(spark, OPPORTUNITY, training_rows)

    result = suggest_opportunities(risks_df, opportunities_df, count=2).collect()
    assert sorted((row.risk_id, row.position) for row in result) == [
        (n, p) for n in (*held_out_ids, 81) for p in (1, 2)
    ]
    for row in result:
        assert 0 < row.confidence < row.adopters / row.similar_hotspots <= 1
        if row.position == 1 and row.risk_id in held_out_ids:
            assert (row.opp_name, row.recommended_action) == (
                opp_names[row.risk_id - 1],
                f"go and {row.opp_name}",
            )


def _assert_clusters_converged(clusters, num_clusters: int) -> float:
    points = clusters[["pillar_e", "pillar_s", "pillar_g"]].to_numpy()
    assigned_centroids = clusters.iloc[:, -3:].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    assert (
        sorted(set(clusters.peer_group)) == list(range(num_clusters))
        and len(centroids) == num_clusters
    )
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.all(
        squared_distances
        <= ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1) + 1e-9
    )
    for members in clusters.groupby("peer_group").indices.values():
        assert (
            math.dist(points[members].mean(axis=0), assigned_centroids[members[0]])
            <= 0.5
        )
    return squared_distances.sum() / ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("profiles", [2, 6])
def test_no_empty_peer_clusters_with_one_dominant_profile(spark, profiles):
    rows = [(f"T{n}", 2024, 50 + 0.01 * n * (n < profiles), 50, 50) for n in range(200)]
    rows += [
        (None, 2024, 1, 1, 1),
        ("T0", 2024, None, 1, 1),
        ("EARLIER", 2023, 1, 1, 1),
    ]
    clusters = peer_clusters(make_df_with_ids(spark, PILLAR_SCORE, rows)).toPandas()
    assert len(clusters) == 200
    _assert_clusters_converged(clusters, min(profiles, 5))


def test_quantile_rank_error_is_within_one_percent(spark):
    rows = [
        (f"T{n}", 2023, scope, amount)
        for n in range(1, 401)
        for scope, amount in ((3, n), (1, 400 - n))
    ]
    rows += [
        (None, 2023, 3, 1),
        ("ZERO", 2023, 3, 0),
        ("ONLY", 2022, 1, 5),
        ("ZERO", 2021, 3, 0),
    ]
    result = share_quantiles(make_df_with_ids(spark, SCOPE_EMISSIONS, rows)).collect()
    assert len(result) == 10
    for row in result:
        expected = (
            (400, pytest.approx(row.percentile, abs=1))
            if row.reporting_year == 2023
            else (1, 0.0)
        )
        assert (row.companies, row.scope3_pct) == expected


def test_coverage_estimates_are_within_five_percent(spark):
    rng = random.Random(6)
    filings = [
        (rng.choice("pq"), rng.choice([2023, None]), f"T{n % 9000}", n)
        for n in range(20_000)
    ]
    filings += [("blank", 2020, "", None), ("blank", 2020, None, None), *filings[:500]]
    columns = ("provider", "reporting_year", "ticker", "facility_id", "withdrawn")
    rows = [dict(zip(columns, (*filing, False))) for filing in filings] + [
        dict(zip(columns, ("gone", 2023, "A", 1, True)))
    ]
    result = reporting_coverage(make_df(spark, DISCLOSURE_FEED, rows)).collect()
    assert len(result) == 5 + 3 + 3 + 1
    for row in result:
        covered = [
            f for f in filings if row.level in ("year", "all") or f[0] == row.provider
        ]
        covered = [
            f
            for f in covered
            if row.level in ("provider", "all") or f[1] == row.reporting_year
        ]
        assert row.deliveries == len(covered)
        assert row.companies == pytest.approx(
            len({f[2] for f in covered} - {None}), rel=0.05
        )
        assert row.facilities == pytest.approx(
            len({f[3] for f in covered} - {None}), rel=0.05
        )


def test_verification_sample_is_unbiased_and_deterministic_per_seed(spark):
    rows = [
        ("A", 2015 + n % 4, 1 + n % 3, 1, None, [0, None, 2][n % 5 % 3])
        for n in range(2400)
    ]
    rows += [
        (None, 2030, 1, 1, None, 0),
        ("A", 2030, 1, 1, None, 1),
        ("A", 2031, 1, 1),
        ("A", 2030, 4, 1),
    ]
    emissions_df = make_df_with_ids(spark, SCOPE_EMISSIONS, rows)
    sample = verification_sample(emissions_df).collect()
    assert (
        len({row.em_id for row in sample})
        == len({row[:3] for row in sample})
        == 12 * 25 + 1
    )
    assert {(row.population, row.draw_no) for row in sample} == {
        (1, 1),
        *((200, n) for n in range(1, 26)),
    }
    assert 0.4 < np.mean([row.em_id / 2400 for row in sample]) < 0.6
    shuffled_df = emissions_df.repartition(5).sortWithinPartitions(F.desc("em_id"))
    assert set(verification_sample(shuffled_df).collect()) == set(sample)
    reseeded = verification_sample(emissions_df, seed=1).collect()
    assert len({row.em_id for row in reseeded} & {row.em_id for row in sample}) < 80


def test_splitting_hot_keys_preserves_results(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    query_names = [
        "consensus_score",
        "residual_score_estimate",
        "narrative_themes",
        "opportunity_suggestions",
    ]

    def run_queries():
        return run_concurrently(
            spark,
            lambda name: collect_tuples(QUERIES[name](spark, data_dir)),
            query_names,
        )

    expected = run_queries()
    assert all(expected)
    with large_input_settings(spark, rows_per_task=20):
        for actual_rows, expected_rows in zip(run_queries(), expected, strict=True):
            assert_same_rows(actual_rows, expected_rows)


class TestAccuracyOnTheSampleTables:
    @pytest.fixture
    def run(self, spark, sample_dir):
        def get_train_test_splits(query_name):
            result = QUERIES[query_name](spark, sample_dir).toPandas()
            return result[result.split == "train"], result[result.split == "test"]

        return get_train_test_splits

    def test_scope3_estimates_halve_mean_baseline_error(self, run):
        train, test = run("scope3_gap_estimate")
        actual = np.log(test.reported_scope3)
        baseline_mae = (actual - np.log(train.reported_scope3).mean()).abs().mean()
        assert (
            actual - np.log(test.estimated_scope3)
        ).abs().mean() <= 0.5 * baseline_mae

    def test_residual_estimates_beat_global_ratio_baseline(self, run):
        train, test = run("residual_score_estimate")
        baseline = (
            test.inherent_score
            * train.residual_score.sum()
            / train.inherent_score.sum()
        )
        mae = (test.residual_score - test.estimated_residual).abs().mean()
        assert mae <= 0.75 * (test.residual_score - baseline).abs().mean()

    def test_forecast_meets_auc_threshold_and_beats_baseline_brier_score(self, run):
        train, test = run("hotspot_forecast")
        labels = test.hot_next_year.astype(bool)
        auc = (test.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
            ~labels
        ).sum()
        assert auc >= 0.8
        assert ((test.probability - labels) ** 2).mean() < (
            (train.hot_next_year.mean() - labels) ** 2
        ).mean()

    def test_narrative_classifier_meets_accuracy_threshold(self, run):
        _, test = run("narrative_risk_classifier")
        assert (test.predicted_type == test.label).mean() >= 0.7

    def test_peer_clusters_explain_most_variance(self, spark, sample_dir):
        assert (
            _assert_clusters_converged(
                QUERIES["esg_peer_clusters"](spark, sample_dir).toPandas(), 5
            )
            <= 0.42
        )

    def test_suggestions_beat_popularity_baseline(self, spark, sample_dir):
        risks_df, opportunities_df = read_tables(
            spark, sample_dir, RISK_MATRIX, OPPORTUNITY
        )
        is_held_out = F.pmod(F.hash("risk_id"), F.lit(3)) == 0
        suggested = (
            suggest_opportunities(risks_df, opportunities_df.where(~is_held_out))
            .select("risk_id", "opp_name")
            .toPandas()
        )
        most_popular = (
            opportunities_df.where(~is_held_out)
            .toPandas()
            .opp_name.value_counts()
            .index[:3]
        )
        ground_truth = (
            opportunities_df.where(is_held_out)
            .select("risk_id", "opp_name")
            .distinct()
            .toPandas()
        )
        ground_truth = ground_truth[ground_truth.risk_id.isin(suggested.risk_id)]
        assert (
            len(ground_truth.merge(suggested))
            >= 2 * ground_truth.opp_name.isin(most_popular).sum()
        )
