"""Test the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from scopeline.catalog import QUERIES
from scopeline.scratch import materialize
from tests.support import only_scalable_writes, physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


def test_scope3_share_uses_one_shuffle_partial_aggregation_and_column_pruning(plan):
    plan_text = plan("scope3_share")
    assert plan_text.count("Exchange") == 1
    assert "partial_sum" in plan_text
    assert (
        "ReadSchema: struct<ticker:string,reporting_year:int,scope:int,co2e_mt_million:double>"
        in plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "latest_scope_breakdown",
        "latest_composite",
        "company_scorecard",
        "top_opportunities",
    ],
)
def test_latest_year_filter_is_pushed_down(plan, name):
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(reporting_year,ScalarSubquery", plan(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "company_top_risks",
        "hotspot_concentration",
        "risk_grid_preview",
        "top_opportunities",
        "verification_sample",
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("emissions_validation_gate", 1),
        ("footprint_change_bridge", 1),
        ("likelihood_impact_matrix", 1),
        ("master_dropped_rows", 4),
        ("metric_correlations", 4),
        ("domain_report", 6),
    ],
)
def test_each_table_is_scanned_once(plan, name, tables):
    assert plan(name).count("FileScan") == tables


@pytest.mark.parametrize(
    "name",
    [
        "company_scorecard",
        "company_top_risks",
        "hotspot_streaks",
        "verification_sample",
    ],
)
def test_unused_long_text_columns_are_pruned(plan, name):
    assert not re.search("narrative|source_disclosure", plan(name))


def test_plan_check_covers_materialized_intermediate_results(spark):
    with only_scalable_writes(), pytest.raises(AssertionError):
        materialize(spark.range(3).join(spark.range(3).toDF("other")))
