"""Test distributed operators against brute-force results on inputs that must be split across tasks."""

import random
import statistics
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scopeline.operators import pareto
from scopeline.operators.clipping import clip_outliers
from scopeline.operators.joins import left_join_children, lookup_join
from scopeline.operators.ordering import (
    group_medians,
    with_row_number,
    with_window_columns,
    with_rank,
)
from scopeline.operators.pareto import ParetoFrontier, with_pareto_tier
from scopeline.operators.selection import top_n_per_group
from scopeline.operators.sizes import fits_one_task, count_stored_rows
from scopeline.scratch import materialize
from tests.support import (
    large_input_settings,
    assert_same_rows,
    make_df,
    settings,
    collect_tuples,
)

SKEWED_ROWS = [
    (key, row_id)
    for row_id, key in enumerate(
        ["hot"] * 200 + [None] * 60 + ["cold", "cold", "stray"]
    )
]
LOOKUP_ROWS = [("hot", 1), ("cold", 2), ("lonely", 3), (None, 4)]


def _group_rows(rows):
    groups = defaultdict(list)
    for group, *values in rows:
        groups[group].append(tuple(values))
    return groups


@pytest.fixture(scope="module")
def tied_values():
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["big"] * 6 + [None, None, "small"]),
            float(rng.randrange(9)),
            row_id,
        )
        for row_id in range(150)
    ]
    return [*rows, ("single", 4.0, 150), ("pair", 1.0, 151), ("pair", 2.0, 152)]


def test_lookup_join_distributes_hot_keys_across_partitions(spark):
    with large_input_settings(spark, rows_per_task=10):
        joined_df = lookup_join(
            make_df(spark, "key string, id int", SKEWED_ROWS),
            make_df(spark, "key string, x int", LOOKUP_ROWS),
            ["key"],
            "left",
        )
        rows = collect_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, row_id, dict(LOOKUP_ROWS[:3]).get(key)) for key, row_id in SKEWED_ROWS],
    )
    for key in ("hot", None):
        rows_per_partition = Counter(row[3] for row in rows if row[0] == key)
        assert len(rows_per_partition) > 1


@pytest.mark.parametrize("files", [2, 40])
def test_narrow_table_is_sized_by_row_count_not_bytes(spark, files):
    narrow_df = materialize(
        spark.range(200_000, numPartitions=files).selectExpr(
            "'hot' AS key", "id DIV 1000 AS x"
        )
    )
    assert count_stored_rows(narrow_df) == 200_000
    with large_input_settings(spark, rows_per_task=20_000):
        assert not fits_one_task(narrow_df)
        joined_df = lookup_join(
            narrow_df, make_df(spark, "key string, y int", LOOKUP_ROWS), ["key"]
        )
        assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_null_safe_lookup_matches_null_keys(spark):
    with large_input_settings(spark, rows_per_task=10):
        skewed_df = make_df(spark, "key string, id int", SKEWED_ROWS)
        lookup_df = make_df(spark, "key string, x int", LOOKUP_ROWS)
        joined = collect_tuples(
            lookup_join(skewed_df, lookup_df, ["key"], null_safe=True)
        )
    assert_same_rows(
        joined,
        [
            (key, row_id, dict(LOOKUP_ROWS)[key])
            for key, row_id in SKEWED_ROWS
            if key != "stray"
        ],
    )


def test_left_join_children_adds_no_unmatched_rows_for_hot_parent(spark):
    # Identical child rows all get the same salt, leaving the parent's other salted copies unmatched.
    children = [("hot", 7)] * 100 + [(None, 8)] * 50 + [("cold", 9)]
    with large_input_settings(spark, rows_per_task=10):
        parents_df = make_df(spark, "key string, x int", LOOKUP_ROWS)
        joined = collect_tuples(
            left_join_children(
                parents_df, [make_df(spark, "key string, y int", children)], ["key"]
            )
        )
    assert_same_rows(
        joined,
        [("hot", 1, 7)] * 100 + [("cold", 2, 9), ("lonely", 3, None), (None, 4, None)],
    )


def test_left_join_children_splits_key_skewed_on_both_sides(spark):
    sizes = {
        "both": (30, 20),
        "first only": (70, 0),
        "second mostly": (1, 70),
        "cold": (2, 1),
        "lonely": (0, 0),
    }
    parents_df = make_df(spark, "key string", [(key,) for key in sizes])
    child_dfs = [
        make_df(
            spark,
            f"key string, {column} int",
            [(key, n) for key, size in sizes.items() for n in range(size[side])],
        )
        for side, column in enumerate("ab")
    ]
    with settings(spark, {"spark.scopeline.rowsPerTask": 50}):
        rows = collect_tuples(
            left_join_children(parents_df, child_dfs, ["key"]).withColumn(
                "task", F.spark_partition_id()
            )
        )
    expected = [
        (key, a, b)
        for key, size in sizes.items()
        for a in range(size[0]) or [None]
        for b in range(size[1]) or [None]
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert max(Counter(row[3] for row in rows if row[0] == "both").values()) < 300


def test_row_numbers_are_consecutive_across_partitions(spark, tied_values):
    with large_input_settings(spark, rows_per_task=10):
        result = with_row_number(
            make_df(spark, "g string, v double, id int", tied_values),
            [F.desc("v"), "id"],
            "n",
            start=5,
        )
    sorted_rows = sorted(tied_values, key=lambda row: (-row[1], row[2]))
    assert_same_rows(
        result,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=5)],
    )


def test_window_columns_span_partition_boundaries(spark, tied_values):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        df = make_df(spark, "g string, v double, id int", tied_values)
        result = with_window_columns(
            df,
            ["g"],
            ["v", "id"],
            running={"r": "v"},
            totals={"t": "v"},
            following={"f": "id"},
        )
    expected = []
    for group, members in _group_rows(tied_values).items():
        values, ids = zip(*sorted(members), strict=True)
        next_ids = [*ids[1:], None]
        expected += [
            (group, *row, sum(values), next_id)
            for *row, next_id in zip(values, ids, accumulate(values), next_ids)
        ]
    assert_same_rows(result, expected)


def test_ties_share_a_rank(spark, tied_values):
    with large_input_settings(spark, rows_per_task=10):
        result = collect_tuples(
            with_rank(
                make_df(spark, "g string, v double, id int", tied_values),
                ["g"],
                "v",
                "rank",
            )
        )
    groups = _group_rows(tied_values)
    assert_same_rows(
        result,
        [
            (g, v, n, 1 + sum(other > v for other, _ in groups[g]))
            for g, v, n in tied_values
        ],
    )


def test_medians_are_exact(spark, tied_values):
    with large_input_settings(spark, rows_per_task=10):
        df = make_df(
            spark,
            "g string, v double, id int",
            [*tied_values, ("big", None, 0), ("blank", None, 0)],
        )
        result = collect_tuples(group_medians(df, ["g"], "v", "median"))
    groups = _group_rows(tied_values)
    assert_same_rows(
        result,
        [
            (group, statistics.median(v for v, _ in members))
            for group, members in groups.items()
        ],
    )


def test_top_n_is_unchanged_above_window_group_limit_threshold(spark, tied_values):
    df = make_df(spark, "g string, v double, id int", tied_values)
    expected = collect_tuples(top_n_per_group(df, ["g"], [F.desc("v"), "id"], 30))
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 5}
    ), large_input_settings(spark, 10):
        assert_same_rows(top_n_per_group(df, ["g"], [F.desc("v"), "id"], 30), expected)


def _reference_sigma_clip(values):
    initial_count, iterations = len(values), 0
    while True:
        mean, stddev = statistics.mean(values), statistics.pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(values):
            return initial_count, len(inliers), iterations, mean, max(inliers)
        values, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    "rows_per_task", [1, 25, 1000], ids=["by_passes", "mixed", "in_tasks"]
)
def test_clipping_matches_brute_force(spark, rows_per_task):
    rng = random.Random(5)
    groups = {
        None: [1e9 + rng.gauss(0, 1) for _ in range(60)] + [1e9 + 40, 1e9 - 900, 2e9],
        "small": [float(n % 7) for n in range(40)] + [500.0],
        "equal": [0.1] * 30,
        "equal once clipped": [0.1] * 30 + [7.0],
        "exactly on the limit": [0.0] * 9 + [10.0],
        "single": [-3.0],
    }
    df = make_df(
        spark,
        "g string, v double",
        [(g, v) for g, values in groups.items() for v in [*values, None]],
    )
    with settings(spark, {"spark.scopeline.rowsPerTask": rows_per_task}):
        assert_same_rows(
            clip_outliers(df, ["g"], "v", 3),
            [(g, *_reference_sigma_clip(values)) for g, values in groups.items()],
        )


@pytest.mark.parametrize("rows_per_task", [1, 1000], ids=["by_passes", "in_tasks"])
def test_clipping_tolerates_floating_point_error(spark, rows_per_task):
    df = make_df(
        spark,
        "g string, v double",
        [("g", 0.3 + 0.2 + 0.1)] * 30 + [("g", 0.1 + 0.2 + 0.3)],
    )
    with settings(spark, {"spark.scopeline.rowsPerTask": rows_per_task}):
        assert_same_rows(clip_outliers(df, ["g"], "v", 3), [("g", 31, 31, 0, 0.6, 0.6)])


@pytest.mark.parametrize("rows_per_task", [40, 1000], ids=["in_waves", "one_cell"])
def test_pareto_tiers_match_brute_force(spark, rows_per_task):
    rng = random.Random(8)
    points = [(None, *(float(rng.randrange(6)) for _ in range(3))) for _ in range(200)]
    points += [("chain", float(n), float(n), float(n)) for n in range(50)]
    points += [("wide front", float(n), float(n), float(-n)) for n in range(100)] + [
        ("wide front", -1.0, 0.0, -200.0)
    ]
    points += [("cloud", rng.random(), rng.random(), rng.random()) for _ in range(190)]
    points += [("zeros", 0.0, 0.0, 0.0), ("zeros", -0.0, 0.0, -0.0)]
    groups = _group_rows(points)

    @cache
    def compute_tier(group, point):
        dominators = [
            other
            for other in groups[group]
            if other != point and all(map(float.__ge__, other, point))
        ]
        return 1 + max((compute_tier(group, other) for other in dominators), default=0)

    with settings(spark, {"spark.scopeline.rowsPerTask": rows_per_task}):
        result = with_pareto_tier(
            make_df(spark, "g string, a double, b double, c double", points),
            ["g"],
            "abc",
        )
        assert_same_rows(
            result, [(*point, compute_tier(point[0], point[1:])) for point in points]
        )


def test_pareto_cells_of_large_group_are_processed_in_parallel(spark, monkeypatch):
    rng, materialized = random.Random(9), []
    monkeypatch.setattr(
        pareto,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    points_df = make_df(
        spark,
        "a double, b double, c double",
        [[rng.random() for _ in "abc"] for _ in range(300)],
    )
    with large_input_settings(spark, rows_per_task=75):
        with_pareto_tier(points_df, [], "abc")
    wavefronts = [df.filter("_along < 0") for df in materialized[2:]]
    assert [df.select("_x_slab").distinct().count() for df in wavefronts] == [
        1,
        2,
        3,
        4,
        3,
        2,
        1,
    ]
    assert wavefronts[3].select("_metadata.file_name").distinct().count() > 1


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6))), st.integers(0, 7))
def test_pareto_frontier_height_is_max_y_at_or_beyond_x(points, min_x):
    frontier = ParetoFrontier()
    for point in points:
        frontier.add(*point)
    assert frontier.height(min_x) == max(
        (y for x, y in points if x >= min_x), default=float("-inf")
    )
