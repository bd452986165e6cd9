"""Test that every query with a plain SQL equivalent returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scopeline.catalog import QUERIES
from scopeline.sources.parquet import read_tables_by_name
from scopeline.sources.views import VIEWS, register_views
from scopeline.statements import has_plain_sql
from scopeline.tables import ALL_TABLES, STAR_SCHEMA
from tests.awkward import write_edge_case_tables
from tests.support import (
    append_parquet_file,
    large_input_settings,
    assert_matches_plain_sql,
    assert_scalable,
    only_scalable_writes,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]


def _compare_selected(request, spark, data_dir):
    """Check the selected tests' queries concurrently, since each one mostly waits on small Spark jobs."""

    def check_query(name):
        result = QUERIES[name](spark, data_dir)
        assert_scalable(result)
        if has_plain_sql(name):
            assert_matches_plain_sql(result, name, data_dir)
        else:
            assert all(row.level == "all" for row in result.collect())

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return _compare_selected(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, tmp_path_factory):
    with large_input_settings(spark, rows_per_task=20), only_scalable_writes():
        return _compare_selected(
            request, spark, write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
        )


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        append_parquet_file(data_dir, table, [])
    return _compare_selected(request, spark, str(data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(name, on_sample):
    on_sample[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables_with_hot_key_splitting(name, on_awkward):
    on_awkward[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(name, on_empty):
    on_empty[name].result()


@pytest.fixture
def sample_views(spark, sample_dir):
    """Register temp views and drop them on teardown, since the shared session would list them in every database."""
    tables = read_tables_by_name(spark, sample_dir, STAR_SCHEMA)
    register_views(spark, tables)
    yield
    for name in (*VIEWS, *tables):
        spark.catalog.dropTempView(name)


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_corresponding_query(spark, sample_dir, sample_views, view):
    assert_matches_plain_sql(spark.table(view), view.removeprefix("v_"), sample_dir)
