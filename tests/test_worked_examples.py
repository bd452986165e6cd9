"""Tests that query output matches hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scopeline.catalog import QUERIES
from scopeline.tables import ALL_TABLES
from tests.support import append_parquet_file, assert_same_rows, normalize_timestamps
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each spends most of its time waiting on small Spark jobs."""

    def run_example(name, data_dir):
        for table in ALL_TABLES:
            rows = EXAMPLES[name][1].get(table.name, [])
            append_parquet_file(
                data_dir,
                table,
                (
                    [(n, *row) for n, row in enumerate(rows, start=1)]
                    if table.surrogate
                    else rows
                ),
            )
        return QUERIES[name](spark, str(data_dir)).collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(name, results):
    assert_same_rows(
        normalize_timestamps(results[name].result()),
        normalize_timestamps(EXAMPLES[name][0]),
    )
