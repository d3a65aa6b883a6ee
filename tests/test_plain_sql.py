"""Tests that every built-in analysis with a reference SQL query returns exactly that query's rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import samples
from tests.comparing import assert_matches_sql
from tests.restated import REFERENCE_QUERIES


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    extreme_lines = samples.extreme_value_lines()
    return {
        "generated": str(data_root / "sf0.001"),
        "odd": samples.write_data_dir(
            tmp_path_factory.mktemp("odd"), *samples.messy_ledger_and_feed()
        ),
        "extreme": samples.write_data_dir(
            tmp_path_factory.mktemp("extreme"),
            extreme_lines[1:],
            samples.make_feed_rows(extreme_lines[:9]),
        ),
        "empty": samples.write_data_dir(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Yield a future per selected comparison. They run in a thread pool because each spends most of its time waiting."""

    def compare(name: str, data: str) -> None:
        analysis, statement = REFERENCE_QUERIES[name]
        assert_matches_sql(analysis(spark, folders[data]), statement, folders[data])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated", "odd", "extreme", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_analysis_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
