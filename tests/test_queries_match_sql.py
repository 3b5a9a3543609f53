"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tallyhouse.plans.catalog import QUERIES
from tests.comparing import assert_matches_sql

ORDERED_QUERIES = {
    "best_selling_releases",
    "best_teams",
    "league_report_job",
    "league_table",
    "results_by_margin",
    "sales_report_job",
    "season_pass_ratio",
    "season_records",
    "top_publisher_yearly",
    "worst_passers_overall",
    "worst_passers_per_league",
}


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, as each is mostly query planning and leaves cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir),
            get_reference_sql(name),
            data_dir,
            name in ORDERED_QUERIES,
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset_fixture): pool.submit(
            compare, name, request.getfixturevalue(dataset_fixture)
        )
        for name, dataset_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
