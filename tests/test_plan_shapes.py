"""Tests for physical plan properties that determine how queries scale to large inputs."""

import pytest

from tallyhouse.plans.catalog import QUERIES
from tallyhouse.sources.deliveries import parse_lines
from tallyhouse.sources.schemas import SCHEMAS_BY_TABLE
from tallyhouse.sources.tables import read_table
from tests.plans import get_final_plan, get_scan_details


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_players",
        "assemble_features",
        "best_teams",
        "confusion_matrix",
        "cyclic_eval_month",
        "flat_events",
        "head_to_head",
        "league_table",
        "player_pass_accuracy",
        "publisher_market_share",
        "records_with_pass_ratio",
        "regional_leaders_by_year",
        "round_robin_check",
        "sensor_correlations",
        "sensor_gaps",
        "site_linear_models",
        "tag_usage",
        "top_publisher_yearly",
    ],
)
def test_query_scans_each_input_once_and_avoids_slow_operators(spark, small_dir, name):
    result = QUERIES[name](spark, small_dir)
    files = " ".join(result.inputFiles())
    plan = get_final_plan(result)
    assert plan.count("FileScan") == sum(
        f"/{table}.parquet" in files for table in SCHEMAS_BY_TABLE
    )
    for slow_node in (
        "Python",
        "InPandas",
        "lambdafunction",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert slow_node not in plan


def test_sales_report_pushes_down_date_filter_and_prunes_columns(spark, small_dir):
    totals = QUERIES["publisher_totals"](spark, small_dir)
    assert "GreaterThanOrEqual(release_date,2006-01-01)" in get_scan_details(
        totals, "PushedFilters"
    )
    expected_schema = "struct<publisher:string,release_date:date,na_sales:double>"
    assert expected_schema in get_scan_details(totals, "ReadSchema")


@pytest.mark.parametrize(
    "name", ["league_table", "best_teams", "worst_passers_per_league"]
)
def test_league_report_pushes_down_season_filter(spark, small_dir, name):
    pushed_filters = get_scan_details(QUERIES[name](spark, small_dir), "PushedFilters")
    assert "EqualTo(season,2017-2018)" in pushed_filters


@pytest.mark.parametrize("name", ["top_titles_per_platform", "top_scorers"])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, small_dir, name):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name", ["best_teams", "league_positions", "possession_spells"]
)
def test_windows_avoid_single_partition_shuffle(spark, small_dir, name):
    assert "SinglePartition" not in get_final_plan(QUERIES[name](spark, small_dir))


def test_csv_lines_are_parsed_only_once(spark, small_dir):
    records = parse_lines(read_table(spark, small_dir, "game_sales_lines"))
    assert (
        get_final_plan(records.where("fault IS NULL AND na_sales > 0")).count(
            "from_csv"
        )
        == 1
    )
