"""Tests for the sales operators, using small inputs with hand-computed expected results."""

import pytest

from tallyhouse.operators import sales
from tests.rows import collect_sorted_rows, create_df, collect_rows, make_sale


@pytest.fixture(scope="module")
def releases(spark):
    rows = [
        make_sale("Acme", "2006-01-01", total_sales=3.0, na_sales=2.0),
        make_sale("Acme", "2015-12-31", total_sales=1.5, na_sales=1.0),
        make_sale("Acme", "2010-06-01", total_sales=0.5),
        make_sale("Acme", "2010-06-01", total_sales=0.25, platform="TV"),
        make_sale("Bolt", "2008-03-01", total_sales=4.0, na_sales=3.0, japan_sales=1.0),
        make_sale("Bolt", "2005-12-31", total_sales=9.0, na_sales=9.0),
        make_sale("Bolt", "2016-01-01", total_sales=9.0, na_sales=9.0),
        make_sale("Bolt", None, total_sales=9.0, na_sales=9.0),
        make_sale("Cask", "2009-01-01"),
        make_sale(None, "2008-01-01", na_sales=9.0),
    ]
    return create_df(spark, "game_sales", rows)


def test_totals_include_boundary_dates_and_are_null_without_sales(releases):
    totals = collect_sorted_rows(
        sales.aggregate_publisher_sales(releases), "publisher", "na_total"
    )
    assert totals == [(None, 9.0), ("Acme", 3.0), ("Bolt", 3.0), ("Cask", None)]


def test_top_publisher_breaks_ties_by_name_and_does_not_deduplicate_missing_rows(
    releases,
):
    assert collect_rows(
        sales.leading_publisher(releases), "publisher", "missing_rows"
    ) == [("Acme", 2)]


def test_top_publisher_ignores_floating_point_error(spark):
    na_sales = [("Bolt", 0.1), ("Bolt", 0.2), ("Acme", 0.3)]
    sales_df = create_df(
        spark,
        "game_sales",
        [make_sale(p, "2010-01-01", na_sales=n) for p, n in na_sales],
    )
    assert collect_rows(sales.leading_publisher(sales_df), "publisher") == [("Acme",)]


def test_yearly_totals_skip_years_without_releases(releases):
    assert collect_rows(sales.leader_by_year(releases)) == [
        ("Acme", 2, 2006, 2.0, 3.0),
        ("Acme", 2, 2010, None, 0.75),
        ("Acme", 2, 2015, 1.0, 1.5),
    ]


def test_year_range_and_region_are_configurable(releases):
    assert collect_rows(
        sales.leading_publisher(releases, (2005, 2006)), "publisher"
    ) == [("Bolt",)]
    japan_df = sales.leading_publisher(releases, region="japan")
    assert collect_rows(japan_df, "publisher", "japan_total") == [("Bolt", 1.0)]


@pytest.mark.parametrize(
    "report", [sales.leading_publisher, sales.leader_by_year, sales.leader_releases]
)
def test_top_publisher_reports_are_empty_when_all_sales_are_null(releases, report):
    assert report(releases, (2009, 2009)).isEmpty()


def test_null_publishers_count_toward_market_total_but_are_not_ranked(releases):
    top_publishers_df = sales.get_top_publishers_by_region(releases).filter(
        "year = 2008"
    )
    assert collect_sorted_rows(top_publishers_df) == [
        (2008, "japan", "Bolt", 1.0, 1.0, 100.0),
        (2008, "na", "Bolt", 3.0, 12.0, 25.0),
    ]


def test_tied_totals_share_rank_and_prior_year_must_be_consecutive(spark):
    totals = [("A", 2010, 2.0), ("B", 2010, 2.0), ("C", 2010, 1.0)]
    totals += [("A", 2011, 4.0), ("B", 2012, 0.0)]
    sales_df = create_df(
        spark,
        "game_sales",
        [make_sale(p, f"{y}-06-01", total_sales=t) for p, y, t in totals],
    )
    assert collect_sorted_rows(sales.compute_market_shares(sales_df)) == [
        ("A", 2010, 2.0, 1, 40.0, None),
        ("A", 2011, 4.0, 1, 100.0, 2.0),
        ("B", 2010, 2.0, 1, 40.0, None),
        ("B", 2012, 0.0, 1, None, None),
        ("C", 2010, 1.0, 3, 20.0, None),
    ]
