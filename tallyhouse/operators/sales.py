"""Publisher, platform and region analytics for game releases, with sales in millions.

Every operator aggregates before ranking, so skew towards one publisher adds no extra cost.
Rows are not deduplicated, and names are matched exactly.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from tallyhouse.functions.numeric import all_not_null, percent, round_half_up
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ranking import top_n_per_group

YearRange = tuple[int, int]

REPORT_YEARS: YearRange = (2006, 2015)
REGIONS = ("na", "japan", "pal", "other")

# Maximum combined rounding error of five sales values, each rounded to two decimals.
_ROUNDING_TOLERANCE = 0.025


def filter_by_release_years(
    sales: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Filter to an inclusive year range. Unlike ``year()``, date bounds allow predicate pushdown."""
    start_year, end_year = years
    return sales.filter(
        col("release_date").between(date(start_year, 1, 1), date(end_year, 12, 31))
    )


def get_top_by_total(totals: DataFrame, name_col: str, total_col: str) -> DataFrame:
    """Return the row with the highest total at two decimals, skipping nulls and breaking ties by name."""
    candidates = totals.filter(all_not_null(name_col, total_col))
    return candidates.orderBy(round_half_up(col(total_col)).desc(), name_col).limit(1)


def aggregate_publisher_sales(
    sales: DataFrame, years: YearRange = REPORT_YEARS, region: str = "na"
) -> DataFrame:
    """Count ``releases`` and null regional sales values, and sum regional sales, per publisher.

    The sum is named ``<region>_total`` and is null if all its values are null. Supports
    streaming DataFrames.
    """
    sales_col = f"{region}_sales"
    return (
        filter_by_release_years(sales, years)
        .groupBy("publisher")
        .agg(
            count("*").alias("releases"),
            count_if(isnull(sales_col)).alias("missing_rows"),
            F.sum(sales_col).alias(f"{region}_total"),
        )
    )


def leading_publisher(
    sales: DataFrame, years: YearRange = REPORT_YEARS, region: str = "na"
) -> DataFrame:
    """Return the ``aggregate_publisher_sales`` row with the highest non-null total, if any."""
    return get_top_by_total(
        aggregate_publisher_sales(sales, years, region), "publisher", f"{region}_total"
    )


def leader_by_year(
    sales: DataFrame, years: YearRange = REPORT_YEARS, region: str = "na"
) -> DataFrame:
    """Return the top publisher's regional and global sales per release year, to two decimals.

    ``missing_rows`` counts its releases with null regional sales over the whole year range.
    Yearly totals are collected into a small array before ranking, so the input is scanned once.
    """
    sales_col = f"{region}_sales"
    total_col = f"{region}_total"
    yearly_totals = (
        filter_by_release_years(sales, years)
        .groupBy("publisher", year("release_date").alias("year"))
        .agg(
            count_if(isnull(sales_col)).alias("missing_rows"),
            F.sum(sales_col).alias(total_col),
            F.sum("total_sales").alias("global_total"),
        )
    )
    publisher_totals = yearly_totals.groupBy("publisher").agg(
        F.sum("missing_rows").alias("missing_rows"),
        F.sum(total_col).alias("all_years"),
        collect_list(struct("year", total_col, "global_total")).alias("years"),
    )
    return (
        get_top_by_total(publisher_totals, "publisher", "all_years")
        .select("publisher", "missing_rows", inline("years"))
        .withColumns(
            {name: round_half_up(col(name)) for name in (total_col, "global_total")}
        )
        .orderBy("year")
    )


def leader_releases(
    sales: DataFrame, years: YearRange = REPORT_YEARS, region: str = "na"
) -> DataFrame:
    """Return the top publisher's releases in the year range, with a ``year`` column added."""
    top_publisher = leading_publisher(sales, years, region).select("publisher")
    releases = filter_by_release_years(sales, years).join(
        broadcast(top_publisher), "publisher", "left_semi"
    )
    return releases.withColumn("year", year("release_date"))


def get_top_publishers_by_region(sales: DataFrame) -> DataFrame:
    """Return the top publisher per release year and region, with its sales and market share.

    Releases with a null publisher are not ranked, but count towards the market total.
    """
    totals = (
        sales.filter(isnotnull("release_date"))
        .groupBy(year("release_date").alias("year"), "publisher")
        .agg(*(F.sum(f"{region}_sales").alias(region) for region in REGIONS))
        .unpivot(["year", "publisher"], list(REGIONS), "region", "sold")
    )
    total = when(isnotnull("publisher"), round_half_up(col("sold")))
    sort_key = when(total.isNotNull(), struct(-total, "publisher"))
    return (
        totals.groupBy("year", "region")
        .agg(
            F.min(sort_key)["publisher"].alias("publisher"),
            F.max(total).alias("total"),
            round_half_up(F.sum("sold")).alias("market_total"),
        )
        .filter(isnotnull("total"))
        .withColumn("share_pct", percent(col("total"), col("market_total")))
    )


def compute_sales_coverage(sales: DataFrame) -> DataFrame:
    """Count each publisher's releases with null dates, null sales or inconsistent totals."""
    regional_cols = [col(f"{region}_sales") for region in REGIONS]
    regional_sum = reduce(add, (ifnull(column, lit(0.0)) for column in regional_cols))
    is_inconsistent = F.abs(col("total_sales") - regional_sum) > _ROUNDING_TOLERANCE
    return sales.groupBy("publisher").agg(
        count("*").alias("releases"),
        count_distinct("title").alias("titles"),
        count_if(isnull("release_date")).alias("undated"),
        *(
            count_if(isnull(f"{n}_sales")).alias(f"missing_{n}")
            for n in ("total", *REGIONS)
        ),
        count_if(coalesce(*regional_cols).isNotNull() & is_inconsistent).alias(
            "inconsistent"
        ),
    )


def compute_market_shares(sales: DataFrame) -> DataFrame:
    """Compute global sales, rank, market share and prior-year sales per publisher and year.

    Ranks are computed over each year's distinct totals rather than over its publishers. Rounding
    to two decimals keeps their cardinality low, even with a long tail of small publishers.
    """
    totals = (
        sales.filter(all_not_null("publisher", "release_date", "total_sales"))
        .groupBy("publisher", year("release_date").alias("year"))
        .agg(round_half_up(F.sum("total_sales")).alias("global_total"))
    )
    rank_window = Window.partitionBy("year").orderBy(desc("global_total"))
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = col("global_total")
    tie_count = col("count")
    ranked_totals = (
        totals.groupBy("year", "global_total")
        .count()
        .select(
            "year",
            "global_total",
            (F.sum(tie_count).over(rank_window) - tie_count + 1)
            .cast("int")
            .alias("year_rank"),
            percent(
                total, round_half_up(F.sum(total * tie_count).over(year_window))
            ).alias("share_pct"),
        )
    )
    prior_year_window = (
        Window.partitionBy("publisher").orderBy("year").rangeBetween(-1, -1)
    )
    with_prior = totals.withColumn("prior_total", F.max(total).over(prior_year_window))
    return join_null_safe(
        with_prior, ranked_totals, ["year", "global_total"], "inner"
    ).select(
        "publisher", "year", "global_total", "year_rank", "share_pct", "prior_total"
    )


def get_best_selling_titles(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` titles by global sales for each platform."""
    totals = (
        sales.filter(all_not_null("platform", "title", "total_sales"))
        .groupBy("platform", "title")
        .agg(round_half_up(F.sum("total_sales")).alias("global_total"))
    )
    top_titles = top_n_per_group(
        totals, ["platform"], [desc("global_total"), "title"], n
    )
    return top_titles.select("platform", "pos", "title", "global_total")
