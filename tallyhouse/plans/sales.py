"""Queries on the ``game_sales`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, isnull, year

from tallyhouse.functions.numeric import percent, round_half_up
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.operators import sales
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_scratch_path


def publisher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum North American sales per publisher for 2006-2015 releases."""
    return sales.aggregate_publisher_sales(_sales(spark, data_dir)).select(
        "publisher", "na_total"
    )


def publisher_totals_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``publisher_totals`` as a CSV report and read it back."""
    report_folder = ReportFolder(
        spark, new_scratch_path(spark, "publisher-totals"), "csv"
    )
    report_folder.write("publisher_totals", publisher_totals(spark, data_dir))
    return report_folder.read("publisher_totals")


def highest_publisher_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum ``na_total`` in ``publisher_totals``."""
    return publisher_totals(spark, data_dir).agg(F.max("na_total").alias("na_total"))


def top_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher with the highest North American sales for 2006-2015 releases."""
    return sales.leading_publisher(_sales(spark, data_dir)).select(
        "publisher", "na_total"
    )


def top_publisher_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top publisher's releases with missing North American sales."""
    return sales.leading_publisher(_sales(spark, data_dir)).select(
        "publisher", "missing_rows"
    )


def top_publisher_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top publisher's North American and global sales by release year."""
    return sales.leader_by_year(_sales(spark, data_dir)).select(
        "year", "na_total", "global_total"
    )


def top_publisher_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases included in the top publisher's North American total."""
    return sales.leader_releases(_sales(spark, data_dir)).select(
        "publisher",
        "title",
        "platform",
        "release_date",
        "year",
        "total_sales",
        "na_sales",
    )


def japan_leader_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2006-2015 releases of the top publisher in Japan for that period."""
    return sales.leader_releases(_sales(spark, data_dir), region="japan").select(
        "publisher", "title", "platform", "year", "japan_sales"
    )


def regional_leaders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top publisher and its market share for each region and release year."""
    return sales.get_top_publishers_by_region(_sales(spark, data_dir))


def publisher_sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and inconsistent values per publisher to show how reliable its totals are."""
    return sales.compute_sales_coverage(_sales(spark, data_dir))


def publisher_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global sales, rank, share and prior-year sales per publisher and release year."""
    return sales.compute_market_shares(_sales(spark, data_dir))


def top_titles_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling titles on each platform."""
    return sales.get_best_selling_titles(_sales(spark, data_dir))


def platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum global and regional sales per platform."""
    regional_sums = (
        F.sum(f"{region}_sales").alias(f"{region}_total") for region in sales.REGIONS
    )
    global_sum = F.sum("total_sales").alias("global_total")
    return _sales(spark, data_dir).groupBy("platform").agg(global_sum, *regional_sums)


def top_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform with the highest global sales."""
    totals = platform_totals(spark, data_dir).select("platform", "global_total")
    return sales.get_top_by_total(totals, "platform", "global_total")


def platform_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's mean critic score (two decimals) and user score (whole stars)."""
    return (
        _sales(spark, data_dir)
        .groupBy("platform")
        .agg(
            round_half_up(avg("critic_score")).alias("critic_score"),
            round_half_up(avg("user_score"), 0).alias("user_stars"),
        )
    )


def best_selling_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 releases by global sales."""
    releases = (
        _sales(spark, data_dir).select("title", "platform", "total_sales").dropna()
    )
    return releases.orderBy(desc("total_sales"), "title", "platform").limit(20)


def report_period_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 2006-2015 releases, the input to the publisher reports."""
    return sales.filter_by_release_years(_sales(spark, data_dir))


def releases_without_na_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases with null North American sales."""
    return _sales(spark, data_dir).filter(isnull("na_sales"))


def release_na_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's year, sales outside North America and North American share (%)."""
    total_sales = col("total_sales")
    na_sales = col("na_sales")
    return _sales(spark, data_dir).select(
        "title",
        "platform",
        year("release_date").alias("year"),
        (total_sales - na_sales).alias("elsewhere_sales"),
        percent(na_sales, total_sales).alias("na_share_pct"),
    )


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per year. Undated releases are counted under a null year."""
    by_year = _sales(spark, data_dir).groupBy(year("release_date").alias("year"))
    return by_year.agg(count("*").alias("releases"))


def sales_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count and the null counts of ``release_date`` and ``na_sales``."""
    return _sales(spark, data_dir).agg(
        count("*").alias("releases"),
        count_if(isnull("release_date")).alias("undated"),
        count_if(isnull("na_sales")).alias("missing_na"),
    )


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_sales")
