"""DuckDB SQL equivalents of the queries in ``sales``."""

from tallyhouse.plans.common_sql import round_half_up_sql


def top_publisher_cte_sql(source: str = "game_sales", figure: str = "na_sales") -> str:
    """Build the CTEs ``period`` (2006-2015 releases) and ``leader`` (their top publisher)."""
    return f"""
    WITH period AS (SELECT * FROM {source} WHERE year(release_date) BETWEEN 2006 AND 2015),
    leader AS (
        SELECT publisher, sum({figure}) AS total, count(*) - count({figure}) AS missing_rows
        FROM period WHERE publisher IS NOT NULL
        GROUP BY publisher HAVING count({figure}) > 0
        ORDER BY {round_half_up_sql(f"sum({figure})")} DESC, publisher LIMIT 1
    )"""


def top_publisher_by_year_sql(source: str) -> str:
    return f"""{top_publisher_cte_sql(source)}
    SELECT publisher, missing_rows, CAST(year(release_date) AS INT) AS year,
           {round_half_up_sql("sum(na_sales)")} AS na_total, {round_half_up_sql("sum(total_sales)")} AS global_total
    FROM period JOIN leader USING (publisher) GROUP BY ALL ORDER BY year"""


PUBLISHER_TOTALS = """
SELECT publisher, sum(na_sales) AS na_total
FROM game_sales WHERE year(release_date) BETWEEN 2006 AND 2015 GROUP BY publisher
"""

PUBLISHER_TOTALS_FILE = PUBLISHER_TOTALS

HIGHEST_PUBLISHER_TOTAL = f"SELECT max(na_total) AS na_total FROM ({PUBLISHER_TOTALS})"

TOP_PUBLISHER = (
    f"{top_publisher_cte_sql()} SELECT publisher, total AS na_total FROM leader"
)

TOP_PUBLISHER_MISSING = (
    f"{top_publisher_cte_sql()} SELECT publisher, missing_rows FROM leader"
)

TOP_PUBLISHER_YEARLY = f"""
SELECT year, na_total, global_total FROM ({top_publisher_by_year_sql("game_sales")}) ORDER BY year
"""

TOP_PUBLISHER_RELEASES = f"""{top_publisher_cte_sql()}
SELECT publisher, title, platform, release_date, CAST(year(release_date) AS INT) AS year,
       total_sales, na_sales
FROM period JOIN leader USING (publisher)
"""

JAPAN_LEADER_RELEASES = f"""{top_publisher_cte_sql(figure="japan_sales")}
SELECT publisher, title, platform, CAST(year(release_date) AS INT) AS year, japan_sales
FROM period JOIN leader USING (publisher)
"""

REGIONAL_LEADERS_BY_YEAR = f"""
WITH figures AS (
    SELECT CAST(year(release_date) AS INT) AS year, publisher,
           unnest(['na', 'japan', 'pal', 'other']) AS region,
           unnest([na_sales, japan_sales, pal_sales, other_sales]) AS sold
    FROM game_sales WHERE release_date IS NOT NULL
), markets AS (
    SELECT year, region, {round_half_up_sql("sum(sold)")} AS market_total FROM figures GROUP BY ALL
), publishers AS (
    SELECT year, region, publisher, {round_half_up_sql("sum(sold)")} AS total
    FROM figures WHERE publisher IS NOT NULL AND sold IS NOT NULL GROUP BY ALL
)
SELECT year, region, publisher, total, market_total,
       100 * total / nullif(market_total, 0) AS share_pct
FROM publishers JOIN markets USING (year, region)
QUALIFY row_number() OVER (PARTITION BY year, region ORDER BY total DESC, publisher) = 1
"""

PUBLISHER_SALES_COVERAGE = """
SELECT publisher, count(*) AS releases, count(DISTINCT title) AS titles,
       count(*) - count(release_date) AS undated,
       count(*) - count(total_sales) AS missing_total,
       count(*) - count(na_sales) AS missing_na,
       count(*) - count(japan_sales) AS missing_japan,
       count(*) - count(pal_sales) AS missing_pal,
       count(*) - count(other_sales) AS missing_other,
       count(*) FILTER (
           abs(total_sales - list_sum([na_sales, japan_sales, pal_sales, other_sales])) > 0.025
       ) AS inconsistent
FROM game_sales GROUP BY publisher
"""

PUBLISHER_MARKET_SHARE = f"""
WITH totals AS (
    SELECT publisher, CAST(year(release_date) AS INT) AS year,
           {round_half_up_sql("sum(total_sales)")} AS global_total
    FROM game_sales
    WHERE publisher IS NOT NULL AND release_date IS NOT NULL AND total_sales IS NOT NULL
    GROUP BY ALL
)
SELECT t.*,
       CAST(rank() OVER (PARTITION BY t.year ORDER BY t.global_total DESC) AS INT) AS year_rank,
       100 * t.global_total
           / nullif({round_half_up_sql("sum(t.global_total) OVER (PARTITION BY t.year)")}, 0) AS share_pct,
       earlier.global_total AS prior_total
FROM totals t
LEFT JOIN totals earlier ON earlier.publisher = t.publisher AND earlier.year = t.year - 1
"""

TOP_TITLES_PER_PLATFORM = f"""
WITH totals AS (
    SELECT platform, title, {round_half_up_sql("sum(total_sales)")} AS global_total
    FROM game_sales
    WHERE platform IS NOT NULL AND title IS NOT NULL AND total_sales IS NOT NULL GROUP BY ALL
)
SELECT platform, CAST(row_number() OVER best_first AS INT) AS pos, title, global_total
FROM totals WINDOW best_first AS (PARTITION BY platform ORDER BY global_total DESC, title)
QUALIFY pos <= 10
"""

PLATFORM_TOTALS = """
SELECT platform, sum(total_sales) AS global_total, sum(na_sales) AS na_total,
       sum(japan_sales) AS japan_total, sum(pal_sales) AS pal_total,
       sum(other_sales) AS other_total
FROM game_sales GROUP BY platform
"""

TOP_PLATFORM = f"""
SELECT platform, global_total FROM ({PLATFORM_TOTALS})
WHERE platform IS NOT NULL AND global_total IS NOT NULL
ORDER BY {round_half_up_sql("global_total")} DESC, platform LIMIT 1
"""

PLATFORM_MEAN_SCORES = f"""
SELECT platform, {round_half_up_sql("avg(critic_score)")} AS critic_score,
       {round_half_up_sql("avg(user_score)", 0)} AS user_stars
FROM game_sales GROUP BY platform
"""

BEST_SELLING_RELEASES = """
SELECT title, platform, total_sales FROM game_sales
WHERE title IS NOT NULL AND platform IS NOT NULL AND NOT isnan(total_sales)
ORDER BY total_sales DESC, title, platform LIMIT 20
"""

REPORT_PERIOD_RELEASES = (
    "SELECT * FROM game_sales WHERE year(release_date) BETWEEN 2006 AND 2015"
)

RELEASES_WITHOUT_NA_SALES = "SELECT * FROM game_sales WHERE na_sales IS NULL"

RELEASE_NA_SHARES = """
SELECT title, platform, CAST(year(release_date) AS INT) AS year,
       total_sales - na_sales AS elsewhere_sales,
       100 * na_sales / nullif(total_sales, 0) AS na_share_pct
FROM game_sales
"""

RELEASES_PER_YEAR = """
SELECT CAST(year(release_date) AS INT) AS year, count(*) AS releases FROM game_sales GROUP BY ALL
"""

SALES_ROW_COUNTS = """
SELECT count(*) AS releases, count(*) - count(release_date) AS undated,
       count(*) - count(na_sales) AS missing_na
FROM game_sales
"""
