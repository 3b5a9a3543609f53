"""DuckDB SQL equivalents of the queries in ``deliveries``."""

from tallyhouse.plans.sales_sql import top_publisher_by_year_sql
from tallyhouse.sources.schemas import GAME_SALES

_COLUMNS = ", ".join(GAME_SALES.names)

_PARSED_LINES = r"""
SELECT *, cells[1] AS title, cells[2] AS publisher, cells[3] AS developer,
       CASE WHEN regexp_full_match(cells[4], '\d{4}-\d\d-\d\d') AND cells[4] >= '0001'
            THEN TRY_CAST(cells[4] AS DATE) END AS release_date,
       cells[5] AS platform,
       TRY_CAST(cells[6] AS DOUBLE) AS total_sales, TRY_CAST(cells[7] AS DOUBLE) AS na_sales,
       TRY_CAST(cells[8] AS DOUBLE) AS japan_sales, TRY_CAST(cells[9] AS DOUBLE) AS pal_sales,
       TRY_CAST(cells[10] AS DOUBLE) AS other_sales, TRY_CAST(cells[11] AS DOUBLE) AS user_score,
       TRY_CAST(cells[12] AS DOUBLE) AS critic_score
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text || '|', '("[^"]*"|[^|]*)\|', 1),
        lambda cell: nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '')
    ) AS cells
    FROM game_sales_lines WHERE line_no <> 1 AND regexp_matches(line_text, '\S')
)
"""

DELIVERED_SALES = f"SELECT {_COLUMNS} FROM ({_PARSED_LINES})"

SALES_CSV_LOAD = DELIVERED_SALES

SALES_CSV_REJECTS = f"""
SELECT line_id, file_name, line_no,
       CASE WHEN len(cells) <> 12 THEN 'cell_count'
            WHEN cells[4] IS NOT NULL AND release_date IS NULL THEN 'bad_date'
            WHEN len(list_filter(
                cells[6:12], lambda cell: cell IS NOT NULL AND TRY_CAST(cell AS DOUBLE) IS NULL
            )) > 0 THEN 'bad_number'
       END AS reason,
       line_text
FROM ({_PARSED_LINES}) WHERE reason IS NOT NULL
"""

SALES_UPSERT = f"""
WITH winners AS (
    SELECT {_COLUMNS} FROM ({_PARSED_LINES})
    WHERE len(cells) = 12 AND title IS NOT NULL AND platform IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY title, platform)
)
SELECT *, 'kept' AS action FROM game_sales ANTI JOIN winners USING (title, platform)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN game_sales USING (title, platform)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN game_sales USING (title, platform)
"""

STORED_AND_DELIVERED_SALES = f"SELECT * FROM game_sales UNION ALL {DELIVERED_SALES}"

SALES_REPORT_JOB = top_publisher_by_year_sql(f"({DELIVERED_SALES})")
