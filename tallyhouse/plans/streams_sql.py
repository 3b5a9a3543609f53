"""DuckDB SQL equivalents of the final output tables of the queries in ``streams``."""

from tallyhouse.plans.common_sql import has_tags_sql
from tallyhouse.plans.deliveries_sql import DELIVERED_SALES
from tallyhouse.plans.evaluation_sql import HIT_RATE_AGGREGATES, SCORES_WITH_DISTANCE
from tallyhouse.plans.event_log_sql import MERGED_EVENTS, LATEST_MESSAGES
from tallyhouse.plans.league_sql import results, tables
from tallyhouse.plans.sensors_sql import COMPLETE_READING_PREDICATE, MEAN_AGGREGATES

_DEDUPLICATED_MESSAGES = "SELECT DISTINCT ON (message_id) * FROM event_feed"

STREAM_FEED_INGEST = f"""
SELECT message_id, sent_at, event_id, match_id, event_type, event_team, len(tags)::INT AS tag_count
FROM ({_DEDUPLICATED_MESSAGES})
"""

STREAM_PASS_WINDOWS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) AS window_start, match_id, event_team AS team,
       count(*) AS total_passes, count(*) FILTER ({has_tags_sql("Accurate")}) AS successful_passes,
       100 * avg({has_tags_sql("Accurate")}::INT) AS success_pct
FROM ({_DEDUPLICATED_MESSAGES}) WHERE event_type = 'Pass' GROUP BY ALL
"""

STREAM_GOAL_CONFIRMATION = f"""
WITH messages AS (
    SELECT *, {has_tags_sql("Own goal")} OR {has_tags_sql("Goal", "Accurate")} AS is_goal FROM ({_DEDUPLICATED_MESSAGES})
), keepers AS (
    SELECT * FROM messages WHERE NOT is_goal AND event_type = 'Save attempt' AND {has_tags_sql("Goal")}
)
SELECT g.message_id, g.event_id, g.match_id, k.message_id AS keeper_message_id,
       k.message_id IS NOT NULL AS confirmed
FROM messages g LEFT JOIN keepers k
    ON k.match_id = g.match_id AND abs(epoch_us(k.sent_at) - epoch_us(g.sent_at)) <= 60000000
WHERE g.is_goal
QUALIFY 1 = row_number() OVER (
    PARTITION BY g.message_id ORDER BY abs(epoch_us(k.sent_at) - epoch_us(g.sent_at)), k.message_id
)
"""

STREAM_MATCH_SCORES = f"""
SELECT * FROM ({results(f"({MERGED_EVENTS})")}) SEMI JOIN event_feed USING (match_id)
"""

STREAM_LEAGUE_TABLES = f"""
SELECT * EXCLUDE (season) FROM ({tables(f"({LATEST_MESSAGES})")}) WHERE season = '2019-2020'
"""

STREAM_PUBLISHER_TOTALS = f"""
SELECT publisher, count(*) AS releases, count(*) - count(na_sales) AS missing_rows,
       sum(na_sales) AS na_total
FROM ({DELIVERED_SALES}) WHERE year(release_date) BETWEEN 2006 AND 2015 GROUP BY publisher
"""

STREAM_SENSOR_HOURLY = f"""
SELECT site_id, floor(unix_time / 3600)::BIGINT * 3600 AS hour_start, count(*) AS readings,
       count(*) FILTER ({COMPLETE_READING_PREDICATE}) AS complete_readings, {MEAN_AGGREGATES}
FROM sensor_minutes WHERE unix_time IS NOT NULL GROUP BY site_id, hour_start
"""

STREAM_MODEL_MONITOR = f"""
SELECT scored_at::DATE AS day, model_name, label_name, {HIT_RATE_AGGREGATES}
FROM ({SCORES_WITH_DISTANCE})
WHERE judged AND scored_at IS NOT NULL AND (
    label_name = 'month' AND true_label BETWEEN 1 AND 12
    OR label_name = 'hour' AND true_label BETWEEN 0 AND 23
)
GROUP BY ALL
"""
