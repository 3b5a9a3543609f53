"""DuckDB SQL equivalents of the queries in ``event_log``."""

from tallyhouse.plans.common_sql import has_tags_sql
from tallyhouse.plans.league_sql import (
    MATCH,
    goal_flags_sql,
    published_tables_sql,
    records,
    results,
)
from tallyhouse.sources.schemas import MATCH_EVENTS

_TAG_LIST = "CASE WHEN tags IS NOT NULL THEN coalesce(list_aggr(tags, 'string_agg', ','), '') END"

LATEST_MESSAGES = """
SELECT * EXCLUDE (sent_at) FROM event_feed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id DESC) = 1
"""

MERGED_EVENTS = f"""
SELECT * FROM match_events WHERE event_id NOT IN (SELECT event_id FROM event_feed)
UNION ALL BY NAME ({LATEST_MESSAGES})
"""

FLAT_EVENTS = f"""
SELECT event_id, {MATCH}, event_type, event_team, {_TAG_LIST} AS tag_list,
       start_position.x AS start_x, start_position.y AS start_y,
       end_position.x AS end_x, end_position.y AS end_y
FROM match_events
"""

EVENT_TAG_FLAGS = f"""
SELECT event_id, {has_tags_sql("Accurate")} AS accurate, {has_tags_sql("Goal", "Accurate")} AS accurate_goal,
       {has_tags_sql("Own goal")} AS own_goal
FROM match_events
"""

MATCH_EVENT_COUNTS = """
SELECT match_id, count(*) AS events, count(*) FILTER (event_type = 'Pass') AS passes,
       count(*) FILTER (event_type = 'Shot') AS shots
FROM match_events GROUP BY match_id
"""

EVENT_LOG_LOAD = """
SELECT competition, season, count(*) AS events, count(DISTINCT match_id) AS matches,
       coalesce(sum(len(tags)), 0)::BIGINT AS tag_entries,
       count(start_position.x::BIGINT + start_position.y + end_position.x + end_position.y)
           AS located_events
FROM match_events GROUP BY ALL
"""

EVENT_LOG_REJECTS = """
SELECT event_id, match_id, 'unknown_kind' AS reason
FROM match_events ANTI JOIN event_kinds USING (event_type, sub_event)
UNION
SELECT event_id, match_id, 'unknown_tag'
FROM (SELECT event_id, match_id, unnest(tags) AS tag_name FROM match_events)
ANTI JOIN tag_names USING (tag_name)
UNION
SELECT event_id, match_id, 'unknown_team' FROM match_events
WHERE event_team IS NULL OR event_team NOT IN (home_team, away_team)
UNION
SELECT event_id, match_id, 'bad_clock' FROM match_events
WHERE event_period IS NULL OR event_period NOT IN ('1H', '2H')
   OR event_time IS NULL OR isnan(event_time) OR event_time < 0
UNION
SELECT event_id, match_id, 'bad_position' FROM match_events
WHERE start_position.x IS NULL OR start_position.y IS NULL
   OR least(start_position.x, start_position.y, end_position.x, end_position.y) < 0
   OR greatest(start_position.x, start_position.y, end_position.x, end_position.y) > 100
"""

EVENT_FEED_UPSERT = f"""
SELECT event_id, match_id, competition, season, event_type, event_team, event_player_id,
       event_time, {_TAG_LIST} AS tag_list, message_id,
       CASE WHEN message_id IS NULL THEN 'kept'
            WHEN event_id IN (SELECT event_id FROM match_events) THEN 'updated'
            ELSE 'inserted' END AS action
FROM ({MERGED_EVENTS})
"""

SEASON_RECORDS_REFRESH = f"""
WITH affected AS (
    SELECT competition, season, true AS hit FROM ({LATEST_MESSAGES})
    UNION SELECT competition, season, true FROM match_events SEMI JOIN event_feed USING (event_id)
)
SELECT * EXCLUDE (hit), hit IS NOT NULL AS refreshed
FROM ({records(f"({MERGED_EVENTS})")}) LEFT JOIN affected USING (competition, season)
"""

GOAL_LOG_MISMATCHES = f"""
SELECT {MATCH}, sum(home_team_goal)::BIGINT AS home_team_goals,
       sum(away_team_goal)::BIGINT AS away_team_goals,
       count(*) FILTER (beaten AND event_team = away_team) AS home_by_keeper,
       count(*) FILTER (beaten AND event_team = home_team) AS away_by_keeper
FROM (SELECT *, event_type = 'Save attempt' AND {has_tags_sql("Goal")} AS beaten FROM ({goal_flags_sql()}))
GROUP BY ALL HAVING home_team_goals <> home_by_keeper OR away_team_goals <> away_by_keeper
"""

ROUND_ROBIN_CHECK = f"""
WITH games AS (SELECT DISTINCT {MATCH} FROM match_events),
members AS (SELECT DISTINCT competition, season, unnest([home_team, away_team]) AS team FROM games),
pairs AS (
    SELECT h.competition, h.season, h.team AS host, a.team AS guest, count(match_id) AS meetings
    FROM members h JOIN members a USING (competition, season)
    LEFT JOIN games g ON g.competition = h.competition AND g.season = h.season
        AND g.home_team = h.team AND g.away_team = a.team
    GROUP BY ALL
)
SELECT competition, season, count(DISTINCT host) AS teams, sum(meetings)::BIGINT AS matches,
       count(*) FILTER (host <> guest) AS expected_fixtures,
       count(*) FILTER (host <> guest AND meetings = 0) AS missing_fixtures,
       count(*) FILTER (host <> guest AND meetings > 1) AS repeated_fixtures,
       bool_and(host = guest OR meetings = 1) AS complete
FROM pairs GROUP BY ALL
"""

TAG_USAGE = """
WITH entries AS (SELECT DISTINCT event_id, event_type, unnest(tags) AS tag FROM match_events),
kinds AS (SELECT event_type, count(*) AS total FROM match_events GROUP BY ALL)
SELECT e.event_type, tag, count(*) AS events, 100 * count(*) / total AS share_pct,
       tag IN (SELECT tag_name FROM tag_names) AS known
FROM entries e JOIN kinds k ON e.event_type IS NOT DISTINCT FROM k.event_type
WHERE tag IS NOT NULL GROUP BY e.event_type, tag, total
"""

_EVENTS_AFTER_FIRST_DELIVERY = """(
    SELECT * FROM (
        SELECT * FROM match_events
        UNION ALL BY NAME SELECT * FROM event_feed WHERE sent_at < '2019-09-01'
    )
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id DESC NULLS LAST) = 1
)"""

STORED_LOG_REPORT_JOB = " UNION ALL ".join(
    f"SELECT {stage} AS stage, * FROM ({published_tables_sql(events)})"
    for stage, events in enumerate(
        ["match_events", _EVENTS_AFTER_FIRST_DELIVERY, f"({MERGED_EVENTS})"]
    )
)

REPEATED_EVENTS = f"""
WITH marked AS (
    SELECT *, min(event_id) OVER alike AS original_event_id
    FROM match_events WINDOW alike AS (PARTITION BY {", ".join(MATCH_EVENTS.names[1:])})
),
originals AS (SELECT * FROM marked WHERE event_id = original_event_id)
SELECT event_id, original_event_id, {MATCH}, home_team_goal + away_team_goal > 0 AS inflates_score,
       logged.home_team_goals, logged.away_team_goals,
       corrected.home_team_goals AS corrected_home_goals,
       corrected.away_team_goals AS corrected_away_goals
FROM ({goal_flags_sql("marked")})
JOIN ({results()}) logged USING ({MATCH})
JOIN ({results("originals")}) corrected USING ({MATCH})
WHERE event_id <> original_event_id
"""
