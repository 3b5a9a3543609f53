"""DuckDB SQL equivalents of the queries in ``play``."""

from tallyhouse.plans.common_sql import has_tags_sql
from tallyhouse.plans.league_sql import MATCH, PASS_COUNTS, PASS_RATIOS, goal_flags_sql

_ON_PITCH = "start_position.x BETWEEN 0 AND 100 AND start_position.y BETWEEN 0 AND 100"
_START_ZONE = """
    least(start_position.x // 10, 9) AS zone_x, least(start_position.y // 10, 9) AS zone_y
"""

MATCH_PASSES = PASS_COUNTS

HOME_SIDE_PASSES = """
SELECT event_id, match_id, event_team, event_player_id, sub_event
FROM match_events WHERE event_type = 'Pass' AND event_team = home_team
"""

PASS_RATIOS_ALL_SEASONS = f"""
SELECT competition, season, team, pass_ratio AS pass_success_ratio FROM ({PASS_RATIOS})
"""

SEASON_PASS_RATIO = f"""
SELECT * EXCLUDE (season) FROM ({PASS_RATIOS_ALL_SEASONS}) WHERE season = '2017-2018'
ORDER BY pass_success_ratio NULLS LAST, competition, team NULLS LAST
"""

_RATED_TEAMS = f"""
SELECT * FROM ({SEASON_PASS_RATIO}) WHERE team IS NOT NULL AND pass_success_ratio IS NOT NULL
"""

WORST_PASSERS_OVERALL = (
    f"{_RATED_TEAMS} ORDER BY pass_success_ratio, competition, team LIMIT 5"
)

WORST_PASSERS_PER_LEAGUE = f"""{_RATED_TEAMS}
QUALIFY row_number() OVER (PARTITION BY competition ORDER BY pass_success_ratio, team) = 1
ORDER BY pass_success_ratio, competition
"""

PLAYER_PASS_ACCURACY = f"""
WITH passes AS (
    SELECT competition, season, event_team AS team, event_player_id, match_id,
           {has_tags_sql("Accurate")}::INT AS arrived
    FROM match_events WHERE event_type = 'Pass' AND event_team IS NOT NULL
), teams AS (
    SELECT competition, season, team, 100 * avg(arrived) AS team_success_pct
    FROM passes GROUP BY ALL
)
SELECT competition, season, team, event_player_id, count(DISTINCT match_id) AS matches,
       count(*) AS total_passes, sum(arrived)::BIGINT AS successful_passes,
       100 * avg(arrived) AS success_pct, team_success_pct
FROM passes JOIN teams USING (competition, season, team)
WHERE event_player_id IS NOT NULL GROUP BY ALL
"""

PASS_ZONE_ACCURACY = f"""
SELECT competition, season, {_START_ZONE}, count(*) AS total_passes,
       count(*) FILTER ({has_tags_sql("Accurate")}) AS successful_passes,
       100 * avg({has_tags_sql("Accurate")}::INT) AS success_pct,
       avg(end_position.x::BIGINT - start_position.x)
           FILTER (end_position.x BETWEEN 0 AND 100) AS mean_gain
FROM match_events WHERE event_type = 'Pass' AND {_ON_PITCH} GROUP BY ALL
"""

TOP_SCORERS = f"""
WITH scorers AS (
    SELECT competition, season, event_player_id, count(*) AS goals,
           count(DISTINCT match_id) AS scoring_matches
    FROM ({goal_flags_sql()})
    WHERE goal > own_goal AND event_team IN (home_team, away_team) AND event_player_id IS NOT NULL
    GROUP BY ALL
)
SELECT competition, season, (row_number() OVER best_first)::INT AS pos, event_player_id, goals,
       scoring_matches
FROM scorers
WINDOW best_first AS (PARTITION BY competition, season ORDER BY goals DESC, event_player_id)
QUALIFY pos <= 10
"""

SCORE_TIMELINE = f"""
SELECT event_id, match_id, event_period, event_time,
       if(home_team_goal = 1, home_team, away_team) AS scoring_team, own_goal = 1 AS own_goal,
       (sum(home_team_goal) OVER so_far)::BIGINT AS home_score,
       (sum(away_team_goal) OVER so_far)::BIGINT AS away_score
FROM ({goal_flags_sql()}) WHERE home_team_goal + away_team_goal > 0
WINDOW so_far AS (
    PARTITION BY {MATCH} ORDER BY event_period NULLS LAST, event_time NULLS LAST, event_id
)
"""

POSSESSION_SPELLS = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY match_id, event_period ORDER BY event_time, event_id
    ) AS in_half
    FROM match_events
    WHERE event_period IN ('1H', '2H') AND event_team IS NOT NULL AND event_time IS NOT NULL
), islands AS (
    SELECT *, in_half - row_number() OVER (
        PARTITION BY match_id, event_period, event_team ORDER BY in_half
    ) AS island
    FROM numbered
)
SELECT arg_min(event_id, in_half) AS first_event_id, match_id, event_period, event_team AS team,
       count(*) AS events, count(*) FILTER (event_type = 'Pass') AS passes,
       min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) FILTER (event_type = 'Shot') > 0 AS has_shot
FROM islands GROUP BY match_id, event_period, event_team, island
"""

PITCH_THREAT_VALUES = f"""
WITH RECURSIVE moves AS (
    SELECT competition, {_START_ZONE}, (event_type = 'Shot' AND goal > own_goal)::INT AS scored,
           event_type = 'Pass' AND {has_tags_sql("Accurate")} AND end_position.x BETWEEN 0 AND 100
               AND end_position.y BETWEEN 0 AND 100 AS arrived,
           least(end_position.x // 10, 9) AS end_x, least(end_position.y // 10, 9) AS end_y
    FROM ({goal_flags_sql()}) WHERE event_type IN ('Pass', 'Shot') AND {_ON_PITCH}
), zones AS (
    SELECT 1 AS step, competition, zone_x, zone_y, count(*) AS actions,
           sum(scored)::BIGINT AS goals, avg(scored) AS threat
    FROM moves GROUP BY ALL
    UNION ALL
    SELECT here.step + 1, here.competition, here.zone_x, here.zone_y, here.actions, here.goals,
           avg(scored + coalesce(if(arrived, there.threat, 0), 0))
    FROM zones here JOIN moves USING (competition, zone_x, zone_y)
    LEFT JOIN zones there
        ON there.competition = here.competition AND there.zone_x = end_x AND there.zone_y = end_y
    WHERE here.step < 10 GROUP BY ALL
)
SELECT * EXCLUDE (step) FROM zones WHERE step = 10
"""
