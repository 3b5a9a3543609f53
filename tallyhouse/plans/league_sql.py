"""DuckDB SQL equivalents of the queries in ``league``."""

from tallyhouse.plans.common_sql import round_half_up_sql, has_tags_sql

MATCH = "match_id, competition, season, home_team, away_team"


def goal_flags_sql(events: str = "match_events") -> str:
    """Build a query that adds the four goal flags to each event."""
    return f"""
    SELECT *, {has_tags_sql("Goal", "Accurate")}::INT AS goal, {has_tags_sql("Own goal")}::INT AS own_goal,
           coalesce(event_team = home_team AND goal > own_goal
                    OR event_team = away_team AND own_goal = 1, false)::INT AS home_team_goal,
           coalesce(event_team = away_team AND goal > own_goal
                    OR event_team = home_team AND own_goal = 1, false)::INT AS away_team_goal
    FROM {events}"""


def results(events: str = "match_events") -> str:
    return f"""
    SELECT {MATCH}, sum(home_team_goal)::BIGINT AS home_team_goals,
           sum(away_team_goal)::BIGINT AS away_team_goals
    FROM ({goal_flags_sql(events)}) GROUP BY ALL"""


def team_matches_sql(events: str = "match_events") -> str:
    """Build a query that unpivots each match into one row per team."""
    return f"""
    SELECT competition, season, at_home,
           if(at_home, home_team, away_team) AS team,
           if(at_home, away_team, home_team) AS opponent,
           if(at_home, home_team_goals, away_team_goals) AS scored,
           if(at_home, away_team_goals, home_team_goals) AS conceded,
           3 * (scored > conceded)::INT + (scored = conceded)::INT AS points
    FROM ({results(events)}), (VALUES (true), (false)) venues(at_home)"""


_RECORD = """
    count(*) AS games, count(*) FILTER (scored > conceded) AS wins,
    count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS losses,
    sum(scored)::BIGINT AS goals_scored, sum(conceded)::BIGINT AS goals_conceded
"""


def records(events: str = "match_events") -> str:
    return f"""
    SELECT competition, season, team, {_RECORD}, sum(points)::BIGINT AS points
    FROM ({team_matches_sql(events)}) GROUP BY ALL"""


def tables(events: str = "match_events") -> str:
    return f"""
    SELECT competition, season, (row_number() OVER standing)::INT AS pos, team, games AS pld,
           wins AS w, draws AS d, losses AS l, goals_scored AS gf, goals_conceded AS ga,
           if(gf = ga, '0', printf('%+d', gf - ga)) AS gd, points AS pts
    FROM ({records(events)})
    WINDOW standing AS (
        PARTITION BY competition, season
        ORDER BY points DESC, goals_scored - goals_conceded DESC, goals_scored DESC, team
    )"""


def pass_counts_sql(events: str = "match_events") -> str:
    return f"""
    SELECT match_id, event_team AS team, competition, season,
           count(*) FILTER (event_type = 'Pass' AND {has_tags_sql("Accurate")}) AS successful_passes,
           count(*) FILTER (event_type = 'Pass') AS total_passes
    FROM {events} GROUP BY ALL"""


def pass_ratios_sql(events: str = "match_events") -> str:
    return f"""
    SELECT competition, season, team,
           {round_half_up_sql("avg(100 * successful_passes / nullif(total_passes, 0))")} AS pass_ratio
    FROM ({pass_counts_sql(events)}) GROUP BY ALL"""


def published_tables_sql(events: str = "match_events") -> str:
    return f"""
    SELECT * FROM ({tables(events)})
    LEFT JOIN ({pass_ratios_sql(events)}) USING (competition, season, team)"""


PASS_COUNTS = pass_counts_sql()
PASS_RATIOS = pass_ratios_sql()

GOAL_ATTRIBUTION = f"""
SELECT event_id, match_id, event_team, goal, own_goal, home_team_goal, away_team_goal
FROM ({goal_flags_sql()})
"""

MATCH_RESULTS = results()

CAMEL_CASE_RESULTS = f"""
SELECT * FROM ({MATCH_RESULTS})
    renamed(matchId, competition, season, homeTeam, awayTeam, homeTeamGoals, awayTeamGoals)
"""

MATCH_OUTCOMES = f"""
SELECT {MATCH}, ['away', 'draw', 'home'][2 + sign(home_team_goals - away_team_goals)] AS outcome
FROM ({MATCH_RESULTS})
"""

RESULTS_BY_MARGIN = f"""
SELECT * FROM ({MATCH_RESULTS})
ORDER BY abs(home_team_goals - away_team_goals) DESC, home_team_goals + away_team_goals DESC,
         {MATCH}
"""

TEAM_MATCH_ROWS = f"""
SELECT competition, season, team, scored AS goals_scored, conceded AS goals_conceded, points,
       1 AS games, (scored > conceded)::INT AS wins, (scored = conceded)::INT AS draws,
       (scored < conceded)::INT AS losses
FROM ({team_matches_sql()})
"""

SEASON_RECORDS = f"{records()} ORDER BY season, competition, team"

GOAL_DIFFERENCES = f"""
SELECT competition, season, team, gf - ga AS goal_difference, gd FROM ({tables()})
"""

TEAM_RATES = f"""
SELECT competition, season, team, avg(points) AS points_per_game,
       avg(scored - conceded) AS margin_per_game, 100 * avg((scored > conceded)::INT) AS win_pct
FROM ({team_matches_sql()}) GROUP BY ALL
"""

HEAD_TO_HEAD = f"""
SELECT competition, team, opponent, {_RECORD},
       sum(if(at_home, points, 0))::BIGINT AS home_points,
       sum(if(at_home, 0, points))::BIGINT AS away_points
FROM ({team_matches_sql()}) GROUP BY ALL
"""

LEAGUE_TABLE = f"""
SELECT * EXCLUDE (competition, season) FROM ({tables()})
WHERE competition = 'English Premier League' AND season = '2017-2018' ORDER BY pos
"""

LEAGUE_POSITIONS = f"SELECT competition, season, team, pos, pts FROM ({tables()})"

CHAMPIONS_AND_RUNNERS_UP = f"{LEAGUE_POSITIONS} WHERE pos <= 2"

ALL_TIME_TABLE = f"""
SELECT row_number() OVER standing AS pos, * EXCLUDE (pos) FROM ({tables()})
WINDOW standing AS (ORDER BY pts DESC, gf - ga DESC, gf DESC, team, competition, season)
"""

RECORDS_WITH_PASS_RATIO = f"""
SELECT * FROM ({records()}) LEFT JOIN ({PASS_RATIOS}) USING (competition, season, team)
"""

LEAGUE_TABLES_ALL = published_tables_sql()


def _top_two_per_league_sql(order: str) -> str:
    return f"""
    SELECT team, competition AS league, pos, pld, w, d, l, gf, ga, gd, pts,
           {round_half_up_sql("pts / pld")} AS avg, pass_ratio
    FROM ({LEAGUE_TABLES_ALL}) WHERE season = '2017-2018'
    QUALIFY row_number() OVER (PARTITION BY competition ORDER BY {order}) <= 2
    ORDER BY avg DESC, league, team"""


BEST_TEAMS = _top_two_per_league_sql("pts / pld DESC, pos")

LEAGUE_REPORT_JOB = _top_two_per_league_sql("pos")

LEAGUE_REPORT_TOTALS = f"""
SELECT competition, season, count(DISTINCT ({MATCH})) AS matches,
       sum(home_team_goal + away_team_goal)::BIGINT AS goals,
       2 * matches AS games, goals AS goals_scored,
       count(*) FILTER (event_type = 'Pass') AS total_passes
FROM ({goal_flags_sql()}) GROUP BY competition, season
"""
