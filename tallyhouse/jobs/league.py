"""Jobs that publish scores, league tables and pass reports from the event log."""

from pyspark.sql import DataFrame

from tallyhouse.functions.football import DEFAULT_EVENT_RULES, EventRules
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.operators.league import matches, passing, standings
from tallyhouse.operators.league.matches import (
    REPORT_COMPETITION,
    REPORT_SEASON,
    filter_league_season,
)
from tallyhouse.sources.store import StoredTable
from tallyhouse.workspace import persisted

LEAGUE_REPORT = "league_report_job"
LEAGUE_RESULTS = (
    "match_results",
    "season_records",
    "league_table",
    "match_passes",
    "worst_passers_overall",
    LEAGUE_REPORT,
)


def write_league_reports(
    events: DataFrame,
    output: ReportFolder,
    season: str = REPORT_SEASON,
    competition: str = REPORT_COMPETITION,
    rules: EventRules = DEFAULT_EVENT_RULES,
) -> None:
    """Write all ``LEAGUE_RESULTS`` reports from a single scan of the event log.

    Scores, records and pass counts cover all seasons. The league table is filtered to
    ``competition`` and ``season``. The worst passers and ``LEAGUE_REPORT`` (each league's top two
    teams) are filtered to ``season``.
    """
    with persisted(matches.preaggregate_event_counts(events, rules)) as counts_df:
        results = matches.aggregate_final_scores(counts_df)
        passes = matches.aggregate_pass_counts(counts_df)
        records = standings.season_records(results)
        league_tables = standings.league_tables(filter_league_season(results, season))
        ratios = passing.compute_season_pass_ratios(
            filter_league_season(passes, season)
        )
        league_table = filter_league_season(
            league_tables, competition=competition
        ).drop(*matches.LEAGUE_SEASON_KEYS)
        # Write one report first to populate the cache, so concurrent writes don't rescan the log.
        output.write("match_results", results)
        output.write_all(
            {
                "season_records": records.orderBy("season", "competition", "team"),
                "league_table": league_table.orderBy("pos"),
                "match_passes": passes,
                "worst_passers_overall": passing.get_worst_passing_teams(ratios).drop(
                    "season"
                ),
                LEAGUE_REPORT: standings.best_teams(
                    league_tables, ratios, by="position"
                ).drop("season"),
            }
        )


def write_best_teams(output: ReportFolder, season: str = REPORT_SEASON) -> None:
    """Write each league's top two teams by points per game, using saved scores and pass counts."""
    league_tables = standings.league_tables(
        filter_league_season(output.read("match_results"), season)
    )
    ratios = passing.compute_season_pass_ratios(
        filter_league_season(output.read("match_passes"), season)
    )
    output.write(
        "best_teams", standings.best_teams(league_tables, ratios).drop("season")
    )


def publish_tables(
    events: DataFrame, path: str, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Write all league tables, with pass ratios, as CSV partitioned by season.

    Returns the output read back with its stored schema, so ``gd`` remains a signed string.
    """
    results, passes = matches.compute_results_and_passes(events, rules)
    ratios = passing.compute_season_pass_ratios(passes)
    standings_df = standings.with_pass_ratio(standings.league_tables(results), ratios)
    output_table = StoredTable(
        events.sparkSession, path, partition_by=["season"], file_format="csv"
    )
    output_table.write(standings_df.hint("rebalance", "season", "competition"))
    return output_table.read()
