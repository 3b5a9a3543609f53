"""DuckDB SQL for the row counts returned by ``all_reports``."""

from tallyhouse.plans import deliveries_sql, league_sql, play_sql

_REPORT_QUERIES = {
    "sales_report_job": deliveries_sql.SALES_REPORT_JOB,
    "match_results": league_sql.MATCH_RESULTS,
    "season_records": league_sql.SEASON_RECORDS,
    "league_table": league_sql.LEAGUE_TABLE,
    "match_passes": play_sql.MATCH_PASSES,
    "worst_passers_overall": play_sql.WORST_PASSERS_OVERALL,
    "league_report_job": league_sql.LEAGUE_REPORT_JOB,
    "sensor_experiment_job": "SELECT unnest(generate_series(1, 8)) AS case_id",
}

RUN_ALL_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in _REPORT_QUERIES.items()
)
