"""Helpers for inspecting Spark query plans."""

from pyspark.sql import DataFrame


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_details(df: DataFrame, prefix: str) -> str:
    """Return the formatted plan lines that start with ``prefix``, e.g. ``PushedFilters``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    return "\n".join(line for line in plan.splitlines() if line.startswith(prefix))


def has_broadcast_hint(df: DataFrame) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()
