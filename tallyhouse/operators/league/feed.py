"""Reports on live feed messages, using the send time as event time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnotnull,
    last,
    least,
    lit,
    struct,
    timestamp_diff,
    when,
)

from tallyhouse.functions.calendar import floor_to
from tallyhouse.functions.football import DEFAULT_EVENT_RULES, EventRules
from tallyhouse.operators.league.passing import pass_aggregates

CONFIRMATION_WINDOW_SECONDS = 60


def extract_pass_messages(
    messages: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Select pass messages with the passing ``team`` and an ``accurate`` flag."""
    team = col("event_team").alias("team")
    accurate = rules.is_successful_pass().alias("accurate")
    passes = messages.filter(rules.is_pass())
    return passes.select("message_id", "sent_at", "match_id", team, accurate)


def pass_windows(passes: DataFrame, duration: str = "15 minutes") -> DataFrame:
    """Aggregate ``extract_pass_messages`` output by window, match and team. Supports streaming."""
    return (
        passes.groupBy(F.window("sent_at", duration), "match_id", "team")
        .agg(*pass_aggregates(col("accurate")))
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def extract_goal_signals(
    messages: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Select messages reporting a goal (``is_goal``) or a beaten keeper, with ``sent_micros``."""
    is_goal = rules.is_own_goal() | rules.is_goal()
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return messages.filter(is_goal | rules.is_keeper_beaten()).select(
        "message_id",
        "event_id",
        "match_id",
        timestamp_diff("MICROSECOND", epoch, "sent_at").alias("sent_micros"),
        is_goal.alias("is_goal"),
    )


def confirm_goals(
    goals: DataFrame,
    keepers: DataFrame,
    window_seconds: int = CONFIRMATION_WINDOW_SECONDS,
) -> DataFrame:
    """Join each goal to the nearest keeper message in the same match (a nearest as-of join).

    Both inputs come from ``extract_goal_signals``. The message must be within ``window_seconds``,
    and ties go to the lowest id. To avoid comparing all pairs, a match's distinct timestamps are
    grouped into buckets of ``window_seconds``. Keeper messages are replicated to both adjacent
    buckets, and a window scan in each direction finds the nearest one on that side.
    """
    window_micros = window_seconds * 1_000_000
    join_keys = ["match_id", "sent_micros"]
    sent_micros = col("sent_micros")
    bucket = floor_to(sent_micros, window_micros)
    nearby_buckets = explode(
        array(bucket - window_micros, bucket, bucket + window_micros)
    )
    bucketed_goals = goals.select(
        *join_keys, bucket.alias("stretch"), lit(True).alias("has_goal")
    )
    bucketed_keepers = keepers.select(
        *join_keys, nearby_buckets.alias("stretch"), "message_id"
    )
    timeline = (
        bucketed_goals.unionByName(bucketed_keepers, allowMissingColumns=True)
        .groupBy(*join_keys, "stretch")
        .agg(bool_or("has_goal").alias("has_goal"), F.min("message_id").alias("keeper"))
    )

    def find_last_keeper(order: Column) -> Column:
        window = Window.partitionBy("match_id", "stretch").orderBy(order)
        candidate = when(isnotnull("keeper"), struct(sent_micros, "keeper"))
        keeper = last(candidate, ignorenulls=True).over(window)
        gap = F.abs(keeper["sent_micros"] - sent_micros)
        return when(
            gap <= window_micros, struct(gap.alias("gap"), keeper["keeper"].alias("id"))
        )

    nearest_id = least(
        find_last_keeper(sent_micros.asc()), find_last_keeper(sent_micros.desc())
    )["id"]
    nearest_keepers = timeline.withColumn("keeper_message_id", nearest_id).filter(
        "has_goal"
    )
    return (
        goals.join(nearest_keepers, join_keys)
        .select("message_id", "event_id", "match_id", "keeper_message_id")
        .withColumn("confirmed", isnotnull("keeper_message_id"))
    )
