"""Data quality checks and metrics for the event log."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    ifnull,
    isnotnull,
    lit,
    posexplode,
    when,
)

from tallyhouse.functions.football import (
    HALVES,
    DEFAULT_EVENT_RULES,
    EventRules,
    is_team_in_match,
    is_within_pitch_bounds,
)
from tallyhouse.functions.numeric import all_present, flag, percent
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.league.matches import LEAGUE_SEASON_KEYS, MATCH_KEYS

MAX_INLINE_TAGS = 1_000

# HLL sketches with 2**14 buckets estimate a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14
_COORDINATES = [
    "start_position.x",
    "start_position.y",
    "end_position.x",
    "end_position.y",
]


def with_reject_reasons(
    events: DataFrame,
    kinds: DataFrame,
    tag_names: DataFrame,
    max_inline: int = MAX_INLINE_TAGS,
) -> DataFrame:
    """Add ``reasons``, the list of validation rules an event fails. It is empty for valid events."""
    allowed_kinds = kinds.select(
        "event_type", "sub_event", lit(True).alias("kind_ok")
    ).distinct()
    checked = _with_tag_check(events, tag_names, max_inline).join(
        allowed_kinds, ["event_type", "sub_event"], "left"
    )
    has_valid_time = all_present(["event_time"]) & (col("event_time") >= 0)
    out_of_bounds = reduce(
        or_, (~is_within_pitch_bounds(col(name)) for name in _COORDINATES)
    )
    checks = {
        "unknown_kind": col("kind_ok"),
        "unknown_tag": col("tags_ok"),
        "unknown_team": is_team_in_match(),
        "bad_clock": col("event_period").isin(*HALVES) & has_valid_time,
        "bad_position": _has_coordinates("start_position")
        & ~out_of_bounds.eqNullSafe(True),
    }
    failures = [
        when(~check.eqNullSafe(True), reason) for reason, check in checks.items()
    ]
    return checked.select(
        *events.columns, array_compact(array(*failures)).alias("reasons")
    )


def summarize_event_log(events: DataFrame) -> DataFrame:
    """Count events, matches, tag entries and events with both positions per league season."""
    has_positions = _has_coordinates("start_position") & _has_coordinates(
        "end_position"
    )
    return events.groupBy(*LEAGUE_SEASON_KEYS).agg(
        count("*").alias("events"),
        count_distinct("match_id").alias("matches"),
        F.sum(ifnull(array_size("tags"), lit(0))).alias("tag_entries"),
        count_if(has_positions).alias("located_events"),
    )


def estimate_coverage(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct players and matches by league season, league and overall.

    HLL sketches are built once per league season and merged for the higher rollup levels.
    """
    sketches = events.groupBy(*LEAGUE_SEASON_KEYS).agg(
        count("*").alias("events"),
        hll_sketch_agg("event_player_id", _SKETCH_BITS).alias("players"),
        hll_sketch_agg("match_id", _SKETCH_BITS).alias("matches"),
    )

    def roll_up(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            ifnull(F.sum("events"), lit(0)).alias("events"),
            *(
                hll_sketch_estimate(hll_union_agg(c)).alias(c)
                for c in ("players", "matches")
            ),
        )

    return (
        roll_up(*LEAGUE_SEASON_KEYS)
        .unionByName(roll_up("competition"), allowMissingColumns=True)
        .unionByName(roll_up(), allowMissingColumns=True)
    )


def goal_log_mismatches(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Return matches where the goals logged as scored differ from those conceded by keepers."""

    def count_conceded(team_col: str) -> Column:
        return count_if(rules.is_keeper_beaten() & (col("event_team") == col(team_col)))

    counts = events.groupBy(*MATCH_KEYS).agg(
        count_if(rules.scores_for_home()).alias("home_team_goals"),
        count_if(rules.scores_for_away()).alias("away_team_goals"),
        count_conceded("away_team").alias("home_by_keeper"),
        count_conceded("home_team").alias("away_by_keeper"),
    )
    return counts.filter(
        (col("home_team_goals") != col("home_by_keeper"))
        | (col("away_team_goals") != col("away_by_keeper"))
    )


def check_fixture_completeness(events: DataFrame) -> DataFrame:
    """Check that every team has hosted every other team exactly once in each league season.

    Missing fixtures are computed as expected minus played, which avoids enumerating team pairs.
    """
    pairings = events.groupBy(*LEAGUE_SEASON_KEYS, "home_team", "away_team").agg(
        count_distinct("match_id").alias("meetings")
    )
    sides = pairings.select(
        "*", posexplode(array("home_team", "away_team")).alias("n", "team")
    )
    is_home = col("n") == 0
    is_fixture = is_home & (col("home_team") != col("away_team"))
    num_teams = count_distinct("team")
    num_expected = num_teams * (num_teams - 1)
    num_missing = num_expected - count_if(is_fixture)
    num_repeated = count_if(is_fixture & (col("meetings") > 1))
    return sides.groupBy(*LEAGUE_SEASON_KEYS).agg(
        num_teams.alias("teams"),
        F.sum(col("meetings") * flag(is_home)).alias("matches"),
        num_expected.alias("expected_fixtures"),
        num_missing.alias("missing_fixtures"),
        num_repeated.alias("repeated_fixtures"),
        ((num_missing == 0) & (num_repeated == 0)).alias("complete"),
    )


def tag_usage(events: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Count events by type and tag, and flag whether each tag is allowed."""
    # Give every event exactly one null tag as a sentinel, whose count is the event type's total.
    tags = array_union(ifnull("tags", array()), array(lit(None).cast("string")))
    counts = (
        events.select("event_type", explode(tags).alias("tag"))
        .groupBy("event_type", "tag")
        .agg(count("*").alias("events"), (count("tag") == 0).alias("is_total"))
    )
    # Filters on an aggregate are not pushed below the shuffle, so both join sides share one scan.
    totals = counts.filter("is_total").select(
        "event_type", col("events").alias("of_type")
    )
    allowed_tags = tag_names.select(
        col("tag_name").alias("tag"), lit(True).alias("known")
    )
    return (
        join_null_safe(counts.filter("NOT is_total"), totals, ["event_type"], "left")
        .withColumn("share_pct", percent(col("events"), col("of_type")))
        .join(allowed_tags.distinct(), "tag", "left")
        .select(
            "event_type",
            "tag",
            "events",
            "share_pct",
            isnotnull("known").alias("known"),
        )
    )


def _has_coordinates(position_col: str) -> Column:
    return isnotnull(f"{position_col}.x") & isnotnull(f"{position_col}.y")


def _with_tag_check(
    events: DataFrame, tag_names: DataFrame, max_inline: int
) -> DataFrame:
    """Add ``tags_ok``. A small tag allowlist is inlined in the query plan; a large one is joined."""
    allowed_tags = tag_names.select("tag_name")
    inline_tags = [row.tag_name for row in allowed_tags.take(max_inline + 1)]
    if len(inline_tags) <= max_inline:
        all_allowed = forall("tags", lambda tag: tag.isin(inline_tags).eqNullSafe(True))
        return events.withColumn("tags_ok", ifnull(all_allowed, lit(True)))
    invalid_events = (
        events.select("event_id", explode("tags").alias("tag_name"))
        .join(allowed_tags, "tag_name", "left_anti")
        .select("event_id", lit(False).alias("tags_ok"))
        .distinct()
    )
    return events.join(invalid_events, "event_id", "left").fillna({"tags_ok": True})
