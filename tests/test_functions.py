"""Test column expressions against plain Python."""

from datetime import datetime
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import calendar
from tallyhouse.functions.cyclic import cyclic_distance, probability_at
from tallyhouse.functions.football import has_tags, get_pitch_zone
from tallyhouse.functions.numeric import percent, round_half_up, format_signed
from tests.rows import INFINITY, NAN, event, create_df, collect_rows


def evaluate(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def test_halves_round_away_from_zero_despite_floating_point_error(spark):
    values = [78.125, 78.12499999999999, 41 / 40, -0.125, 78.1249]
    rounded = evaluate(spark, *(round_half_up(lit(value)) for value in values))
    assert rounded == (78.13, 78.13, 1.03, -0.13, 78.12)


def test_format_signed_adds_plus_only_to_positive_numbers(spark):
    assert evaluate(spark, *(format_signed(lit(n)) for n in (5, 0, -3))) == (
        "+5",
        "0",
        "-3",
    )


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, percent(lit(1), lit(4)), percent(lit(0), lit(0))) == (
        25.0,
        None,
    )


def test_last_pitch_zone_includes_upper_bound(spark):
    assert evaluate(spark, *(get_pitch_zone(lit(x)) for x in (0, 9, 10, 99, 100))) == (
        0,
        0,
        1,
        9,
        9,
    )


def test_has_tags_matches_exactly_and_never_returns_null(spark):
    tag_lists = [
        ["Accurate", None, "Goal"],
        ["Goal", None],
        ["goal", "Accurate"],
        [],
        None,
    ]
    events = create_df(spark, "match_events", [event(tags=tags) for tags in tag_lists])
    assert collect_rows(events.select(has_tags("Goal", "Accurate").alias("both"))) == [
        (True,),
        *[(False,)] * 4,
    ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Helsinki", "Asia/Kathmandu"])
def test_calendar_fields_respect_time_zone_across_dst_transitions(spark, zone):
    boundaries = [0, 1_685_570_400, 1_698_541_200, 1_711_846_800]
    timestamps = [
        boundary + offset
        for boundary in boundaries
        for offset in (-3_601, -1, 0, 3_599, 3_600)
    ]
    time_col = col("time")
    fields = (
        f(time_col, zone)
        for f in (calendar.date_of, calendar.month_of, calendar.hour_of)
    )
    result = spark.createDataFrame([(t,) for t in timestamps], "time long").select(
        *fields
    )
    local_times = [datetime.fromtimestamp(t, ZoneInfo(zone)) for t in timestamps]
    assert list(map(tuple, result.collect())) == [
        (dt.date(), dt.month, dt.hour) for dt in local_times
    ]


@pytest.mark.parametrize("period", [12, 24])
def test_cyclic_distance_is_minimal_for_any_finite_value(spark, period):
    labels = [*range(-2, 26), 2**31 - 1, -(2**31)]
    predictions = [*map(float, range(-14, 40)), -0.9, 12.9, 1e30, -1e300]
    pairs = spark.createDataFrame(
        list(product(labels, predictions)), "label int, guess double"
    )
    distance = cyclic_distance(col("label"), col("guess"), period)
    for label, prediction, actual in pairs.withColumn("steps", distance).collect():
        diff = abs(int(prediction) - label) % period
        assert actual == min(diff, period - diff)


def test_cyclic_distance_is_null_for_non_finite_prediction(spark):
    distances = (
        cyclic_distance(lit(1), lit(p), 12) for p in (NAN, INFINITY, -INFINITY)
    )
    assert evaluate(spark, *distances) == (None, None, None)


def test_probability_at_is_null_for_out_of_bounds_index(spark):
    probabilities = (
        probability_at(lit([0.25, 0.75]), lit(i)) for i in (-1, 0, 1, 2, 2**40)
    )
    assert evaluate(spark, *probabilities) == (None, 0.25, 0.75, None, None)
