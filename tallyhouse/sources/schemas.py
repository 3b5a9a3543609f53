"""Explicit schemas for all input tables, so Spark does not need a schema inference job."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


GAME_SALES = _build_schema(
    title=StringType(),
    publisher=StringType(),
    developer=StringType(),
    release_date=DateType(),
    platform=StringType(),
    total_sales=DoubleType(),
    na_sales=DoubleType(),
    japan_sales=DoubleType(),
    pal_sales=DoubleType(),
    other_sales=DoubleType(),
    user_score=DoubleType(),
    critic_score=DoubleType(),
)

GAME_SALES_LINES = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

POSITION = _build_schema(x=IntegerType(), y=IntegerType())

MATCH_EVENTS = _build_schema(
    event_id=LongType(),
    competition=StringType(),
    season=StringType(),
    match_id=LongType(),
    home_team=StringType(),
    away_team=StringType(),
    event_type=StringType(),
    sub_event=StringType(),
    event_team=StringType(),
    event_player_id=LongType(),
    event_period=StringType(),
    event_time=DoubleType(),
    tags=ArrayType(StringType()),
    start_position=POSITION,
    end_position=POSITION,
)

EVENT_FEED = StructType(
    [*_build_schema(message_id=LongType(), sent_at=TimestampNTZType()), *MATCH_EVENTS]
)

MERGED_EVENTS = StructType(
    [*MATCH_EVENTS, *_build_schema(message_id=LongType(), action=StringType())]
)

EVENT_KINDS = _build_schema(
    kind_id=LongType(), event_type=StringType(), sub_event=StringType()
)

TAG_NAMES = _build_schema(
    tag_id=LongType(), tag_name=StringType(), meaning=StringType()
)

SENSOR_MINUTES = _build_schema(
    site_id=LongType(),
    unix_time=LongType(),
    temperature=DoubleType(),
    humidity=DoubleType(),
    wind_speed=DoubleType(),
    power_tenants=DoubleType(),
    power_maintenance=DoubleType(),
    power_solar_panels=DoubleType(),
    electricity_price=DoubleType(),
)

MODEL_SCORES = _build_schema(
    score_id=LongType(),
    scored_at=TimestampNTZType(),
    model_name=StringType(),
    label_name=StringType(),
    true_label=IntegerType(),
    prediction=DoubleType(),
    probability=ArrayType(DoubleType()),
)

SCHEMAS_BY_TABLE = {
    "game_sales": GAME_SALES,
    "game_sales_lines": GAME_SALES_LINES,
    "match_events": MATCH_EVENTS,
    "event_feed": EVENT_FEED,
    "event_kinds": EVENT_KINDS,
    "tag_names": TAG_NAMES,
    "sensor_minutes": SENSOR_MINUTES,
    "model_scores": MODEL_SCORES,
}
