"""DuckDB SQL equivalents of the queries in ``sensors``."""

from itertools import combinations

from tallyhouse.operators.readings import (
    FEATURE_SETS,
    MEASUREMENT_COLUMNS,
    POWER_COLUMNS,
    WEATHER_COLUMNS,
)
from tallyhouse.plans.common_sql import all_present_sql

COMPLETE_READING_PREDICATE = (
    f"unix_time IS NOT NULL AND {all_present_sql(MEASUREMENT_COLUMNS)}"
)
MEAN_AGGREGATES = ", ".join(
    f"avg({name}) FILTER (NOT isnan({name})) AS {name}" for name in MEASUREMENT_COLUMNS
)

_UTC_TIMESTAMP = "make_timestamp(unix_time * 1000000)"
_LABELS = f"month({_UTC_TIMESTAMP})::INT AS month, hour({_UTC_TIMESTAMP})::INT AS hour"
_MINUTE_START = "floor(unix_time / 60)::BIGINT * 60"

SENSOR_CLEAN_LABELLED = (
    f"SELECT *, {_LABELS} FROM sensor_minutes WHERE {COMPLETE_READING_PREDICATE}"
)

WEATHER_READINGS = f"""
SELECT site_id, unix_time, temperature, humidity, wind_speed
FROM sensor_minutes WHERE unix_time IS NOT NULL AND {all_present_sql(WEATHER_COLUMNS)}
"""

CASE_ROW_RETENTION = "UNION ALL".join(f"""
    SELECT site_id, '{name}' AS feature_set, count(*) AS input_rows,
           count(unix_time) FILTER ({all_present_sql(features)}) AS usable_rows,
           count(*) FILTER ({COMPLETE_READING_PREDICATE}) AS complete_rows,
           usable_rows - complete_rows AS rescued_rows
    FROM sensor_minutes GROUP BY site_id
    """ for name, features in FEATURE_SETS.items())

CALENDAR_LABELS_UTC = f"SELECT site_id, unix_time, {_LABELS} FROM sensor_minutes"

CALENDAR_LABELS_LOCAL = """
SELECT site_id, unix_time, wall::DATE AS local_date, month(wall)::INT AS month,
       hour(wall)::INT AS hour
FROM (SELECT *, timezone('Europe/Helsinki', to_timestamp(unix_time)) AS wall FROM sensor_minutes)
"""

ASSEMBLE_FEATURES = "UNION ALL".join(f"""
    SELECT site_id, unix_time, '{name}' AS feature_set, [{", ".join(features)}] AS features,
           {_LABELS}
    FROM sensor_minutes WHERE unix_time IS NOT NULL AND {all_present_sql(features)}
    """ for name, features in FEATURE_SETS.items())

MEASUREMENT_MEANS = f"SELECT {MEAN_AGGREGATES} FROM sensor_minutes"

MONTH_HOUR_PROFILE = f"""
SELECT {_LABELS}, measurement, count(*) AS readings, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM sensor_minutes UNPIVOT (value FOR measurement IN ({", ".join(MEASUREMENT_COLUMNS)}))
WHERE unix_time IS NOT NULL AND NOT isnan(value) GROUP BY ALL
"""

SENSOR_GAPS = f"""
WITH covered AS (SELECT DISTINCT site_id, {_MINUTE_START} AS minute FROM sensor_minutes WHERE {COMPLETE_READING_PREDICATE})
SELECT site_id, minute + 60 AS gap_start,
       lead(minute) OVER (PARTITION BY site_id ORDER BY minute) - 60 AS gap_end,
       (gap_end - gap_start) // 60 + 1 AS missing_minutes
FROM covered QUALIFY gap_end >= gap_start
"""

DAILY_ENERGY_COST = f"""
WITH per_minute AS (
    SELECT site_id, {_MINUTE_START} AS minute, {_UTC_TIMESTAMP}::DATE AS day,
           avg(power_tenants + power_maintenance) / 60000 AS used,
           avg(power_solar_panels) / 60000 AS solar, avg(electricity_price) AS price
    FROM sensor_minutes WHERE unix_time IS NOT NULL AND {all_present_sql([*POWER_COLUMNS, "electricity_price"])}
    GROUP BY ALL
)
SELECT site_id, day, count(*) AS minutes, sum(used) AS used_kwh, sum(solar) AS solar_kwh,
       sum((used - solar) * price / 1000) AS net_cost
FROM per_minute GROUP BY ALL
"""

SENSOR_CORRELATIONS = "UNION ALL".join(f"""
    SELECT '{a}' AS measurement_a, '{b}' AS measurement_b, count(*) AS readings,
           CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1
                THEN corr({a}, {b}) END AS correlation
    FROM sensor_minutes WHERE {all_present_sql([a, b])}
    """ for a, b in combinations(sorted(MEASUREMENT_COLUMNS), 2))

_UNPIVOTED_READINGS = f"sensor_minutes UNPIVOT (value FOR measurement IN ({', '.join(MEASUREMENT_COLUMNS)}))"

IMPLAUSIBLE_READINGS = f"""
WITH judged AS (
    SELECT site_id, unix_time, measurement, value,
           isinf(value) OR CASE measurement
               WHEN 'temperature' THEN value < -273.15
               WHEN 'humidity' THEN value NOT BETWEEN 0 AND 100
               WHEN 'electricity_price' THEN false
               ELSE value < 0
           END AS impossible
    FROM {_UNPIVOTED_READINGS} WHERE NOT isnan(value)
)
SELECT * EXCLUDE (impossible), 'impossible' AS reason, NULL::DOUBLE AS local_median
FROM judged WHERE impossible
UNION ALL
SELECT * EXCLUDE (impossible), 'spike', median(value) OVER nearby AS local_median
FROM judged WHERE NOT impossible AND unix_time IS NOT NULL AND measurement <> 'electricity_price'
WINDOW series AS (PARTITION BY site_id, measurement),
       nearby AS (
           PARTITION BY site_id, measurement ORDER BY unix_time
           RANGE BETWEEN 300 PRECEDING AND 300 FOLLOWING
       )
QUALIFY count(*) OVER nearby >= 3 AND abs(value - local_median) > 2 * stddev_pop(value) OVER series
"""

_PIVOT_AGGREGATES = ", ".join(
    f"max(value) FILTER (measurement = '{n}') AS {n}" for n in MEASUREMENT_COLUMNS
)

SENSOR_SERIES_REPAIR = f"""
WITH observed AS (
    SELECT site_id, {_MINUTE_START} AS minute_start, measurement, avg(value) AS value
    FROM {_UNPIVOTED_READINGS} WHERE unix_time IS NOT NULL AND isfinite(value) GROUP BY ALL
),
gaps AS (
    SELECT *, lead(minute_start) OVER series - minute_start AS width,
           lead(value) OVER series - value AS rise
    FROM observed WINDOW series AS (PARTITION BY site_id, measurement ORDER BY minute_start)
),
steps AS (SELECT *, unnest(range(60, width, 60)) AS step FROM gaps WHERE width <= 16 * 60),
parts AS (
    SELECT site_id, {_MINUTE_START} AS minute_start, 1 AS delivered
    FROM sensor_minutes WHERE unix_time IS NOT NULL
    UNION ALL BY NAME SELECT * FROM observed
    UNION ALL BY NAME
    SELECT site_id, minute_start + step AS minute_start, measurement,
           value + rise * step / width AS value, 1 AS filled
    FROM steps
)
SELECT site_id, minute_start, count(delivered) AS readings, {_PIVOT_AGGREGATES},
       count(filled)::INT AS filled_values
FROM parts GROUP BY ALL
"""
