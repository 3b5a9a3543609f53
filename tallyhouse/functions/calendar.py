"""Extract calendar fields from epoch seconds, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
UTC = "UTC"

# Timestamps are stored as 64-bit microseconds and overflow slightly above this many seconds.
_MAX_TIMESTAMP_SECONDS = 9 * 10**12


def floor_to(seconds: Column, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``, including for times before 1970."""
    return seconds - pmod(seconds, lit(step))


def date_of(seconds: Column, zone: str = UTC) -> Column:
    """Return the local date in ``zone``."""
    return date_from_unix_date(
        floor(_to_local_seconds(seconds, zone) / SECONDS_PER_DAY).try_cast("int")
    )


def month_of(seconds: Column, zone: str = UTC) -> Column:
    """Return the local month (1 to 12) in ``zone``."""
    return month(date_of(seconds, zone))


def hour_of(seconds: Column, zone: str = UTC) -> Column:
    """Return the local hour (0 to 23) in ``zone``."""
    return (
        pmod(_to_local_seconds(seconds, zone), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def local_weekday(seconds: Column, zone: str = UTC) -> Column:
    """Return the local day of the week (0 for Monday to 6 for Sunday) in ``zone``."""
    return weekday(date_of(seconds, zone))


def _to_local_seconds(seconds: Column, zone: str) -> Column:
    """Shift epoch seconds by the zone's UTC offset at that instant, including daylight saving.

    For non-UTC zones, values outside the timestamp range (e.g. in the wrong unit) return null.
    """
    if zone == UTC:
        return seconds
    valid_seconds = when(
        seconds.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS), seconds
    )
    return unix_seconds(from_utc_timestamp(timestamp_seconds(valid_seconds), zone))
