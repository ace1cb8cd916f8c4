"""Date and time helpers for TIMESTAMP_NTZ values that represent UTC.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert such values through the session time zone and return
incorrect results around DST transitions. These expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, lit, split

LOCAL_TIMEZONE = "Europe/London"
TIME_PARTITION_COLUMNS = ("year", "month", "day", "hour", "minute")

_EPOCH = datetime(1970, 1, 1)
_EPOCH_SQL = f"TIMESTAMP_NTZ '{_EPOCH}'"


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_timestamp_literal(dt: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC. A naive ``dt`` is assumed to be UTC."""
    return expr(f"TIMESTAMP_NTZ '{_to_naive_utc(dt)}'")


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (_to_naive_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a naive UTC datetime. Inverse of :func:`to_micros`."""
    return _EPOCH + timedelta(microseconds=micros)


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return expr(f"bigint(CAST({timestamp} - {_EPOCH_SQL} AS DECIMAL(18, 6)) * 1000000)")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return expr(f"double(CAST({end} - {start} AS DECIMAL(18, 6)))")


def period_start(timestamp: str, minutes: int) -> Column:
    """Floor ``timestamp`` to the start of its hour-aligned window of length ``minutes``."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"A period must divide the hour, but {minutes} minutes do not")
    return expr(
        f"{timestamp} - make_dt_interval(0, 0, minute({timestamp}) % {minutes}, extract(SECOND FROM {timestamp}))"
    )


def local_time(timestamp: str, tz: str = LOCAL_TIMEZONE) -> Column:
    """Convert to local time in ``tz``, truncated to seconds. Do not sort by it: an hour repeats when DST ends."""
    truncated = expr(
        f"{timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) - second({timestamp}))"
    )
    return convert_timezone(lit("UTC"), lit(tz), truncated)


def parse_iso_time(text: str) -> Column:
    """Parse an ISO 8601 string to UTC, truncated to microseconds, or null if invalid. The offset defaults to UTC."""
    return expr(rf"""CASE
            WHEN NOT {text} RLIKE r'^\d{{4}}-\d\d-\d\d' THEN NULL
            WHEN endswith({text}, 'Z') OR NOT {text} RLIKE r':[\d.]+[+-]\d\d(:?\d\d)?$'
                THEN try_cast({text} AS TIMESTAMP_NTZ)
            ELSE {_EPOCH_SQL} + unix_micros(try_cast({text} AS TIMESTAMP_LTZ)) * INTERVAL '0.000001' SECOND
        END""")


def minute_partition_columns(timestamp: Column) -> dict[str, Column]:
    """Return the zero-padded year, month, day, hour and minute partition columns for ``timestamp``."""
    parts = split(timestamp.cast("string"), "[- :]")
    return {name: parts[index] for index, name in enumerate(TIME_PARTITION_COLUMNS)}
