"""SQL expressions for dates and ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinels: the end date of an open SCD2 version, and the watermark of a source before its first load.
OPEN_END = date(5999, 12, 31)
NEVER_LOADED = datetime(1899, 1, 1)

# Last-modified and creation timestamps of a row in an operational table.
CHANGE_TIME = "coalesce(update_dt, create_dt)"
CREATION_TIME = "coalesce(create_dt, update_dt)"


def literal(value: date | datetime) -> str:
    """Return a typed SQL literal. ``F.lit`` would interpret a datetime in the Python process's local time zone."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    return f"DATE '{value.isoformat()}'"


def seconds_between(start_expr: str, end_expr: str) -> str:
    return f"CAST({end_expr} - {start_expr} AS BIGINT)"


def epoch_seconds(timestamp_expr: str) -> str:
    return seconds_between(literal(datetime(1970, 1, 1)), timestamp_expr)


def time_bucket(timestamp_expr: str, bucket_seconds: int) -> str:
    """Return SQL for a timestamp's bucket index, using epoch-aligned buckets of ``bucket_seconds``."""
    return f"floor({epoch_seconds(timestamp_expr)} / {bucket_seconds})"


def day_of(timestamp_expr: str, offset_seconds: int = 0) -> str:
    """Return SQL for the date of a timestamp, optionally shifted by ``offset_seconds``."""
    shifted_expr = (
        f"{timestamp_expr} + INTERVAL {offset_seconds} SECONDS"
        if offset_seconds
        else timestamp_expr
    )
    return f"CAST({shifted_expr} AS DATE)"


def is_in_days(date_expr: str, days: Iterable[date]) -> str:
    return f"{date_expr} IN ({', '.join(map(literal, sorted(days))) or 'NULL'})"


def midnight(date_expr: str) -> str:
    return f"CAST({date_expr} AS TIMESTAMP_NTZ)"
