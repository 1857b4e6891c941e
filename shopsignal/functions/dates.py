"""UTC date and time helpers that are independent of the session and system time zones."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

DateLike = date | datetime


def as_utc(dt: DateLike) -> datetime:
    """Convert ``dt`` to a UTC datetime. Dates map to midnight UTC, and naive datetimes are assumed to be UTC."""
    if not isinstance(dt, datetime):
        return datetime.combine(dt, time.min, UTC)
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def epoch_micros(dt: DateLike) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch."""
    return (as_utc(dt) - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: DateLike) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def consecutive_dates(start_date: date, num_days: int) -> tuple[date, ...]:
    """Return ``num_days`` consecutive dates, beginning with ``start_date``."""
    return tuple(start_date + timedelta(days=offset) for offset in range(num_days))


def epoch_day(ts: Column | str) -> Column:
    """Convert a timestamp to whole UTC days since the Unix epoch."""
    return F.floor(F.unix_millis(ts) / DAY_MS).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_millis(F.unix_date(day).cast("long") * DAY_MS)


def is_midnight(ts: Column | str) -> Column:
    """Return whether a timestamp is exactly midnight UTC."""
    return F.unix_micros(ts) % (DAY_MS * 1000) == 0


def days_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the fractional days from ``start_ts`` to ``end_ts``, with millisecond precision."""
    return (F.unix_millis(end_ts) - F.unix_millis(start_ts)) / DAY_MS


def collect_distinct_days(df: DataFrame, date_col: str) -> set[int]:
    """Collect the distinct non-null dates in a column as epoch days. Date cardinality is bounded, so this is safe.

    Epoch days are used because conversion to Python dates fails on sentinel values such as year 1.
    """
    return {
        day for (day,) in df.select(F.unix_date(date_col)).dropna().distinct().collect()
    }


def is_in_epoch_days(date_col: str, days: Iterable[int]) -> Column:
    """Return a predicate that matches the given epoch days and supports partition pruning."""
    return F.expr(
        f"{date_col} IN ({', '.join(f'date_from_unix_date({day})' for day in sorted(days)) or 'NULL'})"
    )
