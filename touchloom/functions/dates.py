"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_TIME_COLUMN = "_etl_load_timestamp"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def load_time(timestamp: datetime | None = None) -> Column:
    """Return the load timestamp column for a published table, fixed at call time and defaulting to now."""
    return timestamp_literal(timestamp or datetime.now(UTC)).alias(LOAD_TIME_COLUMN)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in microseconds; negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)
