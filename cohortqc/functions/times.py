"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def is_later_by(later: Column | str, earlier: Column | str, hours: int) -> Column:
    """Check whether ``later`` is strictly more than ``hours`` hours after ``earlier``."""
    return unix_micros(later) - unix_micros(earlier) > hours * MICROS_PER_HOUR
