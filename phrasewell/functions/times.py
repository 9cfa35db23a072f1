"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasewell.functions import ColumnOrName

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, with periods aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.unix_seconds(period_start(timestamp, DAY)) / DAY.total_seconds()
    return F.date_from_unix_date(epoch_days.cast("int"))


def exceeds_duration(
    start: ColumnOrName, end: ColumnOrName, duration: timedelta
) -> Column:
    """Check whether ``end`` is more than ``duration`` after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) > to_micros(duration)
