"""Calendar features of an event time.

Event times are ``timestamp_ntz`` values holding UTC wall-clock time, so these
read the wall clock directly with no zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(ts: Column) -> Column:
    """Calendar date of the event."""
    return F.to_date(ts)


def event_hour(ts: Column) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """Day of the week, 1 = Sunday through 7 = Saturday."""
    return F.dayofweek(ts).cast("int")


def truncate_to_second(ts: Column) -> Column:
    """Drop the sub-second part of a ``timestamp_ntz`` (exact in a UTC session)."""
    return F.date_trunc("second", ts.cast("timestamp")).cast("timestamp_ntz")
