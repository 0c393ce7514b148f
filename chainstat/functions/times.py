"""Time parsing: ISO-8601 text to UTC wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_utc(c) -> Column:
    """Parse ISO-8601 text (with or without an offset) into a UTC TIMESTAMP_NTZ.

    Independent of the session time zone; unparseable text gives NULL.
    """
    return F.convert_timezone(None, F.lit("UTC"), F.try_to_timestamp(_col(c)))


def minutes_between(start, end) -> Column:
    """Whole minutes between two times after truncating both to the minute."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end)))


def localize(c, zone: str, to_local: bool = True) -> Column:
    """Shift a UTC wall-clock time to the wall clock of ``zone`` (or back, with ``to_local=False``)."""
    ts = _col(c)
    if to_local:
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


def date_parts(c) -> list[Column]:
    """A label such as 'Jun 1, 2024', then year, month and day of a time, as four named columns."""
    ts = _col(c)
    return [F.date_format(ts, "MMM d, yyyy").alias("date_formatted"), F.year(ts).alias("year"),
            F.month(ts).alias("month"), F.dayofmonth(ts).alias("day")]
