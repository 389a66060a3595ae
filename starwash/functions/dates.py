"""Date keys and date parts as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def naive_time(value) -> Column:
    """A TIMESTAMP_NTZ literal that reads as ``value`` does, whatever the time zones are.

    A Python datetime given to ``lit`` goes through the zones of the process and the session.
    """
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def date_parts(ts) -> dict[str, Column]:
    """Midnight, year, month, day and hour of a timestamp, derived from the timestamp."""
    ts = _col(ts)
    return {
        "day_start": F.to_date(ts).cast("timestamp_ntz"),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


def day_from_key(c) -> Column:
    """The DATE of an exactly-eight-digit ``yyyyMMdd`` key; NULL for any other form."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def day_key(day) -> Column:
    """A DATE printed as ``yyyyMMdd``."""
    return F.date_format(_col(day), "yyyyMMdd")


def next_day_key(day) -> Column:
    """The day after a DATE, printed as ``yyyyMMdd``."""
    return F.date_format(F.date_add(_col(day), 1), "yyyyMMdd")
