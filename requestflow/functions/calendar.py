"""Calendar and response-time expressions on zone-less timestamps.

All of these work on wall-clock values, so no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestflow.schema import DAY_PARTS, NIGHT, OTHER_WEEKDAY_RANK, WEEKDAY_RANKS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def response_minutes(created: Column | str, closed: Column | str) -> Column:
    """Minutes between two times, counting minute boundaries crossed.

    10:00:59 to 10:01:00 is 1 minute and 10:00:00 to 10:00:59 is 0. The value is
    negative when ``closed`` is earlier and null if either side is null. It is
    plain calendar arithmetic on dates, hours and minutes, so it is the same in
    every session time zone.
    """
    a, b = _col(created), _col(closed)
    days = F.datediff(b.cast("date"), a.cast("date")).cast("long")
    return (
        days * F.lit(1440)
        + (F.hour(b) - F.hour(a)).cast("long") * F.lit(60)
        + (F.minute(b) - F.minute(a)).cast("long")
    )


def response_valid(created: Column | str, closed: Column | str) -> Column:
    """True when the request is closed and not before it was created.

    False while open, null when only the creation time is missing. It never
    looks at the sign of the minute count: a closure seconds before creation
    can count 0 minutes and is still invalid.
    """
    a, b = _col(created), _col(closed)
    return F.when(b.isNull(), F.lit(False)).otherwise(b >= a)


def day_name(ts: Column | str) -> Column:
    """Full English weekday name, such as 'Monday'."""
    return F.date_format(_col(ts).cast("date"), "EEEE")


def month_name(ts: Column | str) -> Column:
    """Full English month name, such as 'March'."""
    return F.date_format(_col(ts).cast("date"), "MMMM")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a time, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def day_part(ts: Column | str) -> Column:
    """Day part by hour: Morning 5-11, Afternoon 12-16, Evening 17-20, otherwise Night.

    A null time falls through to Night.
    """
    hour = F.hour(_col(ts))
    expr = None
    for name, lo, hi in DAY_PARTS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(NIGHT))


def is_weekend(ts: Column | str) -> Column:
    """Created on a Saturday or Sunday; null with the time."""
    return F.weekday(_col(ts)) >= 5


def weekday_rank(day: Column | str) -> Column:
    """Report order of a weekday name: Monday 1 to Saturday 6, anything else 7."""
    d = _col(day)
    expr = None
    for name, rank in WEEKDAY_RANKS:
        expr = F.when(d == name, F.lit(rank)) if expr is None else expr.when(d == name, F.lit(rank))
    return expr.otherwise(F.lit(OTHER_WEEKDAY_RANK))


def year_label(ts: Column | str) -> Column:
    """Four-digit year folder label of a time."""
    return F.lpad(F.year(_col(ts)).cast("string"), 4, "0")


def month_label(ts: Column | str) -> Column:
    """Two-digit month folder label of a time, such as '03'."""
    return F.lpad(F.month(_col(ts)).cast("string"), 2, "0")
