"""Row filters used by the loads and the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestflow.functions.literals import ntz_lit

from requestflow.schema import NON_RESIDENTIAL_DISTRICTS, UNSPECIFIED


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _midnight(value: dt.date | dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return ntz_lit(dt.datetime.combine(value, dt.time()))


def after_midnight_of(ts: Column | str, since) -> Column:
    """``ts`` strictly later than midnight of ``since``'s date."""
    return _col(ts) > _midnight(since)


def in_load_window(ts: Column | str, since, until) -> Column:
    """Load-window membership: lower bound excluded, upper bound included, both cut to midnight.

    A row at exactly midnight of ``since``'s date is outside, one at exactly
    midnight of ``until``'s date is inside; a null time is outside.
    """
    t = _col(ts)
    return (t > _midnight(since)) & (t <= _midnight(until))


def is_known_borough(borough: Column | str = "borough") -> Column:
    """Drops the 'Unspecified' label and null; other spellings stay."""
    return _col(borough) != F.lit(UNSPECIFIED)


def is_resolved_district(board: Column | str = "community_board") -> Column:
    """Drops null and any label containing 'Unspecified' (case-sensitive)."""
    return ~_col(board).contains(UNSPECIFIED)


def is_residential_district(
    board: Column | str = "community_board",
    excluded: tuple[str, ...] = NON_RESIDENTIAL_DISTRICTS,
) -> Column:
    """Drops null and the park and airport districts."""
    return ~_col(board).isin(*excluded)
