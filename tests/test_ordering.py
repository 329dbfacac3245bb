"""Which copy wins: the dedup order over stored copies and the load order over landed records.

All rows are made up for the tests.
"""

import datetime as dt
from requestflow.operators.layers import latest_per_key
from requestflow.schema import RAW_COLUMNS, RAW_SCHEMA

T = dt.datetime


def raw_row(key, created, **fields):
    r = dict.fromkeys(RAW_COLUMNS)
    r.update(unique_key=key, created_date=created, created_year=f"{created.year:04d}", created_month=f"{created.month:02d}")
    r.update(fields)
    return tuple(r[c] for c in RAW_COLUMNS)


def test_dedup_tie_breaks(spark):
    c = T(2024, 5, 1, 8)
    rows = [
        raw_row("a", c, status="old"),
        raw_row("a", T(2024, 5, 2), status="newest created"),
        raw_row("b", c, resolution_action_updated_date="2024-05-03T00:00:00.000", status="later update"),
        raw_row("b", c, resolution_action_updated_date="2024-05-02T00:00:00.000", status="earlier update"),
        raw_row("b", c, resolution_action_updated_date=None, status="no update"),
        raw_row("c", c, closed_date="2024-05-04T00:00:00.000", status="later closure"),
        raw_row("c", c, closed_date=None, status="open"),
        raw_row("d", c, agency="B", status="x"),
        raw_row("d", c, agency="A", status="y"),
        raw_row("d", c, agency=None, status="z"),
        raw_row("e", c, agency="Z", status="Ü"),
        raw_row("e", c, agency="Z", status="Z"),
        raw_row(None, c, status="null one"),
        raw_row(None, T(2024, 6, 1), status="null two"),
    ]
    got = {r["unique_key"]: r["status"] for r in latest_per_key(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert got == {
        "a": "newest created",
        "b": "later update",
        "c": "later closure",
        "d": "x",
        "e": "Ü",
        None: "null two",
    }
