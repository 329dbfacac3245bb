import datetime as dt

from pyspark.sql import functions as F

from requestflow.functions import in_load_window
from requestflow.operators import loadstate
from requestflow.sources.api import plan_windows

T = dt.datetime


def test_three_windows_cut_at_month_starts(spark):
    rows = loadstate.month_windows(spark, dt.date(2024, 1, 15), T(2024, 3, 10, 9)).collect()
    assert [(r["window_no"], r["window_start"], r["window_end"]) for r in rows] == [
        (1, T(2024, 1, 15), T(2024, 2, 1)),
        (2, T(2024, 2, 1), T(2024, 3, 1)),
        (3, T(2024, 3, 1), T(2024, 3, 10, 9)),
    ]


def test_no_windows_when_range_is_empty(spark):
    assert loadstate.month_windows(spark, dt.date(2024, 3, 10), T(2024, 3, 10)).count() == 0
    assert loadstate.month_windows(spark, dt.date(2024, 4, 1), T(2024, 3, 10)).count() == 0


def test_window_ending_on_month_start(spark):
    rows = loadstate.month_windows(spark, dt.date(2024, 1, 1), T(2024, 2, 1)).collect()
    assert [(r["window_start"], r["window_end"]) for r in rows] == [(T(2024, 1, 1), T(2024, 2, 1))]


def test_api_windows_in_time_order(spark):
    assert plan_windows(spark, T(2024, 1, 15), T(2024, 3, 10, 9)) == [
        (T(2024, 1, 15), T(2024, 2, 1)),
        (T(2024, 2, 1), T(2024, 3, 1)),
        (T(2024, 3, 1), T(2024, 3, 10, 9)),
    ]


def test_window_bounds(spark):
    df = spark.createDataFrame(
        [(T(2024, 5, 1),), (T(2024, 5, 1, 0, 0, 1),), (T(2024, 6, 1),), (T(2024, 6, 1, 0, 0, 1),), (None,)],
        "ts timestamp_ntz",
    )
    kept = [r["ts"] for r in df.where(in_load_window(F.col("ts"), T(2024, 5, 1), T(2024, 6, 1, 9, 30))).collect()]
    assert sorted(kept) == [T(2024, 5, 1, 0, 0, 1), T(2024, 6, 1)]


def test_cursor_rewinds_across_months(spark):
    rows = [
        (T(2026, 1, 30, 9, tzinfo=dt.timezone.utc), dt.date(2026, 1, 29)),
        (T(2026, 1, 31, 9, tzinfo=dt.timezone.utc), dt.date(2026, 1, 30)),
        (T(2026, 2, 1, 9, tzinfo=dt.timezone.utc), dt.date(2025, 12, 1)),
        (T(2026, 2, 2, 9, tzinfo=dt.timezone.utc), dt.date(2025, 12, 31)),
        (T(2026, 4, 2, 9, tzinfo=dt.timezone.utc), dt.date(2025, 11, 2)),
    ]
    df = spark.createDataFrame(rows, "saved_at timestamp, last_created_date date")
    got = [(r["last_created_date"], r["previous_date"]) for r in loadstate.cursor_rewinds(df).orderBy("saved_at").collect()]
    assert got == [(dt.date(2025, 12, 1), dt.date(2026, 1, 30)), (dt.date(2025, 11, 2), dt.date(2025, 12, 31))]


def test_freshness_grades(spark):
    now = T(2026, 6, 10, tzinfo=dt.timezone.utc)
    for hours, status in ((29, "pass"), (31, "warn"), (49, "error")):
        audit = spark.createDataFrame(
            [(now - dt.timedelta(hours=hours), "success"), (now - dt.timedelta(hours=1), "failed")],
            "run_at timestamp, status string",
        )
        assert loadstate.source_freshness(audit, now).first()["status"] == status
    empty = spark.createDataFrame([], "run_at timestamp, status string")
    row = loadstate.source_freshness(empty, now).first()
    assert (row["latest"], row["age_hours"], row["status"]) == (None, None, "error")


def test_lookback_starts_earlier(spark):
    rows = loadstate.month_windows(spark, dt.date(2024, 2, 3), T(2024, 2, 10), lookback_days=5).collect()
    assert [(r["window_start"], r["window_end"]) for r in rows] == [
        (T(2024, 1, 29), T(2024, 2, 1)),
        (T(2024, 2, 1), T(2024, 2, 10)),
    ]


def test_freshness_of_another_column(spark):
    now = T(2026, 6, 10, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(now - dt.timedelta(hours=40),)], "saved_at timestamp")
    row = loadstate.source_freshness(log, now, column="saved_at", status_column=None).first()
    assert row["status"] == "warn" and abs(row["age_hours"] - 40) < 1e-9
