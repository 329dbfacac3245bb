"""Response-time comparison and drivers, trend and season, and request history on small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from requestflow.operators.daily_volume import partly_loaded_days
from requestflow.operators.history import request_history
from requestflow.operators.open_requests import censored_response_medians
from requestflow.operators.response_analysis import FACTORS, area_response_comparison, response_time_drivers
from requestflow.operators.seasons import volume_trend_and_season

T = dt.datetime
REQUESTS = "complaint_type string, borough string, community_board string, response_time long, is_response_time_valid boolean"


def test_areas_are_compared_within_complaint_types(spark):
    rows = [
        ("Noise", "BRONX", "01 BRONX", 10, True),
        ("Noise", "BRONX", "26 BRONX", 20, True),  # a park: no district of its own
        ("Noise", "QUEENS", "01 QUEENS", 30, True),
        ("Heat", "BRONX", "01 BRONX", 1000, True),
        ("Heat", "QUEENS", "Unspecified QUEENS", 3000, True),
        ("Heat", "Unspecified", None, 2000, True),
        ("Heat", "QUEENS", "01 QUEENS", -5, False),
        (None, None, "01 QUEENS", 7, True),
    ]
    table = spark.createDataFrame(rows, REQUESTS)
    # Medians of the city: Noise 20, Heat 2000, no type 7.
    expected = {
        ("borough", "BRONX"): (3, 20.0, (0 + 0.5 + 0) / 3),
        ("borough", "QUEENS"): (2, 1515.0, 1.0),
        ("community_board", "01 BRONX"): (2, 505.0, 0.0),
        ("community_board", "01 QUEENS"): (2, 18.5, (1 + 0.5) / 2),
    }
    found = {(r.level, r.area): tuple(r)[2:] for r in area_response_comparison(table).collect()}
    assert found == {k: pytest.approx(v) for k, v in expected.items()}
    slower = F.when(F.col("complaint_type") == "Noise", F.col("response_time") * 60).otherwise(F.col("response_time"))
    scaled = area_response_comparison(table.withColumn("response_time", slower)).collect()
    assert {(r.level, r.area): r.slow_share for r in scaled} == {k: v[2] for k, v in found.items()}


def factor_rows(spark, rows):
    names = [c for c in FACTORS if c != "month"]
    ddl = ", ".join(f"{c} string" for c in names)
    return spark.createDataFrame(rows, f"{ddl}, created_date timestamp_ntz, response_time long, is_response_time_valid boolean")


def test_drivers_equal_a_plain_calculation(spark):
    draw = np.random.default_rng(1)
    rows = []
    for i in range(400):
        values = [None if v == 3 else f"v{v}" for v in draw.integers(0, 5, 7)]
        minutes = int(draw.integers(0, 5) + (100_000_000 if values[1] == "v1" else 0))
        rows.append((*values, T(2024 + i % 2, 1 + i % 12, 1), minutes, i % 9 != 0))
    found = {r.factor: (r.groups, r.explained_share) for r in response_time_drivers(factor_rows(spark, rows)).collect()}
    valid = [r for r in rows if r[-1]]
    y = np.log1p([r[-2] for r in valid])
    for k, factor in enumerate(FACTORS):
        values = np.array([str(r[7].month if factor == "month" else r[k]) for r in valid])
        means = {v: y[values == v].mean() for v in set(values)}
        share = sum((means[v] - y.mean()) ** 2 for v in values) / ((y - y.mean()) ** 2).sum()
        assert found[factor] == (len(means), pytest.approx(share))


def test_drivers_without_variation_or_rows(spark):
    same = factor_rows(spark, [(*"abcdefg", T(2024, 1, 1), 7, True), (*"hbcdefg", T(2024, 1, 1), 7, True)])
    assert {r.factor: (r.groups, r.explained_share) for r in response_time_drivers(same).collect()} == {
        c: (2 if c == "agency" else 1, None) for c in FACTORS
    }
    assert {tuple(r)[1:] for r in response_time_drivers(same.limit(0)).collect()} == {(0, None)}


def days_of(period):
    return ((period.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - period).days


def test_known_trend_and_season_are_recovered(spark):
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(38)]
    season = [12, 8, 10, 10, 14, 6, 10, 10, 11, 9, 10, 10]  # averages 10
    rows = [("cycle", p, season[p.month - 1] * days_of(p)) for p in months]
    rows += [(None, p, (100 + 3 * i) * days_of(p)) for i, p in enumerate(months)]
    rows += [("rare", months[3], 5), ("late", months[-1], 5), ("cycle", None, 99)]
    monthly = spark.createDataFrame(rows, "complaint_type string, period date, total_requests long")
    found = {(r.complaint_type, r.period): r for r in volume_trend_and_season(monthly).collect()}
    assert len(found) == 3 * 37  # the last month may be incomplete, and with it goes a type seen only then
    for i, p in enumerate(months[:-1]):
        cycle, growth, rare = found["cycle", p], found[None, p], found["rare", p]
        assert cycle.seasonal_index == pytest.approx(season[p.month - 1] / 10)
        assert growth.daily_requests == pytest.approx(100 + 3 * i)
        inside = 6 <= i < 31
        assert cycle.trend == (pytest.approx(10) if inside else None)
        assert growth.trend == (pytest.approx(100 + 3 * i) if inside else None)
        assert rare.total_requests == (5 if i == 3 else 0) and rare.seasonal_index is None


def test_volume_of_an_empty_or_short_lake(spark):
    one = spark.createDataFrame([("a", dt.date(2024, 1, 1), 5)], "complaint_type string, period date, total_requests long")
    assert volume_trend_and_season(one).count() == 0
    assert volume_trend_and_season(one.limit(0)).count() == 0


def test_history_joins_equal_states_and_keeps_returning_ones(spark):
    latest = spark.createDataFrame(
        [("a", "Open", None, None), ("b", "Open", None, None), (None, "Open", None, None)],
        "unique_key string, status string, closed_date string, resolution_action_updated_date string",
    )
    at = [T(2024, 5, 1, 9), T(2024, 5, 1, 12), T(2024, 5, 2, 9), T(2024, 5, 3, 9), T(2024, 5, 3, 10)]
    records = [
        ("a", "Open", None, at[0], 0, 0), ("a", "Closed", "x", at[1], 0, 0), ("a", "Closed", "x", at[2], 0, 0),
        ("a", "Open", None, at[3], 50, 0), ("a", "Closed", "x", at[3], 0, 7), ("a", "Open", None, at[4], 0, 0),
        ("c", None, None, at[0], 0, 1), ("c", None, None, at[0], 0, 2), ("c", "Open", None, at[0], 0, 3), (None, "Open", None, at[0], 0, 4),
    ]
    landed = spark.createDataFrame(
        [(k, s, c, None, t, o, p, 1) for k, s, c, t, o, p in records],
        latest.schema.simpleString()[7:-1].replace(":", " ") + ", fetched_at timestamp, page_offset long, position int, page_id long",
    )
    found = [(r.unique_key, r.version, r.status, r.seen_from, r.seen_to, r.is_current) for r in request_history(latest, landed).collect()]
    assert sorted(found, key=lambda r: r[:2]) == [
        ("a", 1, "Open", None, at[1], False),
        ("a", 2, "Closed", at[1], at[3], False),
        ("a", 3, "Open", at[3], None, True),
        ("b", 1, "Open", None, None, True),
        ("c", 1, None, at[0], at[0], False),
        ("c", 2, "Open", at[0], None, True),
    ]


def test_half_loaded_days_are_found_and_holidays_are_not(spark):
    first = dt.date(2026, 1, 5)
    per_day = {first + dt.timedelta(days=i): 60 for i in range(70)}
    half, holiday, lost = (first + dt.timedelta(days=i) for i in (30, 40, 52))
    per_day |= {half: 30, holiday: 45, lost: 0}
    rows = [(f"{day} {i}", T.combine(day, dt.time(9))) for day, n in per_day.items() for i in range(n)]
    rows.append((None, T.combine(first, dt.time(9))))  # counts for no day
    found = partly_loaded_days(spark.createDataFrame(rows, "unique_key string, created_date timestamp_ntz")).collect()
    assert {r.day: r.requests for r in found} == per_day
    assert {r.day for r in found if r.is_partial} == {half, lost}
    assert {r.expected for r in found} == {60.0}
    assert partly_loaded_days(spark.createDataFrame([], "unique_key string, created_date timestamp_ntz")).count() == 0


def test_open_requests_count_as_lasting_until_last_seen(spark):
    day, seen = T(2026, 3, 2, 10), dt.datetime(2026, 3, 2, 10, 25, tzinfo=dt.timezone.utc)
    requests = [("Noise", day, day + dt.timedelta(minutes=m), m, True) for m in (10, 20, 30, 40)]
    requests += [("Noise", day, None, None, False)] * 2  # followed for 25 minutes
    requests += [("Noise", day, day - dt.timedelta(days=1), -1440, False)]  # closed before it was created
    requests += [("Heat", day, None, None, False), ("Late", T(2026, 3, 4), None, None, False)]  # the last was never loaded again
    enriched = spark.createDataFrame(
        requests, "complaint_type string, created_date timestamp_ntz, closed_date timestamp_ntz, response_time long, is_response_time_valid boolean"
    )
    loads = [(seen, T(2026, 3, 1), T(2026, 3, 3), "success"), (seen + dt.timedelta(days=9), T(2026, 3, 1), T(2026, 3, 9), "failed")]
    audit = spark.createDataFrame(loads, "run_at timestamp, batch_start timestamp_ntz, batch_end timestamp_ntz, status string")
    found = {r.complaint_type: tuple(r)[2:] for r in censored_response_medians(enriched, audit).collect()}
    # Open after 10 minutes: 5/6; after 20: 4/6; after 30, with two left to follow: 2/6.
    assert found == {"Noise": (4, 2, 30), "Heat": (0, 1, None)}
