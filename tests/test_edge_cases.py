"""Exact results on the ten-row edge lake, in a UTC and a New York session."""

import datetime as dt

import pytest

from requestflow.operators import layers, marts, quality, reports
from tests.edge_rows import EXPECTED_ENRICHED, edge_lake


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def enriched(spark):
    return layers.enriched_from_raw(edge_lake(spark))


def test_enriched_rows(zoned):
    rows = {r["unique_key"]: r for r in enriched(zoned).collect()}
    assert set(rows) == set(EXPECTED_ENRICHED)
    for key, (rt, valid, day, part, weekend) in EXPECTED_ENRICHED.items():
        r = rows[key]
        assert (r["response_time"], r["is_response_time_valid"], r["day_of_week"], r["time_of_day"], r["is_weekend"]) == (
            rt,
            valid,
            day,
            part,
            weekend,
        ), key


def test_latest_copy_wins(zoned):
    latest = layers.latest_per_key(edge_lake(zoned)).where("unique_key = 'k5'").collect()
    assert len(latest) == 1
    assert latest[0]["created_date"] == dt.datetime(2024, 2, 1)
    assert latest[0]["status"] == "Closed"


def test_borough_ranking(zoned):
    got = [tuple(r) for r in reports.borough_ranking(marts.borough_overall(enriched(zoned))).collect()]
    assert got == [("BRONX", 5, 3.75, 2.5), ("QUEENS", 2, None, None)]


def test_district_ranking(zoned):
    got = [tuple(r) for r in reports.district_ranking(marts.community_board_summary(enriched(zoned))).collect()]
    assert got == [
        ("01 BRONX", 2, 1, 0.5, 0.5),
        ("02 BRONX", 2, 14, 7.0, 7.0),
        ("01 QUEENS", 1, None, None, None),
    ]


def test_headline_totals(zoned):
    row = reports.headline_totals(marts.borough_summary(enriched(zoned))).first()
    assert (row["boroughs"], row["total_requests"]) == (3, 9)


def test_monthly_trend(zoned):
    got = [tuple(r) for r in reports.monthly_trend(marts.monthly_volume(enriched(zoned))).collect()]
    assert got == [
        (dt.date(2024, 1, 1), 4),
        (dt.date(2024, 2, 1), 2),
        (dt.date(2024, 3, 1), 2),
        (None, 1),
    ]


def test_monthly_volume_null_month(zoned):
    rows = marts.monthly_volume(enriched(zoned)).where("period is null").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["month_name"], r["month_number"], r["year"], r["total_requests"]) == (None, None, None, 1)


def test_weekday_pivot(zoned):
    got = {r["day_of_week"]: tuple(r)[1:] for r in reports.weekday_pivot(marts.weekday_daypart(enriched(zoned))).collect()}
    assert got == {
        "Monday": (1, 1, None, None, 2),
        "Thursday": (4, None, None, 1, 1),
        "Saturday": (6, 1, None, None, None),
        "Sunday": (7, None, 1, None, 1),
        None: (7, None, None, None, 1),
    }
    order = [r["day_sort"] for r in reports.weekday_pivot(marts.weekday_daypart(enriched(zoned))).collect()]
    assert order == sorted(order)


def test_check_summary(zoned):
    raw = edge_lake(zoned)
    rows = {r["check"]: (r["failures"], r["status"]) for r in quality.check_summary(raw, enriched(zoned)).collect()}
    assert rows == {
        "raw_not_null_unique_key": (0, "pass"),
        "raw_not_null_created_date": (1, "error"),
        "raw_unique_key": (1, "warn"),
        "staged_unique_key": (0, "pass"),
        "staged_not_null_unique_key": (0, "pass"),
        "staged_not_null_created_date": (1, "error"),
        "borough_accepted_values": (1, "warn"),
        "status_accepted_values": (1, "warn"),
        "closed_before_created": (2, "warn"),
        "valid_flag_consistency": (0, "pass"),
    }


def test_gate_passes_without_null_creation(zoned):
    raw = edge_lake(zoned).where("unique_key != 'k9'")
    rows = quality.check_summary(raw, layers.enriched_from_raw(raw)).collect()
    quality.gate(rows)
    assert all(r["status"] != "error" for r in rows)


def test_gate_blocks_on_error(zoned):
    rows = quality.check_summary(edge_lake(zoned), enriched(zoned)).collect()
    with pytest.raises(quality.CheckFailed):
        quality.gate(rows)


def test_violation_rows(zoned):
    raw = edge_lake(zoned)
    staged = layers.stage(layers.latest_per_key(raw))
    assert {r["column"] for r in quality.raw_not_null(raw).collect()} == {"created_date"}
    assert [r["unique_key"] for r in quality.repeated_keys(raw).collect()] == ["k5"]
    assert [r["borough"] for r in quality.borough_accepted_values(staged).collect()] == ["Unspecified"]
    assert [r["status"] for r in quality.status_accepted_values(staged).collect()] == ["In Progress"]
    assert sorted(r["unique_key"] for r in quality.closed_before_created(staged).collect()) == ["k3", "k8"]
    assert quality.valid_flag_consistency(layers.enrich(staged)).count() == 0


def test_null_row_in_both_fields_gives_two_rows(zoned):
    raw = edge_lake(zoned).unionByName(
        edge_lake(zoned).where("unique_key = 'k9'").selectExpr("CAST(NULL AS STRING) AS unique_key", "* EXCEPT (unique_key)")
    )
    rows = quality.raw_not_null(raw).where("unique_key IS NULL").collect()
    assert sorted(r["column"] for r in rows) == ["created_date", "unique_key"]


def test_monthly_backlog(zoned):
    from requestflow.operators.backlog import monthly_backlog

    got = [tuple(r) for r in monthly_backlog(enriched(zoned)).collect()]
    assert got == [
        (dt.date(2024, 1, 1), 4, 3, 1),
        (dt.date(2024, 2, 1), 2, 2, 1),
        (dt.date(2024, 3, 1), 2, 2, 1),
    ]


def test_complaint_type_ranking(zoned):
    got = [tuple(r)[:3] for r in reports.complaint_type_ranking(marts.borough_summary(enriched(zoned))).collect()]
    assert got == [("BRONX", 1, "Noise"), ("BRONX", 2, "Heat"), ("QUEENS", 1, "Heat"), ("QUEENS", 2, "Noise")]
