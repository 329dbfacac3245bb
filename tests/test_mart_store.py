"""Marts that follow the changed months of a lake equal a full rebuild."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from requestflow.operators import layers, marts
from requestflow.plans.mart_store import read_marts, refresh_marts
from requestflow.schema import RAW_COLUMNS, RAW_SCHEMA
from tests.frames import rows_of

BUILDERS = {
    "borough_overall": marts.borough_overall,
    "borough_summary": marts.borough_summary,
    "community_board_summary": marts.community_board_summary,
    "monthly_volume": marts.monthly_volume,
    "weekday_daypart": marts.weekday_daypart,
}


def copy_of(draw, key, month):
    """A made-up stored copy of a request, created in a month of 2025."""
    created = dt.datetime(2025, month, draw.randint(1, 28), draw.randint(0, 23))
    closed = created + dt.timedelta(minutes=draw.randint(-50, 500))
    row = dict.fromkeys(RAW_COLUMNS)
    row |= {
        "unique_key": key,
        "created_date": created,
        "closed_date": draw.choice([None, closed.strftime("%Y-%m-%dT%H:%M:%S.000")]),
        "complaint_type": draw.choice(["Noise", "Heat", None]),
        "borough": draw.choice(["BRONX", "QUEENS", "Unspecified", None]),
        "community_board": draw.choice(["01 BRONX", "26 BRONX", "Unspecified QUEENS", None]),
        "created_year": "2025",
        "created_month": f"{month:02d}",
    }
    return tuple(row[c] for c in RAW_COLUMNS)


def rebuilt(lake):
    """Rows of all marts, computed from the whole lake."""
    enriched = layers.mart_input(layers.enriched_from_raw(lake))
    found = []
    for name, build in BUILDERS.items():
        found.append(build(enriched).drop("month_name", "month_number", "year").withColumn("mart", F.lit(name)))
    every = found[0]
    for mart in found[1:]:
        every = every.unionByName(mart, allowMissingColumns=True)
    return every


def same(spark, store, lake):
    found = read_marts(spark, store)
    return rows_of(found.toPandas()) == rows_of(rebuilt(lake).select(*found.columns).toPandas())


@pytest.fixture
def months():
    """Copies of 40 requests over three months; many keys, null among them, lie in several."""
    draw = random.Random(4)
    keys = [None, *map(str, range(40))]
    return {m: [copy_of(draw, draw.choice(keys), m) for _ in range(40)] for m in (1, 2, 3)}


def test_changed_months_give_the_marts_of_a_rebuild(spark, scratch, months):
    store, draw = f"{scratch}/marts", random.Random(5)

    def lake():
        return spark.createDataFrame([r for rows in months.values() for r in rows], RAW_SCHEMA)

    refresh_marts(spark, store, lake())
    assert same(spark, store, lake())
    months[3] = months[3][:5]  # older copies in other months become the newest again
    months[4] = [copy_of(draw, str(k), 4) for k in range(30, 50)]
    refresh_marts(spark, store, lake(), [("2025", "03"), ("2025", "04")])
    assert same(spark, store, lake())
    refresh_marts(spark, store, lake(), [("2025", "03"), ("2025", "04")])  # the same load again
    assert same(spark, store, lake())
    months[2] = []
    refresh_marts(spark, store, lake())  # which months changed is not known
    assert same(spark, store, lake())


def test_a_refresh_that_stopped_is_not_seen(spark, scratch, months):
    store = f"{scratch}/marts"
    lake = spark.createDataFrame(months[1], RAW_SCHEMA)
    refresh_marts(spark, store, lake)
    broken = lake.withColumn("closed_date", F.lit("no time"))
    with pytest.raises(Exception, match="no time"):
        refresh_marts(spark, store, broken)
    assert same(spark, store, lake)
    refresh_marts(spark, store, lake, [])
    assert same(spark, store, lake)


def test_an_empty_lake_has_empty_marts(spark, scratch):
    refresh_marts(spark, f"{scratch}/marts", spark.createDataFrame([], RAW_SCHEMA))
    assert read_marts(spark, f"{scratch}/marts").count() == 0
