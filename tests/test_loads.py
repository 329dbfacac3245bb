"""Load scenarios on small made-up lakes and pages, each in a fresh folder."""

import datetime as dt

import pytest

from requestflow import jobs
from requestflow.schema import RAW_COLUMNS, RAW_SCHEMA
from requestflow.sources.lake import  read_lake_with_order, read_raw_lake, write_months

T = dt.datetime


def stored_lake(spark, path, rows):
    full = []
    for key, created, closed, status in rows:
        r = dict.fromkeys(RAW_COLUMNS)
        r.update(
            unique_key=key,
            created_date=created,
            closed_date=closed,
            status=status,
            borough="BRONX",
            created_year=f"{created.year:04d}",
            created_month=f"{created.month:02d}",
        )
        full.append(tuple(r[c] for c in RAW_COLUMNS))
    write_months(spark.createDataFrame(full, RAW_SCHEMA), path, new_lake=True)


def lake_rows(spark, path):
    return sorted(
        tuple(r) for r in read_raw_lake(spark, path).select("unique_key", "created_date", "status", "created_month").collect()
    )


@pytest.fixture
def lake(spark, scratch):
    path = f"{scratch}/lake"
    stored_lake(
        spark,
        path,
        [
            ("a", T(2024, 1, 10, 8), None, "Open"),
            ("b", T(2024, 1, 20, 9), None, "Open"),
            ("b", T(2024, 1, 20, 9), None, "Open"),
            ("c", T(2024, 2, 3, 10), None, "Open"),
            ("d", T(2023, 12, 5, 10), None, "Open"),
            ("d", T(2023, 12, 5, 10), None, "Open"),
        ],
    )
    return path


def test_new_lake_refuses_an_existing_path(spark, lake):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        write_months(read_raw_lake(spark, lake), lake, new_lake=True)


def lake_state(spark, path):
    """The lake's rows with the load order that later merges go by."""
    return sorted(map(repr, read_lake_with_order(spark, path).collect()))


@pytest.mark.parametrize("budget", [1, 7, 5000])
def test_capped_load_equals_one_load(spark, small_tables, budget):
    whole, capped = jobs.incremental_load(spark, small_tables), jobs.capped_load(spark, small_tables, budget)
    assert whole.exceptAll(capped).count() == 0 and capped.exceptAll(whole).count() == 0
