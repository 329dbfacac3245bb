"""The paged records-API source against a made-up in-process API."""

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle

from requestflow.sources.api import RecordsApiDataSource, scan_records_api

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T = dt.datetime

# Made-up API content: 25 requests, four per day from 2024-01-29, all text.
RECORDS = [
    {
        "unique_key": str(1000 + i),
        "created_date": (T(2024, 1, 29) + dt.timedelta(hours=6 * i + 1)).isoformat() + ".000",
        "status": "Open",
        "borough": "QUEENS",
    }
    for i in range(25)
]


def serve(params, fail_first=0, fail_from=None, _attempts={}):
    import re

    where = params["$where"]
    _attempts[where] = _attempts.get(where, 0) + 1
    hi = re.search(r"created_date <= '([^']*)'", where).group(1)
    if _attempts[where] <= fail_first or (fail_from and hi > fail_from):
        raise ConnectionError("made-up transient failure")
    lo = re.search(r"created_date > '([^']*)'", where).group(1)
    key = re.search(r"unique_key > '([^']*)'", where)
    rows = sorted((r["created_date"], r["unique_key"], r) for r in RECORDS if r["created_date"][:19] <= hi)
    after = (lo, key.group(1)) if key else (lo + ".999", "")
    return [r for created, k, r in rows if (created, k) > after][: min(int(params["$limit"]), 6)]


class FakeApi(RecordsApiDataSource):
    @classmethod
    def name(cls):
        return "fake_records_api"

    def page_fetcher(self):
        fail_first = int(self.options.get("fail_first", 0))
        fail_from = self.options.get("fail_from")
        return lambda endpoint, params, headers, timeout: serve(params, fail_first, fail_from)


def test_scan_reads_every_record_once(spark):
    df = scan_records_api(spark, T(2024, 1, 28), T(2024, 3, 1), source=FakeApi, page_size=4, retry_waits="0,0")
    keys = sorted(r["unique_key"] for r in df.collect())
    assert keys == sorted(r["unique_key"] for r in RECORDS)


def test_pages_shorter_than_asked_for_lose_nothing(spark):
    df = scan_records_api(spark, T(2024, 1, 28), T(2024, 3, 1), source=FakeApi, page_size=50, retry_waits="0,0")
    assert df.count() == 25


def test_windows_split_at_month_start(spark):
    df = scan_records_api(spark, T(2024, 1, 28), T(2024, 3, 1), source=FakeApi, page_size=100)
    windows = {(r["window_start"], r["window_end"]) for r in df.collect()}
    assert windows == {(T(2024, 1, 28), T(2024, 2, 1)), (T(2024, 2, 1), T(2024, 3, 1))}


def test_retries_then_success_loads_once(spark):
    df = scan_records_api(
        spark, T(2024, 1, 28), T(2024, 3, 1), source=FakeApi, page_size=10, retry_waits="0,0", fail_first=2
    )
    assert df.count() == 25 and df.select("unique_key").distinct().count() == 25


def test_three_failures_fail_the_scan(spark):
    df = scan_records_api(
        spark, T(2024, 1, 28), T(2024, 3, 1), source=FakeApi, page_size=10, retry_waits="0,0", fail_first=3
    )
    with pytest.raises(Exception, match="made-up transient failure"):
        df.collect()


def test_budget_keeps_the_oldest(spark):
    df = scan_records_api(
        spark, T(2024, 1, 28), T(2024, 3, 1), source=FakeApi, page_size=3, max_records=7, retry_waits="0,0"
    )
    got = [r["unique_key"] for r in df.collect()]
    assert got == [str(1000 + i) for i in range(7)]


def test_lower_bound_excluded_upper_included(spark):
    df = scan_records_api(spark, T(2024, 1, 30, 15), T(2024, 1, 31, 3), source=FakeApi, page_size=50)
    created = sorted(r["created_date"] for r in df.collect())
    assert created[0] > "2024-01-30T00:00:00" and created[-1] <= "2024-01-31T00:00:00.000"
    assert len(created) == 4


def test_lookback_rereads_recent_days(spark):
    plain = scan_records_api(spark, T(2024, 2, 3), T(2024, 3, 1), source=FakeApi, page_size=50).count()
    back = scan_records_api(spark, T(2024, 2, 3), T(2024, 3, 1), source=FakeApi, page_size=50, lookback_days=2).count()
    assert back == plain + 8
