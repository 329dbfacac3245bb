"""The remote records API as a Spark data source that yields whole pages.

The caller plans the time windows; each window is one input partition, so
executors read windows side by side. A window is read by key: every request
asks for the records that follow the last one received, in order of creation
time and key. Rows that arrive at the API during a read therefore never shift
a page, and the last page costs no more than the first. Only an empty page
ends a window, so an API that caps the page size below the wanted one loses
nothing.

A page keeps the records as the JSON text received, with the seconds that its
request took. ``scan_records_api`` turns pages into records;
``land_api_pages`` stores them for a load.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from requestflow.operators.loadstate import month_windows
from requestflow.schema import SOURCE_COLUMNS
from requestflow.sources.pages import parse_pages
from requestflow.tables import ship_package

Window = tuple[dt.datetime, dt.datetime]

PAGE_SCHEMA = (
    "batch_start timestamp_ntz, batch_end timestamp_ntz, page_offset long, page_limit int, "
    "fetched_at timestamp, fetch_seconds double, body string, error string"
)
# HTTP answers that can change when the same request is sent again.
PASSING_STATUSES = (408, 425, 429, 500, 502, 503, 504)


def http_fetch(endpoint: str, params: dict, headers: dict, timeout: float) -> list[dict]:
    """Requests one page of records."""
    request = urllib.request.Request(f"{endpoint}?{urllib.parse.urlencode(params)}", headers=headers)
    with urllib.request.urlopen(request, timeout=timeout) as answer:
        return json.load(answer)


def may_pass(error: Exception) -> bool:
    """Whether a failed request is worth repeating: all but refusals such as 'not found' or 'forbidden'."""
    return not isinstance(error, urllib.error.HTTPError) or error.code in PASSING_STATUSES


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def following(record: dict) -> str:
    """The filter for records that come after ``record`` in order of creation time and key."""
    created, key = record.get("created_date"), record.get("unique_key")
    if created is None or key is None:
        raise ValueError("a page ends in a record without creation time or key, so the next page cannot be asked for")
    created, key = quoted(created), quoted(str(key))
    return f"(created_date > {created} OR (created_date = {created} AND unique_key > {key}))"


class WindowPartition(InputPartition):
    """One window to read: creation times after the midnight of ``start``, up to the midnight of ``end``."""

    def __init__(self, start: dt.datetime, end: dt.datetime):
        super().__init__((start, end))
        self.start, self.end = start, end


class RecordsApiReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Callable):
        self.fetch = fetch
        self.endpoint = options.get("endpoint", "")
        self.windows = [tuple(map(dt.datetime.fromisoformat, w)) for w in json.loads(options["windows"])]
        self.page_size = int(options.get("page_size", 50_000))
        self.max_records = int(options["max_records"]) if "max_records" in options else None
        self.waits = [float(w) for w in options.get("retry_waits", "5,10").split(",") if w]
        self.timeout = float(options.get("timeout_seconds", 60))
        self.behind = json.loads(options["behind"]) if "behind" in options else None
        self.keep_failures = options.get("keep_failures", "false") == "true"
        token = options.get("app_token")
        self.headers = {options.get("token_header", "X-App-Token"): token} if token else {}

    def partitions(self) -> list[WindowPartition]:
        return [WindowPartition(*window) for window in self.windows]

    def ask(self, where: str, limit: int) -> list[dict]:
        """One page; a failure that may pass is tried again after each of the waits."""
        params = {
            "$select": ",".join(SOURCE_COLUMNS),
            "$where": where,
            "$order": "created_date,unique_key",
            "$limit": limit,
        }
        waits = iter(self.waits)
        while True:
            try:
                return self.fetch(self.endpoint, params, self.headers, self.timeout)
            except Exception as error:
                wait = next(waits, None) if may_pass(error) else None
                if wait is None:
                    raise
            time.sleep(wait)

    def read(self, partition: WindowPartition) -> Iterator[tuple]:
        lower, upper = (quoted(f"{t:%Y-%m-%d}T00:00:00") for t in (partition.start, partition.end))
        within, after = f"created_date <= {upper}", f"created_date > {lower}"
        if self.behind and self.behind[0] > f"{partition.start:%Y-%m-%d}T00:00:00":
            after = following(dict(zip(("created_date", "unique_key"), self.behind)))
        received, records = 0, None
        while records != [] and received != self.max_records:
            limit = self.page_size if self.max_records is None else min(self.page_size, self.max_records - received)
            began, records, error = time.monotonic(), [], None
            try:
                records = self.ask(f"{within} AND {after}", limit)
                after = following(records[-1]) if records else after
            except Exception as failure:
                if not self.keep_failures:
                    raise
                records, error = [], f"{type(failure).__name__}: {failure}"
            now, seconds = dt.datetime.now(dt.timezone.utc), time.monotonic() - began
            body = json.dumps(records, ensure_ascii=False)
            yield (partition.start, partition.end, received, limit, now, seconds, body, error)
            received += len(records)


class RecordsApiDataSource(DataSource):
    """``spark.read.format("records_api")``: one row per page.

    Options: ``windows`` (JSON list of [start, end] in ISO form), ``endpoint``,
    ``page_size``, ``max_records`` (per window), ``app_token``,
    ``behind`` (JSON list of the creation time and key of a record: leaves out
    all up to it), ``token_header``, ``retry_waits`` (seconds before each repeat, with commas),
    ``timeout_seconds``, ``keep_failures`` ('true': a failed window ends in a
    row with ``error`` instead of failing the job) and ``fetcher``
    ('module:function' taking endpoint, params, headers and timeout).
    """

    @classmethod
    def name(cls) -> str:
        return "records_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def page_fetcher(self) -> Callable:
        if "fetcher" not in self.options:
            return http_fetch
        module, function = self.options["fetcher"].split(":")
        return getattr(importlib.import_module(module), function)

    def reader(self, schema) -> RecordsApiReader:
        return RecordsApiReader(dict(self.options), self.page_fetcher())


def plan_windows(spark: SparkSession, since: dt.datetime, until: dt.datetime) -> list[Window]:
    """The month windows of a load range in time order: one short row per calendar month."""
    rows = month_windows(spark, since, until).orderBy("window_no").collect()
    return [(r["window_start"], r["window_end"]) for r in rows]


def api_pages(spark: SparkSession, windows: list[Window], source: type[RecordsApiDataSource], **options) -> DataFrame:
    """The pages of some windows, read when the result is."""
    ship_package(spark)
    spark.dataSource.register(source)
    given = {name: str(value) for name, value in options.items() if value is not None}
    cut = json.dumps([[start.isoformat(), end.isoformat()] for start, end in windows])
    return spark.read.format(source.name()).options(windows=cut, **given).load()


def scan_records_api(
    spark: SparkSession,
    since: dt.datetime,
    until: dt.datetime,
    *,
    source: type[RecordsApiDataSource] = RecordsApiDataSource,
    max_records: int | None = None,
    lookback_days: int = 0,
    **options,
) -> DataFrame:
    """Records created in (since, until], both cut to midnight: the source fields as text and the window.

    ``max_records`` keeps the oldest so many of the whole range, by creation
    time, then key. ``lookback_days`` moves the start back, to read requests
    again that may have closed since.
    """
    windows = plan_windows(spark, since - dt.timedelta(days=lookback_days), until)
    pages = api_pages(spark, windows, source, max_records=max_records, **options)
    numbered = pages.withColumns({"page_id": F.lit(0), "fetch_id": F.lit(0)})
    records = parse_pages(numbered).select(
        *SOURCE_COLUMNS, F.col("batch_start").alias("window_start"), F.col("batch_end").alias("window_end")
    )
    if max_records is None:
        return records
    return records.orderBy("created_date", "unique_key").limit(max_records)


def land_api_pages(
    spark: SparkSession,
    windows: list[Window],
    landing: str,
    *,
    source: type[RecordsApiDataSource] = RecordsApiDataSource,
    behind: tuple[str, str] | None = None,
    **options,
) -> DataFrame:
    """Reads some windows, from behind a record where one is given, and stores their pages in a new folder under ``landing``.

    The result is read back from that folder, so the API is asked once. Page
    and fetch ids are hashes of the folder, the window and the offset: a task
    that runs again lands the same ids. The empty page that ends a window is
    kept, so a window without records is known to have been read. A window
    that failed has a last page with ``error`` filled.
    """
    run = uuid.uuid4().hex
    place = None if behind is None else json.dumps(behind)
    pages = api_pages(spark, windows, source, keep_failures="true", behind=place, **options).select(
        F.abs(F.xxhash64(F.lit(run), "batch_start", "page_offset", F.col("body") == "[]")).alias("page_id"),
        F.abs(F.xxhash64(F.lit(run), "batch_start")).alias("fetch_id"),
        F.lit(0).alias("slice_no"),
        "*",
    )
    folder = f"{landing.rstrip('/')}/run={run}"
    pages.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(pages.schema).parquet(folder)
