"""Load bookkeeping: window fetches, the load cursor, the audit log and month windows.

A window fetch is the set of landed pages sharing (batch_start, batch_end),
across slices; fetches are ordered by their first page's arrival. Everything
here is an aggregation over pages or over the small state tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.functions.literals import instant_lit, ntz_lit
from requestflow.operators.ordering import with_previous
from requestflow.schema import ERROR_AFTER_HOURS, WARN_AFTER_HOURS
from requestflow.sources.pages import page_record_counts, parse_pages, typed_created

WINDOW_KEY = ("batch_start", "batch_end")


def current_cursor(checkpoints: DataFrame) -> DataFrame:
    """One row: ``last_created_date`` of the latest save (null when there is none)."""
    return checkpoints.agg(F.max_by("last_created_date", "saved_at").alias("last_created_date"))


def window_fetches(pages: DataFrame) -> DataFrame:
    """One row per window fetch: bounds, first and last arrival, record count.

    Record counts come from the JSON array length of each body, so the pages
    are not exploded.
    """
    return (
        page_record_counts(pages)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.sum("records").cast("long").alias("records"),
            F.count(F.lit(1)).alias("pages"),
        )
    )


def fetch_maxima(pages: DataFrame) -> DataFrame:
    """Per window fetch: first arrival and greatest record ``created_date`` (repeats included)."""
    recs = typed_created(parse_pages(pages))
    return recs.groupBy(*WINDOW_KEY).agg(F.max("created_date").alias("max_created"))


def load_cursor(pages: DataFrame, start: DataFrame) -> DataFrame:
    """The cursor after applying the window fetches in order: one row, ``last_created_date``.

    A fetch with records sets the cursor to the date of its greatest
    ``created_date``; an empty fetch leaves it. The result is therefore the
    date from the last non-empty fetch, or the ``start`` cursor (one row,
    ``last_created_date``) when no fetch has records. Global aggregates only.
    """
    fetches = window_fetches(pages).join(fetch_maxima(pages), list(WINDOW_KEY), "left")
    moved = fetches.where((F.col("records") > 0) & F.col("max_created").isNotNull()).select(
        F.col("max_created").cast("date").alias("v"),
        F.struct(F.lit(1).alias("p"), F.col("first_fetched_at").alias("t")).alias("o"),
    )
    base = start.select(
        F.col("last_created_date").cast("date").alias("v"),
        F.struct(F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("t")).alias("o"),
    )
    return moved.unionByName(base).agg(F.max_by("v", "o").alias("last_created_date"))


def batch_audit(pages: DataFrame) -> DataFrame:
    """One audit row per window fetch, in fetch order.

    ``records`` counts the records of its bodies (repeats included); status is
    'success' with records, else 'empty'. ``run_at`` is when the row is made;
    ``seconds`` is the spread of the fetch's page arrivals, to one decimal.
    """
    f = window_fetches(pages)
    span = F.timestamp_diff("MICROSECOND", F.col("first_fetched_at"), F.col("last_fetched_at")) / F.lit(1e6)
    return f.orderBy("first_fetched_at").select(
        F.current_timestamp().alias("run_at"),
        "batch_start",
        "batch_end",
        "records",
        F.bround(span.cast("double"), 1).alias("seconds"),
        F.when(F.col("records") > 0, F.lit("success")).otherwise(F.lit("empty")).alias("status"),
        F.lit(None).cast("string").alias("detail"),
    )


def month_windows(spark: SparkSession, since, until, lookback_days: int = 0) -> DataFrame:
    """Cuts [since midnight, until] into windows at month starts.

    One row per window: ``window_no`` from 1 in time order, ``window_start``,
    ``window_end``; each window ends at the next first of a month or at
    ``until``, whichever is earlier. No rows when ``since`` is not before ``until``.
    ``lookback_days`` starts that many days before ``since``, to re-read recent
    days whose requests may have closed since.
    """
    if isinstance(since, (dt.date, dt.datetime)) and not isinstance(since, dt.datetime):
        since = dt.datetime.combine(since, dt.time())
    since = since - dt.timedelta(days=lookback_days)
    src = spark.range(1).select(
        ntz_lit(since).cast("date").cast("timestamp_ntz").alias("s"),
        ntz_lit(until).alias("u"),
    )
    return month_windows_of(src)


def month_windows_of(bounds: DataFrame) -> DataFrame:
    """Month windows for each row of ``bounds`` (columns ``s`` and ``u``, zone-less timestamps)."""
    s, u = F.col("s"), F.col("u")
    first_cut = F.add_months(F.trunc(s.cast("date"), "month"), 1).cast("timestamp_ntz")
    cuts = F.when(
        first_cut < u, F.sequence(first_cut, u, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<timestamp_ntz>"))
    inner = F.filter(cuts, lambda x: (x > s) & (x < u))
    points = F.concat(F.array(s), inner, F.array(u))
    n = F.size(points)
    pairs = F.arrays_zip(
        F.slice(points, 1, n - 1).alias("window_start"), F.slice(points, 2, n - 1).alias("window_end")
    )
    return (
        bounds.where(s < u)
        .select(F.posexplode(pairs).alias("i", "w"))
        .select(
            (F.col("i") + 1).cast("int").alias("window_no"),
            F.col("w.window_start").alias("window_start"),
            F.col("w.window_end").alias("window_end"),
        )
    )


def cursor_rewinds(checkpoints: DataFrame) -> DataFrame:
    """Saves whose date is earlier than the save just before (by ``saved_at``)."""
    bucket = F.date_trunc("month", F.col("saved_at"))
    prev = with_previous(checkpoints, "saved_at", "last_created_date", bucket, "previous_date")
    return prev.where(F.col("last_created_date") < F.col("previous_date")).select(
        "saved_at", "last_created_date", "previous_date"
    )


def audit_rollup(audit: DataFrame) -> DataFrame:
    """Batches, records, fetch seconds and rows per second by outcome."""
    return (
        audit.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("records").cast("long").alias("records"),
            F.sum("seconds").cast("double").alias("seconds"),
        )
        .withColumn(
            "rows_per_second",
            F.when(F.col("seconds") != 0, F.col("records") / F.col("seconds")),
        )
    )


def batch_fetch_rates(audit: DataFrame) -> DataFrame:
    """Min, exact median and max of fetch seconds and fetch rate over successful batches."""
    ok = audit.where((F.col("status") == "success") & (F.col("seconds") > 0)).withColumn(
        "rate", F.col("records") / F.col("seconds")
    )
    sec, rate = F.col("seconds").cast("double"), F.col("rate").cast("double")
    return ok.agg(
        F.count(F.lit(1)).alias("batches"),
        F.min(sec).alias("min_seconds"),
        F.median(sec).cast("double").alias("median_seconds"),
        F.max(sec).alias("max_seconds"),
        F.min(rate).alias("min_rate"),
        F.median(rate).cast("double").alias("median_rate"),
        F.max(rate).alias("max_rate"),
    )


def _grade(age: F.Column) -> F.Column:
    return (
        F.when(age.isNull(), F.lit("error"))
        .when(age <= WARN_AFTER_HOURS, F.lit("pass"))
        .when(age <= ERROR_AFTER_HOURS, F.lit("warn"))
        .otherwise(F.lit("error"))
    )


def source_freshness(
    audit: DataFrame, as_of: dt.datetime, column: str = "run_at", status_column: str | None = "status"
) -> DataFrame:
    """How long ago the load last ran, graded pass / warn / error.

    ``column`` is the instant to age (the audit's ``run_at`` by default); rows
    whose ``status_column`` is 'failed' do not count.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    rows = audit if status_column is None else audit.where(F.col(status_column) != "failed")
    latest = rows.agg(F.max(column).alias("latest"))
    age = F.timestamp_diff("MICROSECOND", F.col("latest"), instant_lit(as_of)) / F.lit(3.6e9)
    return latest.select("latest", age.cast("double").alias("age_hours")).withColumn(
        "status", _grade(F.col("age_hours"))
    )


def data_freshness(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How old the newest stored request is against a wall-clock time, graded pass / warn / error."""
    latest = raw.agg(F.max("created_date").alias("latest"))
    age = F.timestamp_diff(
        "MICROSECOND", F.col("latest"), ntz_lit(as_of)
    ) / F.lit(3.6e9)
    return latest.select("latest", age.cast("double").alias("age_hours")).withColumn(
        "status", _grade(F.col("age_hours"))
    )
