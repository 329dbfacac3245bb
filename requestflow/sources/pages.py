"""Landed API pages: one row per page, its body a JSON array of record objects.

Parsing is Spark's JSON reader against a fixed all-text record schema:
fields are matched by exact name, a field absent from an object (or from the
whole page) is null, and fields outside the 18 are dropped. An element that is
not an object gives a record whose fields are all null, which validation sets
aside; the page's other records stay. Each record keeps
its position in the body, so that together with the page's arrival time and
offset it has a total load order: later is newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestflow.schema import LOAD_ORDER_FIELDS, RECORD_SCHEMA, SOURCE_COLUMNS

PAGE_FIELDS = ("page_id", "fetch_id", "fetched_at", "page_offset")

LOAD_ORDER = tuple(f.name for f in LOAD_ORDER_FIELDS)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Records of every page with all 18 fields still as text, plus page and window fields.

    ``page_records`` and the record validation both start here. The window
    bounds (``batch_start``, ``batch_end``) and ``slice_no`` are carried for
    grouping records into window fetches, and ``taken_to`` for loads that go on
    within a page.
    """
    records = F.from_json("body", T.ArrayType(RECORD_SCHEMA))
    # One element that is no object makes the whole array null; only such pages are read element by element.
    elements = F.from_json("body", T.ArrayType(T.StringType()))
    body = F.coalesce(records, F.transform(elements, lambda e: F.from_json(e, RECORD_SCHEMA)))
    extra = [c for c in ("batch_start", "batch_end", "slice_no", "taken_to") if c in pages.columns]
    exploded = pages.select(*PAGE_FIELDS, *extra, F.posexplode(body).alias("position", "rec"))
    return exploded.select(
        *[F.col(f"rec.{c}").alias(c) for c in SOURCE_COLUMNS],
        F.col("page_id").cast("long").alias("page_id"),
        F.col("fetch_id").cast("long").alias("fetch_id"),
        "fetched_at",
        F.col("page_offset").cast("long").alias("page_offset"),
        F.col("position").cast("int").alias("position"),
        *extra,
    )


def typed_created(records: DataFrame) -> DataFrame:
    """Reads ``created_date`` text as a zone-less timestamp (null when it does not parse)."""
    return records.withColumn("created_date", F.col("created_date").try_cast("timestamp_ntz"))


RECORD_COLUMNS = SOURCE_COLUMNS + ("page_id", "fetch_id", "fetched_at", "page_offset", "position")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of every page's body; repeats kept, '[]' gives nothing.

    Columns: the 18 source fields as text (``created_date`` read as a
    zone-less timestamp), then ``page_id``, ``fetch_id``, ``fetched_at``,
    ``page_offset`` and the 0-based ``position`` in the body.
    """
    return typed_created(parse_pages(pages)).select(*RECORD_COLUMNS)


def page_record_counts(pages: DataFrame) -> DataFrame:
    """Records per page without exploding: the JSON array length of each body."""
    return pages.withColumn(
        "records", F.coalesce(F.json_array_length(F.col("body")), F.lit(0)).cast("long")
    ).drop("body")


def newest_first() -> list[Column]:
    """Ordering of records, newest load first."""
    return [F.col(c).desc_nulls_last() for c in LOAD_ORDER]
