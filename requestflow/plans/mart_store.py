"""The five marts, brought up to date after a load from what the load changed.

The store keeps three things beside the marts: for every month the newest copy
of each request in it (few columns), for every mart the number of requests per
group and response minute, and a list of which folder holds which month. A
refresh reads only the changed months of the lake, finds the requests whose
newest copy over all months has changed, takes their old values out of the
counts and puts the new ones in. The marts follow from the counts, exact
medians included.

Every refresh writes new folders and, last of all, its list of months, which
makes it the current one. A refresh that stops half-way therefore leaves the
marts as they were, and can be repeated. Folders of earlier refreshes stay for
readers that still use them; nothing here deletes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow import functions as RF
from requestflow.functions.literals import empty_frame, local_rows
from requestflow.operators import layers, marts
from requestflow.schema import PARTITION_COLUMNS
from requestflow.sources.lake import in_months, month_folders
from requestflow.tables import materialize

Month = tuple[str, str]

COPY_SCHEMA = (
    "created_date timestamp_ntz, unique_key string, closed_date string, complaint_type string, borough string, "
    "community_board string, created_year string, created_month string"
)
COPY_COLUMNS = ("created_date", "unique_key", "closed_date", "complaint_type", "borough", "community_board")
MONTHS_SCHEMA = "created_year string, created_month string, folder string"
GROUP_TYPES = {
    "borough": "string",
    "complaint_type": "string",
    "community_board": "string",
    "period": "date",
    "time_of_day": "string",
    "day_of_week": "string",
}
GROUP = ("mart", *GROUP_TYPES)


def refresh_marts(spark: SparkSession, store: str, lake: DataFrame, months: list[Month] | None = None) -> None:
    """Brings the marts in ``store`` up to date with ``lake`` (raw rows), of which only ``months`` have changed.

    Without ``months``, and for a new store, every month is compared. Naming a
    month that has not changed, or the same ones again, changes no mart. After a
    load that stopped before its refresh, name its months or none.
    """
    past = _refreshes(spark, store)
    if past and months == []:
        return
    name = f"{len(past):06d}-{uuid.uuid4().hex[:8]}"
    known = _months(spark, store, past[-1]) if past else {}
    changed = lake if not past or months is None else lake.where(in_months(months))
    _newest_copies(changed).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{store}/copies/{name}")
    fresh = {m: name for m in month_folders(spark, f"{store}/copies/{name}")}
    old = {m: folder for m, folder in known.items() if months is None or m in months}
    same = {m: folder for m, folder in known.items() if m not in old}

    counts = _changes(spark, store, old, fresh, same)
    if past:
        counts = counts.union(spark.read.parquet(f"{store}/counts/{past[-1]}").select(*counts.columns))
    summed = counts.groupBy(*GROUP, "minutes").agg(F.sum("requests").alias("requests"), F.sum("rows").alias("rows"))
    counts = materialize(spark, summed.where(F.col("rows") != 0), f"{store}/counts/{name}")
    measured = marts.weigh_minutes(counts, *GROUP)
    total = F.when(F.col("mart") != "borough_overall", F.col("total_response_time"))
    measured.withColumn("total_response_time", total).write.partitionBy("mart").parquet(f"{store}/marts/{name}")
    rows = [(*m, folder) for m, folder in sorted((same | fresh).items())]
    local_rows(spark, rows, empty_frame(spark, MONTHS_SCHEMA).schema).write.parquet(f"{store}/months/{name}")


def read_marts(spark: SparkSession, store: str) -> DataFrame:
    """The current marts in one table; ``mart`` names them, and columns that a mart lacks are null."""
    columns = [f"{c} {t}" for c, t in GROUP_TYPES.items()]
    measures = "total_requests long, total_response_time long, avg_response_time double, median_response_time double"
    schema = f"mart string, {', '.join(columns)}, {measures}"
    marts_path = f"{store}/marts/{_refreshes(spark, store)[-1]}"
    found = spark.read.schema(schema).parquet(marts_path)
    return found.select(*GROUP, "total_requests", "total_response_time", "avg_response_time", "median_response_time")


def _refreshes(spark: SparkSession, store: str) -> list[str]:
    """Names of the completed refreshes, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/months/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in found)


def _months(spark: SparkSession, store: str, refresh: str) -> dict[Month, str]:
    """For every month of the lake, the refresh that last wrote its copies."""
    rows = spark.read.schema(MONTHS_SCHEMA).parquet(f"{store}/months/{refresh}").collect()
    return {(r["created_year"], r["created_month"]): r["folder"] for r in rows}


def _newest_copies(raw: DataFrame) -> DataFrame:
    """Of every request the newest copy in each month; all null keys are one request."""
    order = Window.partitionBy("unique_key", *PARTITION_COLUMNS).orderBy(*layers.copy_order(raw.columns))
    newest = raw.withColumn("_copy_rank", F.row_number().over(order)).where("_copy_rank = 1")
    return newest.select(*COPY_COLUMNS, *PARTITION_COLUMNS)


def _read_copies(spark: SparkSession, store: str, months: dict[Month, str]) -> DataFrame:
    parts = [
        spark.read.schema(COPY_SCHEMA).parquet(f"{store}/copies/{folder}").where(in_months([m for m in months if months[m] == folder]))
        for folder in sorted(set(months.values()))
    ]
    return reduce(DataFrame.union, parts) if parts else empty_frame(spark, COPY_SCHEMA)


def _changes(spark: SparkSession, store: str, old: dict[Month, str], fresh: dict[Month, str], same: dict[Month, str]) -> DataFrame:
    """What to add to the counts when the months ``old`` give way to ``fresh`` and the months ``same`` stay."""

    def copies(months: dict[Month, str], before: bool, after: bool) -> DataFrame:
        return _read_copies(spark, store, months).withColumns({"before": F.lit(before), "after": F.lit(after)})

    replaced = copies(old, True, False).union(copies(fresh, False, True))
    rows = replaced.union(copies(same, True, True))
    if old or same:
        differs = replaced.groupBy(*COPY_COLUMNS).agg(F.count_if("before").alias("was"), F.count_if("after").alias("is")).where("was <> is")
        keys = differs.select(F.col("unique_key").alias("_key")).distinct()
        rows = rows.join(keys, F.col("unique_key").eqNullSafe(F.col("_key")), "left_semi")

    # A copy's creation time decides its month, so a request's newest copy is that of its latest month.
    copy = F.struct(*COPY_COLUMNS)
    newest = rows.groupBy("unique_key").agg(F.max(F.when(F.col("before"), copy)).alias("was"), F.max(F.when(F.col("after"), copy)).alias("is"))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("was").alias("copy")), F.struct(F.lit(1).alias("sign"), F.col("is").alias("copy")))
    each = newest.select(F.inline(signed)).where("copy is not null").select("sign", "copy.*")
    enriched = layers.enrich(each.withColumn("closed_date", F.col("closed_date").cast("timestamp_ntz")))
    minutes = F.when(F.col("is_response_time_valid"), F.col("response_time"))
    counted = enriched.withColumn("period", RF.month_start("created_date")).select(
        "sign", "unique_key", minutes.alias("minutes"), F.explode(_groups()).alias("group")
    )
    return counted.groupBy(*[F.col(f"group.{c}").alias(c) for c in GROUP], "minutes").agg(
        F.sum(F.when(F.col("unique_key").isNotNull(), F.col("sign")).otherwise(0)).alias("requests"), F.sum("sign").alias("rows")
    )


def _groups() -> Column:
    """The groups that a request belongs to, one for each mart that counts it."""

    def group(mart: str, *columns: str) -> Column:
        own = [(F.col(c) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in GROUP_TYPES.items()]
        return F.struct(F.lit(mart).alias("mart"), *own)

    district = RF.is_resolved_district("community_board") & RF.is_residential_district("community_board")
    every = F.array(
        F.when(RF.is_known_borough("borough"), group("borough_overall", "borough")),
        group("borough_summary", "borough", "complaint_type"),
        F.when(district, group("community_board_summary", "community_board")),
        group("monthly_volume", "period", "complaint_type"),
        group("weekday_daypart", "time_of_day", "day_of_week", "complaint_type"),
    )
    return F.array_compact(every)
