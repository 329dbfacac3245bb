"""Profiles of the raw lake: folder contents, repeated keys, gaps, windows and oldest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestflow import functions as RF
from requestflow.schema import PARTITION_COLUMNS


def month_partition_counts(raw: DataFrame) -> DataFrame:
    """Per month folder: stored rows, distinct non-null keys, first and last creation time."""
    return raw.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_key").alias("keys"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
    )


def cross_month_duplicates(raw: DataFrame) -> DataFrame:
    """Keys stored in two or more month folders, with their months, rows and time span.

    Pre-aggregates to one row per (key, month) before counting months per key,
    so both shuffles are map-side combined.
    """
    per_month = (
        raw.where(F.col("unique_key").isNotNull())
        .groupBy("unique_key", *PARTITION_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("created_date").alias("lo"),
            F.max("created_date").alias("hi"),
        )
    )
    return (
        per_month.groupBy("unique_key")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("n").cast("long").alias("rows"),
            F.min("lo").alias("first_created"),
            F.max("hi").alias("last_created"),
        )
        .where(F.col("months") >= 2)
    )


def missing_days(raw: DataFrame) -> DataFrame:
    """Calendar days between the first and last creation date that hold no stored request.

    The day grid is generated from the lake's own span (bounded by the
    calendar); the present days are a distinct over dates, pre-aggregated per task.
    """
    days = raw.select(F.col("created_date").cast("date").alias("day")).where(F.col("day").isNotNull())
    present = days.distinct()
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return grid.join(present, "day", "left_anti")


def in_folders_between(since, until=None) -> Column:
    """Month folders that can hold rows created from ``since`` to ``until``, so that Spark lists no others."""
    label = F.concat(*PARTITION_COLUMNS)
    inside = label >= f"{since:%Y%m}"
    return inside if until is None else inside & (label <= f"{until:%Y%m}")


def window_filter(raw: DataFrame, since, until) -> DataFrame:
    """Stored rows created inside a load window: (since midnight, until midnight]."""
    return raw.where(in_folders_between(since, until) & RF.in_load_window("created_date", since, until))


def oldest_n(raw: DataFrame, since, n: int) -> DataFrame:
    """The first ``n`` rows created after ``since`` midnight, oldest first; one budget for the range.

    Sorted by creation time, key, then the other columns (nulls first). Spark
    plans ``orderBy().limit(n)`` as a per-task top-n and a merge, not a full sort.
    """
    order = [F.col("created_date").asc_nulls_first(), F.col("unique_key").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in raw.columns if c not in ("created_date", "unique_key")]
    return raw.where(in_folders_between(since) & RF.after_midnight_of("created_date", since)).orderBy(*order).limit(n)
