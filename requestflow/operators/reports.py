"""Dashboard reports: small re-aggregations and orderings of the marts.

Only counts are rolled up, never means or medians.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow import functions as RF


def headline_totals(borough_summary: DataFrame) -> DataFrame:
    """Distinct non-null borough labels and all requests, in one row."""
    return borough_summary.agg(
        F.countDistinct("borough").cast("long").alias("boroughs"),
        F.sum("total_requests").cast("long").alias("total_requests"),
    )


def monthly_trend(monthly_volume: DataFrame) -> DataFrame:
    """Requests per month over all complaint types, calendar order, null period last."""
    return (
        monthly_volume.groupBy("period")
        .agg(F.sum("total_requests").cast("long").alias("total_requests"))
        .orderBy(F.col("period").asc_nulls_last())
    )


def weekday_pivot(weekday_daypart: DataFrame) -> DataFrame:
    """Requests per weekday in four day-part columns, Monday first.

    One aggregation with four conditional sums (a pivot with listed values
    would plan a second one). An empty cell is null, not 0.
    """
    tod = F.col("time_of_day")
    n = F.col("total_requests")
    parts = {"morning": "Morning", "afternoon": "Afternoon", "evening": "Evening", "night": "Night"}
    return (
        weekday_daypart.groupBy("day_of_week")
        .agg(*[F.sum(F.when(tod == label, n)).cast("long").alias(name) for name, label in parts.items()])
        .select(
            "day_of_week",
            RF.weekday_rank("day_of_week").cast("int").alias("day_sort"),
            *parts.keys(),
        )
        .orderBy(F.col("day_sort").asc_nulls_last(), F.col("day_of_week").asc_nulls_last())
    )


def rank_by_median(mart: DataFrame, label: str) -> DataFrame:
    """Fastest first: median ascending with nulls last, ties by ``label``."""
    return mart.orderBy(F.col("median_response_time").asc_nulls_last(), F.col(label).asc_nulls_last())


def borough_ranking(borough_overall: DataFrame) -> DataFrame:
    """Known boroughs ranked by exact median response time."""
    return rank_by_median(borough_overall, "borough")


def district_ranking(community_board_summary: DataFrame) -> DataFrame:
    """Residential districts ranked by exact median response time; no row limit."""
    return rank_by_median(community_board_summary, "community_board")


def complaint_type_ranking(borough_summary: DataFrame) -> DataFrame:
    """Complaint types ranked within each known borough by exact median response time.

    ``rank`` 1 is the fastest type of the borough; types without a valid
    response time rank last. The window is partitioned by borough over mart
    rows, so each task holds one borough's complaint types.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("borough").orderBy(
        F.col("median_response_time").asc_nulls_last(), F.col("complaint_type").asc_nulls_last()
    )
    return (
        borough_summary.where(RF.is_known_borough("borough"))
        .withColumn("rank", F.rank().over(w).cast("int"))
        .select("borough", "rank", "complaint_type", "total_requests", "avg_response_time", "median_response_time")
        .orderBy("borough", "rank", F.col("complaint_type").asc_nulls_last())
    )
