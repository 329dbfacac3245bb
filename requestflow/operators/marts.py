"""The five aggregate tables of the warehouse.

Every mart counts requests (open and invalid ones included) and measures
response time over valid rows only: sum, mean and exact median. Counting is
``count(unique_key)``: after the global dedup a non-null key occurs once, so
it equals the distinct count without a distinct aggregate. The exact median is
a percentile over minutes weighted by how often each occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow import functions as RF


def measured(enriched: DataFrame, *keys: str, with_sum: bool = True) -> DataFrame:
    """Per group: total_requests, [total_response_time,] avg_response_time, median_response_time.

    Counts rows per group and minute first, then weighs the minutes by their
    counts. The first shuffle is spread over groups and minutes, so a few large
    groups do not end in a few tasks, and the second carries one row for each
    distinct minute of a group.
    """
    minutes = F.when(F.col("is_response_time_valid"), F.col("response_time"))
    counted = enriched.groupBy(*keys, minutes.alias("minutes")).agg(
        F.count("unique_key").alias("requests"), F.count(F.lit(1)).alias("rows")
    )
    return weigh_minutes(counted, *keys, with_sum=with_sum)


def weigh_minutes(counted: DataFrame, *keys: str, with_sum: bool = True) -> DataFrame:
    """The measures of every group from its ``requests`` and ``rows`` per response time in ``minutes`` (null: none)."""
    timed = F.when(F.col("minutes").isNotNull(), F.col("rows"))
    total = F.sum(F.col("minutes") * F.col("rows"))
    out = [F.sum("requests").cast("long").alias("total_requests")]
    if with_sum:
        out.append(total.cast("long").alias("total_response_time"))
    out.append((total.cast("double") / F.sum(timed)).alias("avg_response_time"))
    out.append(F.percentile("minutes", 0.5, F.col("rows")).cast("double").alias("median_response_time"))
    return counted.groupBy(*keys).agg(*out)


def borough_overall(enriched: DataFrame) -> DataFrame:
    """Count, mean and exact median per known borough ('Unspecified' and null dropped)."""
    return measured(enriched.where(RF.is_known_borough("borough")), "borough", with_sum=False)


def borough_summary(enriched: DataFrame) -> DataFrame:
    """All measures per (borough, complaint_type); unspecified and null boroughs kept."""
    return measured(enriched, "borough", "complaint_type")


def community_board_summary(enriched: DataFrame, excluded: tuple[str, ...] | None = None) -> DataFrame:
    """All measures per residential community district.

    Leaves out null and unresolved districts and the park and airport areas.
    """
    keep = RF.is_resolved_district("community_board")
    keep = keep & (
        RF.is_residential_district("community_board")
        if excluded is None
        else RF.is_residential_district("community_board", excluded)
    )
    return measured(enriched.where(keep), "community_board")


def monthly_volume(enriched: DataFrame) -> DataFrame:
    """All measures per (month of creation, complaint_type).

    Groups on the month start only and derives the name, number and year from
    it afterwards, so the shuffle carries one date key. Rows with no creation
    time form groups whose four month columns are null; empty months get no row.
    """
    grouped = measured(enriched.withColumn("period", RF.month_start("created_date")), "period", "complaint_type")
    return grouped.select(
        RF.month_name("period").alias("month_name"),
        F.month("period").cast("long").alias("month_number"),
        F.year("period").cast("long").alias("year"),
        "period",
        "complaint_type",
        "total_requests",
        "total_response_time",
        "avg_response_time",
        "median_response_time",
    )


def weekday_daypart(enriched: DataFrame) -> DataFrame:
    """All measures per (day part, weekday, complaint_type); there is no hour column."""
    return measured(enriched, "time_of_day", "day_of_week", "complaint_type")


# Warehouse table name -> builder, in build order.
MART_BUILDERS = {
    "mart_geo_borough_overall": borough_overall,
    "mart_geo_borough_summary": borough_summary,
    "mart_geo_community_board": community_board_summary,
    "mart_time_monthly_volume": monthly_volume,
    "mart_time_weekday_hour": weekday_daypart,
}


def agency_summary(enriched: DataFrame) -> DataFrame:
    """All measures per responding agency (null is a group): which agency resolves fastest."""
    return measured(enriched, "agency")
