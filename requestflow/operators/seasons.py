"""Request volume split into a trend and a yearly cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def volume_trend_and_season(monthly_volume: DataFrame) -> DataFrame:
    """Trend and seasonal index of every complaint type and month.

    Takes the monthly volume mart. Months run without gaps from its first to
    the one before its last, which may be incomplete; a month in which a type
    has no requests counts 0. Volumes are compared per day, as months differ in
    length.

    ``trend`` is the average of a year centred on the month: half of the sixth
    month before and after, and the eleven between. It is null in the first and
    last six months. ``seasonal_index`` is how far a calendar month usually lies
    above (over 1) or below the trend; its twelve values average 1. It is null
    for types without a trend above 0 in every calendar month.

    Everything after the mart has one row for each type and month.
    """
    known = monthly_volume.where("period is not null").select("complaint_type", "period", "total_requests")
    span = known.select(F.min("period").alias("first"), F.add_months(F.max("period"), -1).alias("last"))
    months = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last", F.expr("interval 1 month")))
    months = span.select(months.alias("months")).scalar()
    counts = known.withColumn("months", months).where(F.array_contains("months", F.col("period")))
    types = counts.groupBy("complaint_type").agg(F.first("months").alias("months"))
    grid = types.select("complaint_type", F.explode("months").alias("period"))
    same = F.col("g.complaint_type").eqNullSafe(F.col("c.complaint_type")) & (F.col("g.period") == F.col("c.period"))
    filled = grid.alias("g").join(counts.alias("c"), same, "left").select(
        "g.complaint_type", "g.period", F.coalesce("c.total_requests", F.lit(0)).cast("long").alias("total_requests")
    )
    daily = F.col("total_requests") / F.dayofmonth(F.last_day("period"))
    order = Window.partitionBy("complaint_type").orderBy("period")
    day = F.col("daily_requests")
    edges = (F.lag(day, 6).over(order) + F.lead(day, 6).over(order)) / 2  # null where a month is missing
    trends = filled.withColumn("daily_requests", daily).withColumn("trend", (F.sum(day).over(order.rowsBetween(-5, 5)) + edges) / 12)
    calendar = F.month("period").alias("calendar_month")
    usual = trends.where("trend > 0").groupBy("complaint_type", calendar).agg(F.avg(day / F.col("trend")).alias("usual"))
    year = Window.partitionBy("complaint_type")
    mean = F.avg("usual").over(year)
    index = F.when((F.count("usual").over(year) == 12) & (mean > 0), F.col("usual") / mean)
    index = usual.select("complaint_type", "calendar_month", index.alias("seasonal_index"))
    same = F.col("t.complaint_type").eqNullSafe(F.col("i.complaint_type")) & (F.month("t.period") == F.col("i.calendar_month"))
    return trends.alias("t").join(index.alias("i"), same, "left").select("t.*", "i.seasonal_index")
