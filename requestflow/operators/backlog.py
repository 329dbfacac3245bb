"""Requests still open at the end of each calendar month.

Each request adds +1 in its month of creation and -1 in the month it was
closed (never earlier than its creation month, so a closure recorded before
creation never makes a month's backlog negative). The open count at a month's
end is the running sum of those events over the calendar. Events are
aggregated per month first, so the running sum runs over one row per month,
not over requests, and no request is compared with any month it does not
touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestflow import functions as RF


def monthly_backlog(enriched: DataFrame) -> DataFrame:
    """Per month from the first to the last month with an event: opened, closed, open at month end."""
    created, closed = F.col("created_date"), F.col("closed_date")
    dated = enriched.where(created.isNotNull())
    opened = dated.select(RF.month_start(created).alias("period"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    shut = dated.where(closed.isNotNull()).select(
        RF.month_start(F.greatest(created, closed)).alias("period"), F.lit(0).alias("o"), F.lit(1).alias("c")
    )
    per_month = (
        opened.unionByName(shut)
        .groupBy("period")
        .agg(F.sum("o").cast("long").alias("opened"), F.sum("c").cast("long").alias("closed"))
    )
    span = per_month.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).where(F.col("lo").isNotNull())
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("period"))
    filled = months.join(per_month, "period", "left").select(
        "period",
        F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
    )
    # One row per calendar month: the running sum's single partition is bounded by the calendar.
    running = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn(
        "open_at_month_end", F.sum(F.col("opened") - F.col("closed")).over(running).cast("long")
    ).orderBy("period")
