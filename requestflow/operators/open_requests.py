"""Response times that take open requests into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestflow import functions as RF
from requestflow.functions.literals import ntz_lit

ROUNDING = 1e-9


def last_seen_by_day(audit: DataFrame) -> DataFrame:
    """For each day of creation, when a load last fetched its requests successfully (UTC wall-clock time).

    A day runs from just after its midnight to the next midnight, as load
    windows do. One row per calendar day.
    """
    windows = (
        audit.where("status = 'success'")
        .groupBy(F.to_date("batch_start").alias("first"), F.to_date("batch_end").alias("end"))
        .agg(F.max("run_at").alias("run_at"))
        .where("first < end")
    )
    days = windows.select(F.explode(F.sequence("first", F.date_sub("end", 1))).alias("day"), "run_at")
    wall_clock = F.timestamp_add("MICROSECOND", F.unix_micros(F.max("run_at")), ntz_lit("1970-01-01"))
    return days.groupBy("day").agg(wall_clock.alias("last_seen"))


def censored_response_medians(enriched: DataFrame, audit: DataFrame) -> DataFrame:
    """Median response time per month of creation and complaint type, with open requests as "at least this long".

    A plain median over closed requests makes recent months look too fast, as
    only their quick cases are closed yet. Here the share of requests still open
    after some minutes is the product, over all shorter response times, of the
    share that stayed open among those followed so long (the Kaplan-Meier
    estimate). The median is where it falls to one half, null if it never does.

    An open request is followed until the last successful load whose window
    holds it; one without such a load is left out, and so are invalid closures.
    Requests are counted per minute before any window, so a task holds the
    distinct minutes of a group, not its requests.
    """
    closed = F.col("is_response_time_valid")
    seen = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("created_date")))
    rows = enriched.where(closed | F.col("closed_date").isNull()).withColumn("day", seen)
    group = [F.trunc("created_date", "month").alias("period"), "complaint_type"]
    lasted = F.when(closed, F.col("response_time")).otherwise(RF.response_minutes("created_date", "last_seen"))
    times = (
        rows.join(last_seen_by_day(audit), "day", "left")
        .groupBy(*group, lasted.alias("minutes"))
        .agg(F.count_if(closed).alias("closed"), F.count_if(~closed).alias("open"))
        .where("minutes is not null")
    )
    by_group = Window.partitionBy("period", "complaint_type")
    followed = F.sum(F.col("closed") + F.col("open")).over(by_group.orderBy(F.desc("minutes")))
    stayed = F.when(F.col("closed") < F.col("followed"), F.ln(1 - F.col("closed") / F.col("followed")))
    stayed = F.coalesce(stayed, F.lit(float("-inf")))
    share = F.exp(F.sum(stayed).over(by_group.orderBy("minutes")))
    curve = times.withColumn("followed", followed).withColumn("open_share", share)
    half = (F.col("closed") > 0) & (F.col("open_share") <= 0.5 + ROUNDING)
    return curve.groupBy("period", "complaint_type").agg(
        F.sum("closed").alias("closed_requests"),
        F.sum("open").alias("open_requests"),
        F.min(F.when(half, F.col("minutes"))).alias("median_response_time"),
    )
