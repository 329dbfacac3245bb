"""Days whose requests were loaded only in part, found by comparing them with the same weekday around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 4
PARTIAL_SHARE = 0.6
DEVIATIONS = 3


def partly_loaded_days(latest: DataFrame) -> DataFrame:
    """Every calendar day with its requests, the number expected, and whether it looks partly loaded.

    Takes one row per request. ``expected`` is the median of the same weekday in
    the four weeks before and after, as far as they lie in the span of the data;
    a single holiday or other gap does not move it. A day is partial if it has
    at most 60% of that and also falls short by more than three standard
    deviations of a random count, so that quiet days are not flagged by chance.

    Everything after the first aggregate has one row per calendar day.
    """
    counts = latest.groupBy(F.to_date("created_date").alias("day")).agg(F.count("unique_key").alias("requests"))
    counts = counts.where("day is not null")
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = days.join(counts, "day", "left").select("day", F.coalesce("requests", F.lit(0)).alias("requests"))
    weekday = Window.partitionBy(F.weekday("day")).orderBy("day")
    around = [f("requests", n).over(weekday) for f in (F.lag, F.lead) for n in range(1, WEEKS + 1)]
    near = filled.withColumn("near", F.array_sort(F.array_compact(F.array(*around))))
    n = F.size("near")
    middle = F.get("near", F.floor((n - 1) / 2).cast("int")) + F.get("near", F.floor(n / 2).cast("int"))
    expected = near.select("day", "requests", (middle / 2).alias("expected"))
    missing = F.col("expected") - F.col("requests")
    partial = (F.col("requests") <= PARTIAL_SHARE * F.col("expected")) & (missing > DEVIATIONS * F.sqrt("expected"))
    return expected.withColumn("is_partial", F.coalesce(partial, F.lit(False)))
