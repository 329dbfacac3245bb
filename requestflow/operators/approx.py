"""Approximate variants of mart measures for cheaper runs at scale.

Both keep the exact set of groups; only the measure is approximate, with a
stated bound: a rank error for the median, a relative error for distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow import functions as RF


def approx_borough_medians(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per known borough: exact request count and a median of valid response times within rank error 1/accuracy.

    ``percentile_approx`` returns a value that occurs in the group and keeps a
    fixed-size sketch per group, so memory does not grow with the data.
    """
    v = F.when(F.col("is_response_time_valid"), F.col("response_time"))
    return (
        enriched.where(RF.is_known_borough("borough"))
        .groupBy("borough")
        .agg(
            F.count("unique_key").alias("total_requests"),
            F.percentile_approx(v, 0.5, accuracy).cast("double").alias("approx_median_response_time"),
        )
    )


def approx_monthly_distinct(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (year, month, complaint type): HyperLogLog++ estimate of distinct non-null keys.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well within 5% for large groups, and small groups are counted
    almost exactly by the sketch's sparse mode.
    """
    created = F.col("created_date")
    return enriched.groupBy(
        F.year(created).cast("long").alias("year"),
        F.month(created).cast("long").alias("month_number"),
        "complaint_type",
    ).agg(F.approx_count_distinct("unique_key", rsd).cast("long").alias("approx_requests"))


def mart_reconciliation(enriched: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Each all-request mart's summed count against the distinct non-null keys of the enriched layer.

    Every input is reduced to one row first; the comparison runs over those
    few rows gathered into a single map.
    """
    parts = [enriched.agg(F.count_distinct("unique_key").cast("long").alias("n")).select(
        F.lit("").alias("mart"), "n"
    )]
    for name, mart in marts.items():
        parts.append(mart.agg(F.sum("total_requests").cast("long").alias("n")).select(F.lit(name).alias("mart"), "n"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    totals = rows.agg(F.map_from_entries(F.collect_list(F.struct("mart", "n"))).alias("m"))
    names = F.array(*[F.lit(n) for n in marts])
    return totals.select(F.explode(names).alias("mart"), "m").select(
        "mart",
        F.col("m")[F.col("mart")].alias("total_requests"),
        (F.col("m")[F.col("mart")] == F.col("m")[F.lit("")]).alias("matches"),
    )
