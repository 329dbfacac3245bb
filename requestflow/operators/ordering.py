"""Previous-row lookups over an ordered log without funnelling the log into one task.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task. Here
rows are windowed per calendar bucket (for example per month of the order
column); the first row of each bucket takes its predecessor from the last row
of the previous non-empty bucket, found over the per-bucket summary, which is
bounded by the calendar rather than by the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, order_col: str, value_col: str, bucket: Column, out: str) -> DataFrame:
    """Adds ``out``: ``value_col`` of the row just before, in ``order_col`` order (null for the first).

    ``order_col`` must not repeat.
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy("_bucket").orderBy(F.col(order_col).asc())
    b = b.withColumn("_prev_in_bucket", F.lag(F.struct(F.col(value_col).alias("v"))).over(inner))
    last = b.groupBy("_bucket").agg(F.max_by(F.struct(F.col(value_col).alias("v")), F.col(order_col)).alias("_last"))
    across = Window.orderBy(F.col("_bucket").asc())
    carry = last.select("_bucket", F.lag("_last").over(across).alias("_prev_bucket_last"))
    return (
        b.join(carry, "_bucket", "left")
        .withColumn(out, F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_last")).getField("v"))
        .drop("_bucket", "_prev_in_bucket", "_prev_bucket_last")
    )
