"""Row positions in a total order, without gathering a group or the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.tables import materialize


def with_positions(
    spark: SparkSession, rows: DataFrame, group: list[str], order: list[Column], folder: str
) -> DataFrame:
    """Adds ``position`` (0-based, gapless within a group) and ``group_rows``.

    The rows are sorted across partitions by group and order and stored in
    ``folder``; a row's position is its place in its partition plus the rows
    that earlier partitions hold of its group. A large group thus spreads over
    as many partitions as its size asks for. Null is a group of its own; an
    empty ``group`` list numbers the whole table. Rows that tie on ``order``
    get positions in any order. ``rows`` should be narrow and cheap to read
    twice, as Spark samples them for the partition bounds.
    """
    keys = [F.col(c) for c in group]
    stored = materialize(
        spark,
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_at", F.monotonically_increasing_id()),
        folder,
    )
    part = F.shiftright("_at", 33).alias("_part")  # the upper bits hold the partition
    runs = stored.groupBy(*keys, part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *[F.col(c).alias(f"_{c}") for c in group],
        "_part",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("group_rows"),
    )
    same = F.shiftright("_at", 33) == F.col("_part")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return stored.join(runs, same).select(
        *rows.columns, (F.col("_at") + F.col("_shift")).alias("position"), "group_rows"
    )
