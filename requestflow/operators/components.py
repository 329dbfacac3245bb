"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.tables import materialize, remove_own_folder


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Rows of ``node`` and ``component``, the smallest node that it reaches, from links (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, and then its smaller ones too. Each keeps
    the components as they are and about halves the longest path. Minima are
    aggregated before they are joined back, so a node with very many links
    needs no single task. Nodes without links have no row, nor do links of a
    node to itself.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(spark, links.filter("a <> b").select(larger, smaller).distinct(), f"{folder}/0")
    seen, step = None, 0
    while (now := tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())) != seen:
        seen, step = now, step + 1
        either = links.union(links.select("b", "a"))
        lowest = either.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "node")
        handed = either.join(lowest, F.col("a") == F.col("node")).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        handed = handed.distinct()
        lowest = handed.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        rest = handed.join(lowest, F.col("a") == F.col("node")).filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(spark, rest.union(lowest.select("node", "low")).distinct(), f"{folder}/{step}")
        remove_own_folder(spark, f"{folder}/{step - 1}")
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
