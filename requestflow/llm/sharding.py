"""Proportional stratified interleaving: shards that all match the mixture of sources.

Rows are put in a seeded random order within their source. A row's fractional
rank is its place there over the source's rows, so every source spreads evenly
over 0 to 1. All rows are then sorted by fractional rank and cut into equal
runs: each shard holds every source in proportion, and shard sizes differ by
one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.positions import with_positions
from requestflow.tables import materialize


def interleave_shards(spark: SparkSession, rows: DataFrame, shards: int, folder: str, seed: int = 23) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``rows`` has ``doc_id`` and ``source``; null is a source of its own. Other
    columns are carried along, so keep them narrow; ``shard`` and ``slot``
    replace columns of these names. Fewer rows than shards leave some shards
    empty. Intermediate tables go to ``folder``, which must not exist.
    """
    rows = rows.drop("shard", "slot", "position", "group_rows")
    shuffled = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    stored = materialize(spark, rows, f"{folder}/rows")
    within = with_positions(spark, stored, ["source"], shuffled, f"{folder}/within")
    ranked = within.select(
        *rows.columns, ((F.col("position") + 0.5) / F.col("group_rows")).alias("_fraction")
    )
    overall = with_positions(
        spark,
        materialize(spark, ranked, f"{folder}/ranked"),
        [],
        [F.col("_fraction"), F.xxhash64("source", F.lit(seed)), *shuffled],
        f"{folder}/overall",
    )
    shard = F.floor(F.col("position") * shards / F.col("group_rows"))
    first = F.ceil(F.col("shard") * F.col("group_rows") / shards)
    return (
        overall.withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first)
        .select(*rows.columns, F.col("shard").cast("int"), F.col("slot").cast("long"))
    )


def write_shards(spark: SparkSession, docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Writes the documents to one folder ``shard=N`` for each shard of ``assigned``, in files sorted by slot.

    A shard's files follow one another by slot range, so it needs no single task.
    """
    place = assigned.select(F.col("doc_id").alias("_id"), "shard", "slot")
    (
        docs.drop("shard", "slot")
        .join(place, F.col("doc_id") == F.col("_id"))
        .drop("_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.mode("errorifexists")
        .partitionBy("shard")
        .parquet(path)
    )
