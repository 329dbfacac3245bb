"""Mixing sources to target weights by systematic sampling of whole documents.

Every source gets a target number of words from its weight. A document's
expected copies are its source's target over its source's size. Running along
the documents of a source, the expected copies add up; with one random offset
added, a document is emitted once for every whole number that the sum passes.
Each document so gets the whole number just below or above its expectation,
and a source's total stays within its largest document of the target, because
the documents run in order of size. Of several random offsets, a source uses
the one that brings it nearest to its target.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.positions import with_positions
from requestflow.tables import materialize


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_copies: float) -> DataFrame:
    """Adds ``target`` to rows of (``source_size``, ``weight``).

    The targets share the sum of all sizes by weight. A target stops at
    ``max_copies`` times its source's size, and the others share what is left
    over, until none is above. Each pass reads three sums; a pass that stops
    no further source is the last.
    """
    cap = F.col("source_size") * F.lit(max_copies)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, stopped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(per_weight) > cap
        n, taken, weight = sources.agg(
            F.count_if(above), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n == stopped or not weight:
            break
        stopped, per_weight = n, (total - (taken or 0.0)) / weight
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(per_weight), cap).cast("double"))


def mix_sources(
    spark: SparkSession, sizes: DataFrame, folder: str, max_copies: float = 3.0, seed: int = 11, offsets: int = 16, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has (``doc_id``, ``source``, ``size``). Sources weigh 1, 2, 3 and
    so on in turn, in code-point order with null last. Returns these columns
    with ``source_size``, ``target`` and ``copies``, and after them the columns
    of ``sizes`` that ``keep`` names. A source without words
    has the target 0; its documents are taken 0 times. Equal rows count one by
    one. The same input and seed give the same mix. Intermediate tables go to
    ``folder``, which must not exist.
    """
    sizes = materialize(spark, sizes.select("doc_id", "source", "size", *keep), f"{folder}/sizes")
    totals = materialize(spark, sizes.groupBy("source").agg(F.sum("size").alias("source_size")), f"{folder}/totals")
    weighed = with_positions(spark, totals, [], [F.asc_nulls_last("source")], f"{folder}/order")
    weighed = weighed.select("source", "source_size", (F.col("position") % 3 + 1).alias("weight"))
    targets = source_targets(weighed, max_copies).withColumnRenamed("source", "_source")

    placed = with_positions(
        spark, sizes, ["source"], [F.desc("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), *map(F.col, keep)], f"{folder}/placed"
    )
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rated = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_rate", rate)

    def copies(offset: Column) -> Column:
        passed = [F.floor(F.col("_rate") * (F.col("position") + k) + offset) for k in (0, 1)]
        return F.least(passed[1] - passed[0], F.ceil("_rate"))  # rounding of the sums can't add a copy

    draw = random.Random(seed)
    misses = [
        F.struct(F.abs(F.sum(copies(F.lit(u)) * F.col("size")) - F.first("target")), F.lit(u).alias("offset"))
        for u in (draw.random() for _ in range(offsets))
    ]
    nearest = rated.groupBy("_source").agg(F.array_min(F.array(*misses))["offset"].alias("_offset"))
    nearest = nearest.withColumnRenamed("_source", "_drawn")
    return rated.join(nearest, F.col("source").eqNullSafe(F.col("_drawn"))).select(
        "doc_id", "source", "size", "source_size", "target", copies(F.col("_offset")).alias("copies"), *keep
    )


def repeat_by_copies(docs: DataFrame, mix: DataFrame, key: str) -> DataFrame:
    """The documents of the mix, each as many times as ``mix`` takes it, with the columns of ``docs``.

    Both have the column ``key``, which must be unique and not null.
    """
    taken = mix.filter("copies > 0").select(F.col(key).alias("_key"), F.col("copies").alias("_copies"))
    return (
        docs.join(taken, F.col(key) == F.col("_key"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(*docs.columns)
    )
