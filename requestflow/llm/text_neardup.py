"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

1. Every text becomes weighted shingles and a signature. Texts with the same
   words are copies and go on as one.
2. Signatures are cut into bands; texts that agree in a whole band share a
   bucket. Each text is compared exactly with one member of each of its
   buckets, the one with the most neighbours: the original of a group of edited
   copies resembles all of them, while two copies may differ too much.
3. What is linked so far forms groups. Where a bucket still holds several, the
   members outside its largest group are compared with all members of other
   groups, so a link is never missed because of the choice in step 2.

A group of any size costs as many rows as it has members; the few texts that
step 2 leaves apart meet the others in blocks of ``BLOCK`` rows inside tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm import probminhash as pmh
from requestflow.llm.batches import list_column, map_batches, slices, texts
from requestflow.operators.components import connected_components
from requestflow.tables import materialize

#: With 24 bands of 6 slots, a pair of similarity 0.8 shares a bucket with probability 0.999.
BANDS, BAND_SLOTS = 24, 6
BLOCK = 1024


def sketch(docs: DataFrame) -> DataFrame:
    """Rows of ``id``, ``words`` (a digest of the word sequence), ``bands`` and ``shingles`` from (``id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pmh.WordHashes()
        for rows in slices(batches, "text"):
            words = [t.lower().split() for t in texts(rows, "text")]
            digests = [xxhash.xxh3_128_digest(" ".join(w)) for w in words]
            doc, shingle, count = pmh.weighted([pmh.shingles(np.array([known[x] for x in w], np.uint64)) for w in words])
            won = pmh.signatures(doc, shingle, count, len(words))[:, : BANDS * BAND_SLOTS].reshape(len(words), BANDS, BAND_SLOTS)
            keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(words), 1), np.uint64)
            for i in range(BAND_SLOTS):
                keys = pmh.mixed(keys ^ won[:, :, i])
            ends = np.searchsorted(doc, np.arange(len(words) + 1))
            bands = [k.view(np.int64) if b > a else k.view(np.int64)[:0] for k, a, b in zip(keys, ends, ends[1:])]
            # Half of each hash tells the shingles of two texts apart well enough.
            short = (shingle >> np.uint64(32)).astype(np.uint32)
            packed = [short[a:b].tobytes() + count[a:b].astype(np.uint32).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(digests, pa.binary()), list_column(bands, pa.int64()), pa.array(packed, pa.binary())],
                ["id", "words", "bands", "shingles"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs.select("id", "text"), run, f"id {kind}, words binary, bands array<bigint>, shingles binary")


def unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text and their counts."""
    both = np.frombuffer(packed, np.uint32)
    return both[: len(both) // 2], both[len(both) // 2 :]


def linked_pairs(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Those of the pairs (``a``, ``b``) with a similarity of ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "one"):
            both = zip(rows.column("one"), rows.column("other"))
            near = [pmh.probability_jaccard(unpacked(x.as_py()), unpacked(y.as_py())) >= least for x, y in both]
            yield rows.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    one = sketches.select(F.col("id").alias("_a"), F.col("shingles").alias("one"))
    other = sketches.select(F.col("id").alias("_b"), F.col("shingles").alias("other"))
    joined = pairs.join(one, F.col("a") == F.col("_a")).join(other, F.col("b") == F.col("_b")).select("a", "b", "one", "other")
    kind = pairs.schema["a"].dataType.simpleString()
    return map_batches(joined, run, f"a {kind}, b {kind}")


def links_across(members: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Links between different groups of a bucket, one for each text outside the largest and group it belongs with.

    ``members`` has ``bucket``, ``id``, ``component``, ``size`` (texts of the
    bucket) and ``loose`` (outside the largest group). A bucket is dealt out in
    blocks; each block of loose texts meets each block of all texts.
    """

    def dealt(parts: Column, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), parts).cast("int")

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["bucket", "id", "component"]
    others = members.select(*columns, F.lit(False).alias("asks"), dealt(blocks, 1).alias("part"), every.alias("turn"))
    askers = members.filter("loose").select(*columns, F.lit(True).alias("asks"), every.alias("part"), dealt(blocks, 2).alias("turn"))
    shingles = sketches.select(F.col("id").alias("_id"), "shingles")
    rows = others.union(askers).join(shingles, F.col("id") == F.col("_id")).drop("_id")
    key = ["bucket", "part", "turn"]

    def compare(rows: pa.Table) -> Iterator[tuple[int, int]]:
        asks = rows["asks"].to_numpy()
        if not asks.any() or asks.all():
            return
        ids, component = rows["id"].to_numpy(), rows["component"].to_numpy()
        texts = [unpacked(x.as_py()) for x in rows["shingles"]]
        there = np.flatnonzero(~asks)
        many = [texts[i] for i in there]
        for i in np.flatnonzero(asks):
            near = there[pmh.near_rows(texts[i], many, least)]
            near = near[component[near] != component[i]]
            for j in near[np.unique(component[near], return_index=True)[1]]:
                yield min(ids[i], ids[j]), max(ids[i], ids[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last block may go on in the next batch
        for batch in itertools.chain(batches, [None]):
            rows = pa.Table.from_batches([batch]) if batch else None
            rows = pa.concat_tables([t for t in (held, rows) if t is not None]) if held is not None or batch else None
            if rows is None or not rows.num_rows:
                continue
            at = np.column_stack([rows[k].to_numpy() for k in key])
            ends = [*(np.flatnonzero((at[1:] != at[:-1]).any(1)) + 1), rows.num_rows]
            held = rows.slice(ends[-2] if len(ends) > 1 else 0) if batch else None
            whole = ends[:-1] if batch else ends
            found = [p for a, b in zip([0, *whole], whole) for p in compare(rows.slice(a, b - a))]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return map_batches(rows.repartition(*key).sortWithinPartitions(*key), run, "a bigint, b bigint")


def near_duplicate_texts(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.8) -> DataFrame:
    """The class of every document: the smallest id among the documents that links lead to, itself included.

    ``docs`` has ``id``, unique and an integer, and ``text``. Texts are compared in lower case
    by runs of five words, a shorter text as one run. Null, empty and blank
    texts are copies of each other. Returns ``id`` and ``class_id``.
    """
    sketches = materialize(spark, sketch(docs), f"{folder}/sketches")
    copies = materialize(spark, sketches.groupBy("words").agg(F.min("id").alias("first")), f"{folder}/copies")
    first = copies.select(F.col("first").alias("_first"))
    single = sketches.join(first, F.col("id") == F.col("_first"), "left_semi")

    # Buckets with several texts, and each text's number of neighbours in all of its buckets.
    keys = materialize(spark, single.select("id", F.explode("bands").alias("bucket")), f"{folder}/keys")
    full = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumnRenamed("bucket", "_bucket")
    members = materialize(spark, keys.join(full, F.col("bucket") == F.col("_bucket")).select("id", "bucket", "n"), f"{folder}/members")
    near = members.groupBy(F.col("id").alias("_id")).agg(F.sum("n").alias("near"))
    centre = members.join(near, F.col("id") == F.col("_id")).groupBy(F.col("bucket").alias("_bucket"))
    centre = centre.agg(F.max(F.struct("near", "id"))["id"].alias("centre"))
    tried = members.join(centre, F.col("bucket") == F.col("_bucket")).filter("id <> centre")
    tried = materialize(spark, tried.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), f"{folder}/tried")
    links = materialize(spark, linked_pairs(tried, sketches, least), f"{folder}/links")
    groups = connected_components(spark, links, f"{folder}/groups")

    # Buckets that still hold several groups.
    grouped = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")
    )
    grouped = materialize(spark, grouped, f"{folder}/grouped")
    parts = grouped.groupBy("bucket", "component").count().groupBy(F.col("bucket").alias("_bucket"))
    parts = parts.agg(
        F.count(F.lit(1)).alias("parts"), F.sum("count").alias("size"), F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    apart = grouped.join(parts.filter("parts > 1"), F.col("bucket") == F.col("_bucket")).select(
        "bucket", "id", "component", "size", (F.col("component") != F.col("largest")).alias("loose")
    )
    more = materialize(spark, links_across(apart, sketches, least), f"{folder}/more")
    groups = connected_components(spark, links.union(more), f"{folder}/classes")

    classes = copies.join(groups, F.col("first") == F.col("node"), "left")
    classes = classes.select(F.col("words").alias("_words"), F.coalesce("component", "first").alias("class_id"))
    return sketches.join(classes, F.col("words") == F.col("_words")).select("id", "class_id")
