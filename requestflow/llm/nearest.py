"""Approximate nearest neighbours by an adaptive scan of dimensions within inverted lists.

Vectors are assigned to lists by their nearest centre, and a query visits the
lists nearest to it. Within a list, vectors are randomly rotated, so the first
dimensions are a fair sample of the whole product. After each block of
dimensions a hypothesis test asks whether the candidate can still reach the
query's threshold; if that is improbable, the candidate is given up.

Centres, the number of lists to visit and a first threshold for every query
come from a bounded sample (``SAMPLE`` rows). All rows are indexed. The number
of visits is the smallest that finds ``RECALL`` of the neighbours within the
sample, so widely spread vectors get more visits than clustered ones.

Only vectors of one length are compared. The commonest length and all others
with more rows than a sample have an index of their own; the few rows of any
other length are compared with each other directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.llm.batches import list_column, map_batches
from requestflow.llm.vectors import add_products, matrix, sample_matrix, takes_part, unit_rows

SAMPLE, LISTS, RECALL = 4096, 16, 0.98
#: Candidates and queries that meet in one group of rows, about.
CANDIDATES, QUERIES = 4096, 1024
#: Dimensions of a block, and the test's width in standard deviations.
STEP, WIDTH = 16, 3.0


def fit_centres(units: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of unit vectors; fewer if there are fewer vectors."""
    centres = units[: min(lists, len(units))]
    for _ in range(rounds):
        at = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def visits_needed(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """Lists that a query has to visit to find ``RECALL`` of its ``k`` nearest within the sample."""
    queries = sample[:512]
    score = queries @ sample.T
    np.fill_diagonal(score, -np.inf)
    nearest = np.argsort(-score, 1)[:, : min(k, max(1, len(sample) - 1))]
    at = (unit_rows(sample) @ centres.T).argmax(1)[nearest]
    turn = np.argsort(np.argsort(-(queries @ centres.T), 1), 1)
    return int(np.quantile(np.take_along_axis(turn, at, 1), RECALL, method="higher")) + 1


def scan(queries: np.ndarray, rows: np.ndarray, rotation: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """Marks the pairs whose product may reach the query's ``floor``, by blocks of rotated dimensions."""
    q, x = (queries @ rotation).astype(np.float32), (rows @ rotation).astype(np.float32)
    dims, start = q.shape[1], 0
    sums, alive = np.zeros((len(q), len(x)), np.float32), np.ones((len(q), len(x)), bool)
    size = np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1)
    for end in [*range(STEP, dims, STEP), dims]:
        add_products(sums, alive, q[:, start:end], x[:, start:end])
        spread = WIDTH * np.sqrt((1 - end / dims) / end) + 1e-5  # the last test leaves room for single precision
        alive &= sums * (dims / end) + spread * size >= floor[:, None]
        start = end
    return alive


def best(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: np.ndarray, alive: np.ndarray, k: int):
    """For each query, ids and exact products of its ``k`` best marked rows other than its own id."""
    for q, me, some in zip(queries, own, alive):
        at = np.flatnonzero(some & (ids != me))
        score = rows[at] @ q
        order = np.lexsort((ids[at], -score))[:k]
        yield ids[at][order], score[order]


def pairs(own: np.ndarray, found) -> pa.Table:
    """What ``best`` found for the queries with the ids ``own``, one row for each pair."""
    out = {"query_id": [], "id": [], "score": []}
    for me, (ids, score) in zip(own, found):
        out["query_id"] += [me] * len(ids)
        out["id"] += ids.tolist()
        out["score"] += score.tolist()
    return pa.table(out, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))


def nearest_neighbours(spark: SparkSession, rows: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query, among all other rows of its vector's length.

    ``rows`` has ``id`` (an integer) and ``vector``; ``is_query`` is a SQL
    condition on ``id``. Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``, the exact product in double precision; ties go to the smaller
    id. Queries get all other rows if these are fewer than ``k``. Vectors that
    are null, all zero or hold null or non-finite numbers take no part. Of rows
    with the same id, none is found for a query of that id.
    """
    usable = rows.select("id", "vector").filter(takes_part(F.col("vector")))
    length = F.size("vector")
    lengths = usable.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").collect()
    indexed = [row["length"] for i, row in enumerate(lengths) if i == 0 or row["n"] > SAMPLE] or [0]
    found = [indexed_pairs(usable.filter(length == n), is_query, k) for n in indexed]
    if len(lengths) > len(indexed):
        found.append(direct_pairs(usable.filter(~length.isin(indexed)), is_query, k))
    both = reduce(DataFrame.union, found).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def direct_pairs(usable: DataFrame, is_query: str, k: int) -> DataFrame:
    """Candidates for the ``k`` best of every query, from all rows of its length; no length has more than ``SAMPLE``."""

    def search(group: pa.Table) -> pa.Table:
        asks, ids, x = group["asks"].to_numpy(), group["id"].to_numpy(), matrix(group["vector"])
        return pairs(ids[asks], best(x[asks], x, ids, ids[asks], np.ones((asks.sum(), len(x)), bool), k))

    rows = usable.select("id", "vector", F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"), F.size("vector").alias("length"))
    return rows.groupBy("length").applyInArrow(search, "query_id bigint, id bigint, score double")


def indexed_pairs(usable: DataFrame, is_query: str, k: int) -> DataFrame:
    """Candidates for the ``k`` best of every query, from vectors of one length."""
    sample_ids, sample = sample_matrix(usable, SAMPLE)
    if not len(sample):
        sample = np.ones((1, 1))
        sample_ids = np.zeros(1, np.int64)
    centres = fit_centres(unit_rows(sample), LISTS)
    visits = visits_needed(sample, centres, k)
    rotation = np.linalg.qr(np.random.default_rng(2).normal(size=(sample.shape[1],) * 2))[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = (unit_rows(matrix(b.column("vector"))) @ centres.T).argmax(1) if b.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("vector"), pa.array(at, pa.int32())], ["id", "vector", "list"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists of each query, and its best rows of the sample, the worst of which sets the threshold."""
        for whole in batches:
            for b in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                q, ids = matrix(b.column("vector")), b.column("id").to_numpy()
                found = list(best(q, sample, sample_ids, ids, np.ones((len(q), len(sample)), bool), k))
                floor = [s[-1] if len(s) == k else -np.inf for _, s in found]
                lists = list(np.argsort(-(q @ centres.T), 1)[:, :visits])
                columns = [pa.array(floor, pa.float64()), list_column(lists, pa.int32())]
                columns += [list_column([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([b.column("id"), b.column("vector"), *columns], ["id", "vector", "floor", "lists", "ids", "scores"])

    kind = usable.schema["vector"].dataType.simpleString()
    placed = map_batches(usable, assign, f"id bigint, vector {kind}, list int")
    queries = map_batches(
        usable.filter(is_query), start, f"id bigint, vector {kind}, floor double, lists array<int>, ids array<bigint>, scores array<double>"
    )
    sizes = dict(placed.groupBy("list").count().collect())  # one row for each list
    parts = F.array(*[F.lit(max(1, -(-sizes.get(i, 0) // CANDIDATES))) for i in range(LISTS)])
    groups = max(1, -(-usable.filter(is_query).count() // QUERIES))

    def spread(column: str, n: Column) -> Column:
        return F.pmod(F.xxhash64(column, F.lit(6)), n).cast("int")

    candidates = placed.select(
        "list",
        spread("id", parts[F.col("list")]).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("turn"),
        "id",
        "vector",
        F.lit(None).cast("double").alias("floor"),
    )
    asked = queries.select("id", "vector", "floor", F.explode("lists").alias("list")).select(
        "list",
        F.explode(F.sequence(F.lit(0), parts[F.col("list")] - 1)).alias("part"),
        spread("id", F.lit(groups)).alias("turn"),
        "id",
        "vector",
        "floor",
    )

    def search(group: pa.Table) -> pa.Table:
        asks = group["floor"].is_valid().to_numpy()
        ids, x = group["id"].to_numpy(), matrix(group["vector"])
        if not asks.any() or asks.all():
            return pairs(ids[:0], ())
        alive = scan(x[asks], x[~asks], rotation, group["floor"].to_numpy()[asks])
        return pairs(ids[asks], best(x[asks], x[~asks], ids[~asks], ids[asks], alive, k))

    found = candidates.union(asked).groupBy("list", "part", "turn").applyInArrow(search, "query_id bigint, id bigint, score double")
    first = queries.select(F.col("id").alias("query_id"), F.explode(F.arrays_zip("ids", "scores")).alias("s")).select("query_id", "s.ids", "s.scores")
    return found.union(first)
