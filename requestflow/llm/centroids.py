"""Centroid clustering of integer vectors, with most centroids ruled out by an N-simplex projection.

The distances of a vector to a few pivots are measured once. They place it as
the apex of a simplex over the pivots: its coordinates within their span, and
its height above it. For two such apexes, the distance with both on the same
side of the span is a lower bound of the true distance, and with both on
opposite sides an upper bound. A centroid whose lower bound exceeds another's
upper bound cannot be the nearest; the others are compared exactly, in
integers. The bounds rule out most centroids where vectors form clusters, and
hardly any where they spread evenly over all dimensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from requestflow.functions.literals import local_rows
from requestflow.llm.batches import list_column, map_batches
from requestflow.tables import materialize

#: Components beyond this count as it, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))


def finite_of_length(vector: Column, length: int) -> Column:
    """True for vectors of this many components, none of them null, infinite or no number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == length) & finite, F.lit(False))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and of ``b``; exact for integers up to about 2**24, rounded beyond."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


@dataclass(frozen=True)
class Simplex:
    """Pivots, and the lower triangular coordinates of all but the first, which is the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of vectors from their distances to the pivots alone; the last one is the height."""
        squares = squared_distances(vectors, self.pivots)
        right = (squares[:, :1] - squares[:, 1:] + (self.corners**2).sum(1)) / 2
        flat = np.linalg.solve(self.corners, right.T).T if len(self.corners) else right
        return np.column_stack([flat, np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(1), 0))])


def simplex(candidates: np.ndarray, most: int) -> Simplex:
    """A simplex of up to ``most`` pivots, each the candidate farthest above the span of those before it."""
    chosen, corners = [0], np.zeros((0, 0))
    while len(chosen) < min(most, len(candidates)):
        apexes = Simplex(candidates[chosen], corners).apexes(candidates)
        best = int(apexes[:, -1].argmax())
        if apexes[best, -1] <= 1e-3 * (1 + np.abs(apexes).max()):
            break  # the rest lie within the span
        corners = np.block([[corners, np.zeros((len(corners), 1))], [apexes[best]]])
        chosen.append(best)
    return Simplex(candidates[chosen], corners)


def nearest_centroids(
    vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, base: Simplex
) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of every vector, its squared distance, and how many pairs were compared exactly.

    Ties go to the smaller number.
    """
    tops = base.apexes(centroids)
    lower = squared_distances(apexes, tops)
    upper = lower + 4 * apexes[:, -1:] * tops[:, -1]
    slack = 1e-9 * ((apexes**2).sum(1)[:, None] + (tops**2).sum(1)) + 1e-3
    row, number = np.nonzero(lower - slack <= (upper + slack).min(1)[:, None])
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    for k in range(0, len(row), 100_000):
        i, j = row[k : k + 100_000], number[k : k + 100_000]
        apart = vectors[i] - centroids[j]
        exact[i, j] = np.einsum("nd,nd->n", apart, apart)
    nearest = exact.argmin(1)
    return nearest, exact[np.arange(len(exact)), nearest], len(row)


def cluster_vectors(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    clusters: int = 40,
    rounds: int = 5,
    length: int = 64,
    seed: int = 2,
    pivots: int = 24,
) -> DataFrame:
    """Clusters the vectors of ``rows`` (``id``, ``vector``), scaled and rounded down to integers.

    The first centroids are the ``clusters`` vectors whose id has the smallest
    hash. Each round assigns every vector to its nearest centroid and moves the
    centroid to the rounded-down mean of its vectors; one without vectors stays.
    A last assignment gives ``id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all, null if they exceed 64 bits) and ``centroid_sha256``.

    Vectors of another length and null ones, and those with components that are
    null or not finite, take no part. Repeated rows count as often as they
    occur. Fewer vectors than ``clusters`` start fewer centroids. Only the
    centroids and their sums reach the driver. Intermediate tables go to
    ``folder``, which must not exist.
    """
    usable = rows.filter(finite_of_length(F.col("vector"), length)).select("id", whole_numbers(F.col("vector")).alias("vector"))
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), F.col("vector")]
    centroids = _matrix(usable.orderBy(*order).limit(clusters).toArrow().combine_chunks()["vector"], length)
    base = simplex(centroids, pivots) if len(centroids) else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = list_column(list(base.apexes(_matrix(batch["vector"], length))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, apexes], [*batch.schema.names, "apex"])

    placed = map_batches(usable, place, StructType([*usable.schema, StructField("apex", ArrayType(DoubleType()))]))
    placed = materialize(spark, placed, f"{folder}/placed")
    for _ in range(rounds):
        centroids = _moved(placed, centroids, base)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance, _ = _assigned(batch, centroids, base)
            columns = [batch["id"], pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    id_type = rows.schema["id"].dataType.simpleString()
    assigned = map_batches(placed, assign, f"id {id_type}, cluster int, distance long")
    assigned = materialize(spark, assigned, f"{folder}/assigned")
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("s")).collect()
    inertia = None if any(r.s is None for r in sums) else sum(r.s for r in sums)
    inertia = inertia if inertia is not None and inertia < 1 << 63 else None
    totals = [(r.cluster, r.s, inertia, _digest(centroids[r.cluster])) for r in sums]
    names = StructType.fromDDL("number int, cluster_inertia long, inertia long, centroid_sha256 string")
    known = F.broadcast(local_rows(spark, totals, names))  # one row for each centroid
    return assigned.join(known, F.col("cluster") == F.col("number")).drop("number")


def _moved(placed: DataFrame, centroids: np.ndarray, base: Simplex | None) -> np.ndarray:
    """The centroids after one round. Each task adds up its own vectors first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            nearest, _, _ = _assigned(batch, centroids, base)
            vectors = _matrix(batch["vector"], centroids.shape[1])
            for c in np.unique(nearest):
                own = vectors[nearest == c]
                sums[c] += np.r_[own.sum(0), len(own)]
        cluster, axis = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(axis), pa.array(sums[cluster, axis])], ["cluster", "axis", "total"])

    parts = map_batches(placed, add_up, "cluster long, axis long, total long")
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in parts.groupBy("cluster", "axis").agg(F.sum("total").alias("total")).collect():
        sums[r.cluster, r.axis] = r.total
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, base: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    vectors = _matrix(batch["vector"], centroids.shape[1])
    return nearest_centroids(vectors, _matrix(batch["apex"], len(base.pivots), np.float64), centroids, base)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.int64) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
