"""Helpers for tables of vectors: which rows take part, bounded samples, and products that stop early."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def takes_part(vector: Column) -> Column:
    """True for vectors that are not null, not all zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sample_matrix(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of ``size`` rows at most (``id``, ``vector``), the same ones on every run."""
    sample = rows.orderBy(F.xxhash64("id", F.lit(9)), "id").limit(size).toArrow().combine_chunks()
    return sample["id"].to_numpy(), matrix(sample["vector"])


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small numbers."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def add_products(sums: np.ndarray, alive: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Adds the products of the rows of ``a`` and ``b`` to ``sums`` where ``alive``, others as it suits."""
    if alive.mean() > 0.05:
        sums += a @ b.T
        return
    i, j = np.nonzero(alive)
    for k in range(0, len(i), 100_000):
        at = i[k : k + 100_000], j[k : k + 100_000]
        sums[at] += np.einsum("nd,nd->n", a[at[0]], b[at[1]])
