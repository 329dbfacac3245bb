"""Small helpers of functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from requestflow.tables import ship_package


def map_batches(
    rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose texts or lists in ``column`` hold about ``most`` bytes or items.

    A longer value stands alone. What a task holds beside its input then
    depends on the longest value, not on the number of rows in a batch.
    """
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        run = np.cumsum(pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
        starts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows] if batch.num_rows else []
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column; empty for null."""
    return [t or "" for t in batch.column(column).to_pylist()]


def list_column(lists: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow column with one list for each array."""
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int64).astype(np.int32)
    values = np.concatenate(lists) if lists else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
