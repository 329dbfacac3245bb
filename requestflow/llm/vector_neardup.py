"""Near-duplicate vectors by tiled comparison along principal axes.

The vectors are rotated so that their leading dimensions carry most of the
variance. Tiles of vectors are compared pairwise: products over the leading
dimensions come first, and what the rest can add at most is the product of the
remaining lengths. A pair whose bound stays below the threshold is given up
there.

Vectors are first put into cells about centres, and a vector meets only the
cells that can hold a partner of it. Clustered vectors thus skip most of the
table, while for evenly spread ones hardly anything can be ruled out. Every
other pair of equally long vectors meets in exactly one tile, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.batches import list_column, map_batches
from requestflow.llm.nearest import fit_centres
from requestflow.llm.vectors import matrix, sample_matrix, takes_part, unit_rows
from requestflow.operators.components import connected_components
from requestflow.tables import materialize, ship_package

#: Vectors of a block; a tile compares two blocks. ``STRIP`` rows are compared at a time.
BLOCK, STRIP = 4096, 512
#: Share of pairs left below which they are followed one by one.
FEW = 0.05
#: Rows that axes and centres are fitted on, and centres at most; they decide the speed, not the result.
SAMPLE, CELLS = 8192, 1024


def principal_axes(x: np.ndarray) -> np.ndarray:
    """Columns of an orthogonal matrix, by falling variance of the unit vectors along them."""
    _, axes = np.linalg.eigh(x.T @ x)
    return axes[:, ::-1]


def near_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) have a product of ``least`` or more, as a matrix."""
    found = np.zeros((len(a), len(b)), bool)
    x, y = (a @ axes).astype(np.float32), (b @ axes).astype(np.float32)
    cuts = [*sorted({max(1, x.shape[1] // 4), max(1, x.shape[1] // 2)} - {x.shape[1]}), x.shape[1]]
    rests = [(np.linalg.norm(x[:, end:], axis=1), np.linalg.norm(y[:, end:], axis=1)) for end in cuts]
    # With the length of the rest as one more dimension, a single product gives the bound.
    bounded = [[np.column_stack([v[:, :end], rest]) for v, rest in zip((x, y), both)] for end, both in zip(cuts, rests)]
    slack = 1e-4  # single precision decides only outside this margin
    for s in range(0, len(a), STRIP):
        for cut, (p, q) in enumerate(bounded):
            bound = p[s : s + STRIP] @ q.T
            i, j = np.nonzero(bound >= least - slack)
            if len(i) <= FEW * bound.size:
                break
        rest_x, rest_y = rests[cut]
        sums = bound[i, j] - rest_x[s + i] * rest_y[j]
        for start, end, (rest_x, rest_y) in zip(cuts[cut:], cuts[cut + 1 :], rests[cut + 1 :]):
            sums += np.einsum("nd,nd->n", x[s + i, start:end], y[j, start:end])
            alive = sums + rest_x[s + i] * rest_y[j] >= least - slack
            i, j, sums = i[alive], j[alive], sums[alive]
        found[s + i, j] = True
        close = np.flatnonzero(sums < least + slack)
        for k in range(0, len(close), 100_000):
            at = s + i[close[k : k + 100_000]], j[close[k : k + 100_000]]
            found[at] = np.einsum("nd,nd->n", a[at[0]], b[at[1]]) >= least
    return found


def forest(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and the columns of a link matrix, the smallest id that they reach through it."""
    root_a, root_b = ids_a.copy(), ids_b.copy()
    rows_left, cols_left = linked.any(1), linked.any(0)
    while rows_left.any():
        front, rows, cols = np.array([rows_left.argmax()]), [], []
        while len(front):
            rows.append(front)
            rows_left[front] = False
            reached = np.flatnonzero(linked[front].any(0) & cols_left)
            cols.append(reached)
            cols_left[reached] = False
            front = np.flatnonzero(linked[:, reached].any(1) & rows_left) if len(reached) else reached
        rows, cols = np.concatenate(rows), np.concatenate(cols)
        root_a[rows] = root_b[cols] = min(ids_a[rows].min(), ids_b[cols].min())
    return root_a, root_b


def placed_in_cells(usable: DataFrame, centres: np.ndarray, reach: float) -> DataFrame:
    """Adds each vector's ``cell``, that of its nearest centre, and ``visits``: lower cells that may hold a partner.

    Two unit vectors at most ``reach`` apart that belong to different centres lie
    on different sides of the plane halfway between these, so neither is farther
    than ``reach`` from that plane. All other cells are ruled out.
    """
    size = (centres**2).sum(1)
    between = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    order = np.arange(len(centres))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (whole.slice(i, STRIP) for whole in batches for i in range(0, whole.num_rows, STRIP)):
            far = size - 2 * unit_rows(matrix(b.column("vector"))) @ centres.T
            cell = far.argmin(1)
            beyond = far - far.min(1, keepdims=True)  # twice the distance to the plane, times that of the centres
            near = (beyond <= 2 * reach * between[cell] + 1e-6) & (order < cell[:, None])
            columns = [b.column("id"), b.column("vector"), pa.array(cell, pa.int32()), list_column([np.flatnonzero(v) for v in near], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cell", "visits"])

    kind = usable.schema["vector"].dataType.simpleString()
    return map_batches(usable.select("id", "vector"), place, f"id bigint, vector {kind}, cell int, visits array<int>")


def dealt_to_tiles(placed: DataFrame) -> DataFrame:
    """Copies of the vectors, one for each tile; a tile compares the rows with ``first`` with the others.

    The members of a cell meet each other and its visitors, both in blocks. A
    tile of one block alone has only rows with ``first``.
    """
    present = placed.select("id", "vector", F.size("vector").alias("length"), F.inline(
        F.concat(
            F.array(F.struct(F.col("cell"), F.lit(True).alias("lives"))),
            F.transform("visits", lambda c: F.struct(c.alias("cell"), F.lit(False).alias("lives"))),
        )
    ))
    blocks = present.groupBy(F.col("length").alias("_length"), F.col("cell").alias("_cell")).agg(
        F.ceil(F.count_if("lives") / BLOCK).cast("int").alias("own"), F.ceil(F.count_if(~F.col("lives")) / BLOCK).cast("int").alias("visiting")
    )
    # Of bounded size: at most CELLS rows for each length with more than BLOCK vectors. Other cells are one block without visitors.
    blocks = F.broadcast(blocks.where("own <> 1 or visiting > 0"))
    known = present.join(blocks, (F.col("length") == F.col("_length")) & (F.col("cell") == F.col("_cell")), "left")
    known = known.withColumns({"own": F.coalesce("own", F.lit(1)), "visiting": F.coalesce("visiting", F.lit(0))}).where("own > 0")
    at = F.pmod(F.xxhash64("id", "vector", F.lit(4)), F.when(F.col("lives"), F.col("own")).otherwise(F.col("visiting"))).cast("int")

    def tiles(count: str, tile: Callable[[Column], tuple[Column, Column, Column, Column]]) -> Column:
        names = ("visited", "low", "high", "first")
        every = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(every, lambda i: F.struct(*[c.alias(n) for c, n in zip(tile(i), names)]))

    block, yes, no = F.col("block"), F.lit(True), F.lit(False)
    among = tiles("own", lambda i: (no, F.least(block, i), F.greatest(block, i), block <= i))
    host = tiles("visiting", lambda i: (yes, block, i, yes))
    guest = tiles("own", lambda i: (yes, i, block, no))
    copies = F.when(F.col("lives"), F.concat(among, host)).otherwise(guest)
    return known.withColumn("block", at).select("id", "vector", "length", "cell", F.inline(copies))


def near_duplicate_vectors(spark: SparkSession, rows: DataFrame, folder: str, least: float = 0.9) -> DataFrame:
    """Links vectors with a cosine of ``least`` or more and finds the groups that they form.

    ``rows`` has ``id`` (an integer) and ``vector``. Returns for every row its
    ``id``, ``n_links`` (other vectors linked to it) and ``component`` (the
    smallest id that links lead to, its own if none). Vectors link only with
    others of as many components; those that are null, all zero or hold null or
    non-finite numbers link with nothing. Rows with the same id share one
    result, in which a repeated row counts once.
    """
    usable = rows.select("id", "vector").filter(takes_part(F.col("vector"))).distinct()
    length = F.size("vector")
    lengths = usable.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").collect()
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))
    axes, parts = {}, []
    for i, (size, count) in enumerate(lengths):
        if i == 0 or count > BLOCK:  # the few rows of other lengths are compared along the axes they have, in one cell
            same = usable.filter(length == size)
            sample = unit_rows(sample_matrix(same, SAMPLE)[1])
            axes[size] = principal_axes(sample)
            parts.append(placed_in_cells(same, fit_centres(sample, min(CELLS, -(-count // BLOCK))), reach))
    others = usable.filter(~length.isin([*axes, -1]))
    parts.append(others.select("id", "vector", F.lit(0).alias("cell"), F.array().cast("array<int>").alias("visits")))

    def compare(tile: pa.Table) -> pa.Table:
        ids, units, a = tile["id"].to_numpy(), unit_rows(matrix(tile["vector"])), tile["first"].to_numpy()
        alone = not tile["visited"][0].as_py() and tile["low"][0] == tile["high"][0]
        b = a if alone else ~a
        own_axes = axes.get(units.shape[1])
        linked = near_pairs(units[a], units[b], np.eye(units.shape[1]) if own_axes is None else own_axes, least)
        linked &= ids[a][:, None] != ids[b]
        root_a, root_b = forest(linked, ids[a], ids[b])
        sides = [(ids[a], linked.sum(1), root_a)] + ([] if alone else [(ids[b], linked.sum(0), root_b)])
        found, n, root = (np.concatenate(c) for c in zip(*sides))
        some = n > 0
        return pa.table({"id": found[some].astype(np.int64), "n": n[some].astype(np.int64), "root": root[some].astype(np.int64)})

    ship_package(spark)
    tiles = dealt_to_tiles(materialize(spark, reduce(DataFrame.union, parts), f"{folder}/cells"))
    found = tiles.groupBy("length", "cell", "visited", "low", "high").applyInArrow(compare, "id bigint, n bigint, root bigint")
    found = materialize(spark, found, f"{folder}/links")
    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")), f"{folder}/groups")
    degree = found.groupBy(F.col("id").alias("_id")).agg(F.sum("n").alias("n_links"))
    return (
        rows.select("id")
        .join(degree, F.col("id") == F.col("_id"), "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
