"""Import of month files written by the old single-machine loader.

The old loader wrote one pandas Parquet file per month folder
(``created_year=YYYY/created_month=MM/part.parquet``). Its files differ from
the lake's: ``created_date`` has nanosecond precision, which Spark refuses to
read as a timestamp, and a field that was null in every row of a write was
stored with an integer type, so files disagree on column types.

Import reads nanosecond timestamps as raw longs, groups the files by their own
schema (one scan per distinct schema, not per file), converts every group to
the raw schema and writes the months into the lake.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestflow.plans.load import replace_months, stored_months
from requestflow.plans.loadstate_store import LoadState
from requestflow.schema import PARTITION_COLUMNS, RAW_COLUMNS, SOURCE_COLUMNS
from requestflow.sources.lake import month_counts
from requestflow.tables import materialize, new_work_dir, remove_own_folder

log = logging.getLogger(__name__)

_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def legacy_files(spark: SparkSession, root: str) -> list[str]:
    """Parquet files under the old month folders, in path order."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/created_year=*/created_month=*/*.parquet")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    return sorted(str(s.getPath().toString()) for s in statuses)


def _typed(c: str, dtype: T.DataType) -> Column:
    col = F.col(f"`{c}`")
    if c == "created_date":
        if isinstance(dtype, T.LongType):
            # Nanoseconds of wall-clock time since 1970, no zone.
            return F.timestamp_add("MICROSECOND", F.floor(col / F.lit(1000)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias(c)
        return col.cast("timestamp_ntz").alias(c)
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("string").alias(c)
    return col.cast("string").alias(c)


def read_legacy_months(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the old loader's files in the raw schema (the caller keeps nanosAsLong set)."""
    files = legacy_files(spark, root)
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for f in files:
        schema = spark.read.parquet(f).schema
        key = schema.json()
        groups.setdefault(key, (schema, []))[1].append(f)
    out = None
    for schema, paths in groups.values():
        present = {fld.name: fld.dataType for fld in schema.fields}
        read_schema = T.StructType(
            [fld for fld in schema.fields if fld.name in SOURCE_COLUMNS]
            + [T.StructField(p, T.StringType()) for p in PARTITION_COLUMNS]
        )
        df = spark.read.schema(read_schema).option("basePath", root).parquet(*paths)
        cols = [
            _typed(c, present[c]) if c in present else F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS
        ]
        part = df.select(*cols, *PARTITION_COLUMNS)
        out = part if out is None else out.unionByName(part)
        log.info("legacy schema group: %d files", len(paths))
    if out is None:
        raise FileNotFoundError(f"no legacy month files under {root}")
    return out.select(*RAW_COLUMNS)


def import_legacy_lake(spark: SparkSession, root: str, lake_path: str, state: LoadState) -> int:
    """Adds the old loader's months to the lake; returns the rows read.

    Rows whose key a month of the lake already holds are left out, so stored
    requests stay as they are and a second import changes nothing.
    """
    previous = spark.conf.get(_NANOS_AS_LONG, "false")
    spark.conf.set(_NANOS_AS_LONG, "true")
    try:
        folder = new_work_dir(spark, "old-months")
        rows = materialize(spark, read_legacy_months(spark, root), folder)
    finally:
        spark.conf.set(_NANOS_AS_LONG, previous)
    counts = month_counts(rows).collect()
    stored = stored_months(spark, lake_path, [(r["created_year"], r["created_month"]) for r in counts])
    place = (*PARTITION_COLUMNS, "unique_key")
    held = stored.select(*[F.col(c).alias(f"_{c}") for c in place]).distinct()
    new = rows.join(held, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place], "left_anti")
    replace_months(spark, lake_path, stored.unionByName(new, allowMissingColumns=True), state)
    remove_own_folder(spark, folder)
    return sum(r["rows"] for r in counts)
