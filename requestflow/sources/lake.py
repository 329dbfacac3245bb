"""The raw lake: Parquet files under ``created_year=YYYY/created_month=MM`` folders.

Rows keep the 18 source fields as received (text, with ``created_date`` a
zone-less timestamp). Reads always apply the fixed raw schema, so files are
matched by column name, a column missing from a file reads as null and the
folder labels stay two-digit text instead of being inferred as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.schema import LAKE_SCHEMA, LOAD_ORDER_FIELDS, PARTITION_COLUMNS, RAW_COLUMNS, RAW_SCHEMA


def read_raw_lake(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row of the lake (repeats kept), 18 source fields then the two folder labels.

    A filter on ``created_year`` / ``created_month`` prunes folders; a filter on
    ``created_date`` alone is pushed to the Parquet row groups.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_lake_with_order(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with the columns that say when each was loaded, for merging newer rows into them."""
    return spark.read.schema(LAKE_SCHEMA).parquet(path)


def month_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Year and month labels of the folders that a lake has; none when it does not exist."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{'/'.join(f'{c}=*' for c in PARTITION_COLUMNS)}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [status.getPath() for status in found]
    return sorted((p.getParent().getName().split("=")[1], p.getName().split("=")[1]) for p in paths)


def read_lake_over(spark: SparkSession, path: str, base: str) -> DataFrame:
    """The lake at ``path`` with the months that it lacks from the lake at ``base``, 18 source fields and labels.

    A load that must not write to ``base`` keeps the months it changes at
    ``path``; together they are the whole lake, and no other month is copied.
    """
    changed = month_folders(spark, path)
    others = read_raw_lake(spark, base).where(~in_months(changed))
    return others.union(read_raw_lake(spark, path)) if changed else others


def write_months(df: DataFrame, path: str, *, new_lake: bool = False) -> None:
    """Writes raw rows into their month folders, with their load order where they have one.

    By default only the months present in ``df`` are replaced (dynamic
    partition overwrite); other months are left untouched. ``new_lake`` starts
    a lake at a path that must not exist yet. A ``rebalance`` hint on the
    folder labels lets adaptive execution split a large month over several
    tasks and merge small ones, so files stay near the advisory size instead
    of one task per month.
    """
    order = [f.name for f in LOAD_ORDER_FIELDS if f.name in df.columns]
    writer = df.select(*RAW_COLUMNS, *order).hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS)
    if new_lake:
        writer.mode("errorifexists").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def month_counts(df: DataFrame) -> DataFrame:
    """Rows per month folder of a set of raw rows."""
    return df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def in_months(months: list[tuple[str, str]]) -> F.Column:
    """Partition filter for a list of (year, month) labels; prunes folders at listing time."""
    if not months:
        return F.lit(False)
    cond = None
    for y, m in months:
        c = (F.col("created_year") == y) & (F.col("created_month") == m)
        cond = c if cond is None else cond | c
    return cond
