"""Cleaning the stored lake of repeated and outdated copies of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.functions.literals import empty_frame
from requestflow.operators.layers import copy_order
from requestflow.plans.load import finish_replacements, replace_months
from requestflow.plans.loadstate_store import LoadState
from requestflow.schema import LAKE_SCHEMA, PARTITION_COLUMNS, RAW_COLUMNS, SOURCE_COLUMNS
from requestflow.sources.lake import in_months, month_folders, read_lake_with_order
from requestflow.tables import materialize

#: Where a stored row lies: file and number in it. Tells equal copies apart.
ROW_PLACE = ("stored_file", "stored_row")


def read_with_places(spark: SparkSession, lake_path: str, base: str | None = None) -> DataFrame:
    """Stored rows with load order and place; months that the lake lacks come from ``base``, if there is one."""

    def read(path: str) -> DataFrame:
        places = F.col("_metadata.file_path").alias("stored_file"), F.col("_metadata.row_index").alias("stored_row")
        return read_lake_with_order(spark, path).select(*LAKE_SCHEMA.fieldNames(), *places)

    own = month_folders(spark, lake_path)
    if base is None:
        return read(lake_path)
    others = read(base).where(~in_months(own)) if own else read(base)
    return others.union(read(lake_path)) if own else others


def superseded_copies(stored: DataFrame) -> DataFrame:
    """Stored copies of requests other than the latest, each with the reason why it can go.

    'repeat' equals the latest copy in all source columns; 'moved' differs and
    lies in another month; 'older' lies in the same month. Rows without a key
    are not copies of each other and stay.

    A count of keys comes first, so that only rows of keys stored more than
    once are sorted and compared in full.
    """
    keyed = stored.where("unique_key is not null")
    repeated = keyed.groupBy("unique_key").count().where("count > 1").select("unique_key")
    copies = keyed.join(repeated, "unique_key", "left_semi")
    order = Window.partitionBy("unique_key").orderBy(*copy_order(RAW_COLUMNS), *ROW_PLACE)
    latest = copies.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")
    a, b = copies.alias("a"), latest.alias("b")

    def equal(columns: tuple[str, ...]):
        return F.struct(*(f"a.{c}" for c in columns)).eqNullSafe(F.struct(*(f"b.{c}" for c in columns)))

    reason = F.when(equal(SOURCE_COLUMNS), "repeat").when(~equal(PARTITION_COLUMNS), "moved").otherwise("older")
    return a.join(b, "unique_key").where(~equal(ROW_PLACE)).select(*(f"a.{c}" for c in stored.columns), reason.alias("reason"))


def repair_lake(spark: SparkSession, lake_path: str, archive: str, state: LoadState, base: str | None = None) -> DataFrame:
    """Leaves one copy of each request in the lake; returns the rows removed, with reasons.

    They are written to ``archive``, a folder that must not exist yet, before
    the lake changes. Only months that lose rows are rewritten. The latest copy
    of a request is never removed, so a repair that stops half-way loses none;
    the next one, with an archive of its own, removes what is left. ``base`` is
    an earlier state of the lake that is only read, as in ``apply_pages``.
    """
    finish_replacements(spark, lake_path, state)
    stored = read_with_places(spark, lake_path, base)
    removed = materialize(spark, superseded_copies(stored), archive)
    losing = [tuple(r) for r in removed.select(*PARTITION_COLUMNS).distinct().collect()]  # one row per month
    if losing:
        kept = stored.where(in_months(losing)).join(removed, [*ROW_PLACE], "left_anti").drop(*ROW_PLACE)
        filled = {tuple(r) for r in kept.select(*PARTITION_COLUMNS).distinct().collect()}
        replace_months(spark, lake_path, kept, state)
        for year, month in set(losing) - filled:
            folder = f"{lake_path}/{PARTITION_COLUMNS[0]}={year}/{PARTITION_COLUMNS[1]}={month}"
            empty_frame(spark, LAKE_SCHEMA).drop(*PARTITION_COLUMNS).write.mode("overwrite").parquet(folder)
    return removed.select(*RAW_COLUMNS, "reason")
