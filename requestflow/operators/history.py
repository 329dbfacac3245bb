"""The history of every request's state, which loads overwrite in the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from requestflow.sources.pages import LOAD_ORDER

# The fields that change while a request is worked on.
STATE = ("status", "closed_date", "resolution_action_updated_date")


def request_history(latest: DataFrame, records: DataFrame) -> DataFrame:
    """One row per request and period in which its state stayed the same.

    ``latest`` is the stored row of each key, the oldest version; ``records`` are
    the landed ones, in load order. States are compared as text, null equal to
    null. A state that comes back starts a new period; a record fetched again
    unchanged does not. ``seen_from`` is when the first record of the period
    arrived, null for the stored row; ``seen_to`` is where the next one starts.
    Null keys are left out.

    Unchanged versions of a day are dropped first, in groups of a key and a day,
    so that a request fetched over and over does not fill one task.
    """
    stored = latest.select("unique_key", *STATE, *(F.lit(None).cast(records.schema[c].dataType).alias(c) for c in LOAD_ORDER))
    versions = stored.withColumn("landed", F.lit(False)).union(records.select("unique_key", *STATE, *LOAD_ORDER, F.lit(True)))
    versions = versions.where("unique_key is not null").withColumn("day", F.to_date("fetched_at"))
    order = ["landed", *LOAD_ORDER]
    changes = versions
    for group in (["unique_key", "day"], ["unique_key"]):
        changes = _first_of_each_state(changes, Window.partitionBy(*group).orderBy(*order))
    by_key = Window.partitionBy("unique_key").orderBy(*order)
    following = F.lead("fetched_at").over(by_key)
    return changes.select(
        "unique_key",
        F.row_number().over(by_key).cast("long").alias("version"),
        *STATE,
        F.col("fetched_at").alias("seen_from"),
        following.alias("seen_to"),
        F.lead(F.lit(True), 1, False).over(by_key).alias("_more"),
    ).select("unique_key", "version", *STATE, "seen_from", "seen_to", (~F.col("_more")).alias("is_current"))


def _first_of_each_state(versions: DataFrame, order: WindowSpec) -> DataFrame:
    """Leaves out versions with the same state as the one before them."""
    state: Column = F.struct(*STATE)
    before = F.lag(state).over(order)
    return versions.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)).drop("_before")
