"""Raw lake -> latest copy per key -> staged (typed) -> enriched.

The raw lake can hold several copies of a request: exact repeats, an outdated
copy under an older creation time, or an older version without closure. The
dedup keeps one copy per key over the whole lake and runs before any typing,
so a malformed stale copy cannot fail the build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow import functions as RF
from requestflow.schema import FLOAT_COLUMNS, SOURCE_COLUMNS, TIMESTAMP_COLUMNS

# Copies of one request are ranked by these first, as timestamps; the remaining
# columns break any further tie as text.
_TIME_ORDER = ("created_date", "resolution_action_updated_date", "closed_date")


def copy_order(columns: list[str] | tuple[str, ...]) -> list[Column]:
    """Ordering that puts the copy to keep first, among copies of one key.

    Greatest creation time first, then greatest resolution update, then greatest
    closure (text read as timestamps), then the remaining columns in table order
    as text by code point, greatest first. Null sorts lowest everywhere, so the
    order is total apart from exact repeats.
    """
    order = [F.col("created_date").desc_nulls_last()]
    for c in _TIME_ORDER[1:]:
        order.append(F.col(c).try_cast("timestamp_ntz").desc_nulls_last())
    for c in columns:
        if c not in ("unique_key", *_TIME_ORDER):
            order.append(F.col(c).cast("string").desc_nulls_last())
    return order


def latest_per_key(raw: DataFrame) -> DataFrame:
    """One row per ``unique_key`` (all null keys together are one key), the latest copy.

    A ``row_number() = 1`` filter, which Spark plans with a partial group limit
    before the shuffle: each map task forwards one row per key, so a hot key
    (or the null key) is pre-reduced before the exchange. Output: the 18 source
    columns, text unchanged.
    """
    w = Window.partitionBy("unique_key").orderBy(*copy_order(raw.columns))
    return (
        raw.withColumn("_copy_rank", F.row_number().over(w))
        .where(F.col("_copy_rank") == 1)
        .select(*SOURCE_COLUMNS)
    )


def stage(latest: DataFrame) -> DataFrame:
    """Types the deduplicated requests.

    The two text timestamps become zone-less timestamps and the coordinates
    32-bit floats; every other value keeps its text. The casts are strict: with
    ANSI mode on (the Spark default) a present value that does not parse fails
    the job rather than turning into null.
    """
    cols = []
    for c in SOURCE_COLUMNS:
        if c in TIMESTAMP_COLUMNS and c != "created_date":
            cols.append(F.col(c).cast("timestamp_ntz").alias(c))
        elif c in FLOAT_COLUMNS:
            cols.append(F.col(c).cast("float").alias(c))
        else:
            cols.append(F.col(c))
    return latest.select(*cols)


def enrich(staged: DataFrame) -> DataFrame:
    """Adds response time, validity, weekday, day part and weekend flag; keeps every row."""
    created, closed = F.col("created_date"), F.col("closed_date")
    return staged.withColumns(
        {
            "response_time": RF.response_minutes(created, closed),
            "is_response_time_valid": RF.response_valid(created, closed),
            "day_of_week": RF.day_name(created),
            "time_of_day": RF.day_part(created),
            "is_weekend": RF.is_weekend(created),
        }
    )


def enriched_from_raw(raw: DataFrame) -> DataFrame:
    """The whole chain from raw lake rows to enriched requests."""
    return raw.transform(latest_per_key).transform(stage).transform(enrich)


# Columns that the marts and the build checks read from the enriched layer.
MART_INPUT_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "open_data_channel_type",
    "incident_zip",
    "borough",
    "status",
    "community_board",
    "response_time",
    "is_response_time_valid",
    "day_of_week",
    "time_of_day",
)


def mart_input(enriched: DataFrame) -> DataFrame:
    """The narrow projection of the enriched layer that the marts and checks need."""
    return enriched.select(*MART_INPUT_COLUMNS)
