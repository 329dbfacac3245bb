"""Literals built on the JVM side from text, so no Python time zone is involved.

``F.lit`` on a naive ``datetime`` reads it in the Python process's local
zone; a zone-less timestamp literal built that way shifts when the Spark
session's zone differs. These helpers build literals from ISO text instead,
and small row sets as inline structs, without a Python-side RDD.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ntz_lit(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal for a wall-clock value."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def instant_lit(value: dt.datetime) -> Column:
    """A timestamp literal for an instant.

    A naive value is read in the Python process's local zone, which is how
    PySpark returns timestamps from ``collect``.
    """
    return F.lit(value.astimezone(dt.timezone.utc).isoformat(sep=" ")).cast("timestamp")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def typed_lit(value, dtype: T.DataType) -> Column:
    """A literal of ``dtype``; timestamps and dates go through their text form."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_lit(value)
    if isinstance(dtype, T.TimestampType):
        return instant_lit(value)
    if isinstance(dtype, T.DateType):
        return date_lit(value)
    return F.lit(value).cast(dtype)


def local_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame of the given rows, built as inline literals (no Python RDD)."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[typed_lit(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return local_rows(spark, [], schema)
