"""CSV export and import with exact text round trips.

Lines are built with Spark expressions, so quoting is explicit: text holding
a comma, a quote, a line break or leading/trailing white space is quoted with
'"' and inner quotes are doubled; null is an empty unquoted field and empty
text is '""'. Timestamps print as 'yyyy-MM-dd HH:mm:ss', with a fraction only
when the value has one, so nothing is lost on the way back.

One table becomes one file. Data lines are written by parallel tasks. HDFS joins
the parts in place; on a mounted file system parallel tasks copy each part to its
place in the file; elsewhere the lines are written by a single task. Reading is
parallel too: the file is cut at line breaks, and lines inside a quoted value are
put together again.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestflow.functions.literals import local_rows

log = logging.getLogger(__name__)

_NEEDS_QUOTES = r'[",\r\n]|^\s|\s$'
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):  # date_format would move zone-less times that the session's zone skips
        s = c.cast("string")
        return F.when(F.length(s) <= 19, s).otherwise(F.rpad(s, 26, "0"))
    if isinstance(dtype, T.TimestampType):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(frac)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def csv_field(c: Column, dtype: T.DataType) -> Column:
    """One CSV field of a column."""
    s = _text(c, dtype)
    quoted = F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when((s == "") | s.rlike(_NEEDS_QUOTES), quoted).otherwise(s)


def csv_lines(df: DataFrame) -> DataFrame:
    """One column ``value``: each row as a CSV line without the line break."""
    fields = [csv_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def header_line(columns: list[str]) -> str:
    out = []
    for c in columns:
        needs = any(ch in c for ch in ',"\r\n') or c != c.strip() or c == ""
        out.append('"' + c.replace('"', '""') + '"' if needs else c)
    return ",".join(out)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _single_writer(header: DataFrame, lines: DataFrame, staging: str) -> None:
    # repartition, not coalesce: the lines are still built by parallel tasks;
    # only the final write is a single task.
    (
        header.withColumn("_line_kind", F.lit(0))
        .unionByName(lines.withColumn("_line_kind", F.lit(1)))
        .repartition(1)
        .sortWithinPartitions("_line_kind")
        .select("value")
        .write.text(staging)
    )


def _parts(spark: SparkSession, fs, folder: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = [st.getPath() for st in fs.listStatus(path) if st.getPath().getName().startswith("part-")]
    return sorted(found, key=lambda p: p.getName())


def _joined(spark: SparkSession, fs, header: DataFrame, lines: DataFrame, staging: str):
    """Parallel part files joined to one by the file system or by parallel tasks; None when neither can."""
    header.coalesce(1).write.option("compression", "none").text(f"{staging}/header")
    lines.write.option("compression", "none").text(f"{staging}/data")
    parts = _parts(spark, fs, f"{staging}/header") + _parts(spark, fs, f"{staging}/data")
    return (_placed if fs.getScheme() == "file" else _concatenated)(spark, fs, parts, staging)


def _placed(spark: SparkSession, fs, parts: list, staging: str):
    """Each part copied to its place in one file by a task of its own."""
    joined = spark._jvm.org.apache.hadoop.fs.Path(f"{staging}/joined")
    target, places, end = joined.toUri().getPath(), [], 0
    for part in parts:
        places.append((part.toUri().getPath(), end))
        end += fs.getFileStatus(part).getLen()

    def copy(place: tuple[str, int]) -> None:
        import os
        import shutil

        with open(place[0], "rb") as part, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            out.seek(place[1])
            shutil.copyfileobj(part, out, 1 << 20)

    spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    return joined


def _concatenated(spark: SparkSession, fs, parts: list, staging: str):
    """The parts joined in place by the file system; None when it refuses."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    joined = Path(f"{staging}/joined")
    fs.mkdirs(joined)
    ordered = []
    for i, part in enumerate(parts):
        dst = Path(joined, f"{i:06d}")
        fs.rename(part, dst)
        ordered.append(dst)
    if len(ordered) > 1:
        try:
            fs.concat(ordered[0], _jarray(spark, ordered[1:]))
        except Exception as exc:  # the file system refused; rewrite through one task
            log.warning("cannot concatenate CSV parts in place (%s); writing one file", exc)
            return None
    return ordered[0]


def write_csv(spark: SparkSession, df: DataFrame, folder: str, name: str) -> int:
    """Writes ``df`` to ``<folder>/<name>.csv`` (header first) and returns the number of data lines."""
    folder = folder.rstrip("/")
    target = f"{folder}/{name}.csv"
    staging = f"{folder}/_{name}.{uuid.uuid4().hex[:8]}.parts"
    obs = Observation(f"csv_rows_{uuid.uuid4().hex[:8]}")
    lines = csv_lines(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    header = spark.range(1).select(F.lit(header_line(df.columns)).alias("value"))
    target_path, fs = _fs(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    staging_path = spark._jvm.org.apache.hadoop.fs.Path(staging)
    single = None
    if fs.getScheme() in ("file", "hdfs", "viewfs"):
        single = _joined(spark, fs, header, lines, staging)
        if single is None:
            obs = Observation(f"csv_rows_{uuid.uuid4().hex[:8]}")
            lines = csv_lines(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    if single is None:
        _single_writer(header, lines, f"{staging}/single")
        single = _parts(spark, fs, f"{staging}/single")[0]
    fs.rename(single, target_path)
    fs.delete(staging_path, True)
    return int(obs.get["rows"])


def _jarray(spark: SparkSession, paths: list):
    gw = spark.sparkContext._gateway
    arr = gw.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(paths))
    for i, p in enumerate(paths):
        arr[i] = p
    return arr


# Stand-in for quoted empty text while reading: Spark would otherwise read '""'
# as null, since the default null marker is also the empty string.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a file written by ``write_csv`` back with the given schema.

    Unquoted empty fields read as null and quoted empty text as empty text;
    values may span lines.
    """
    options = {
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": _EMPTY_MARK,
        "maxColumns": str(max(20480, len(schema))),
        "timestampNTZFormat": TIMESTAMP_READ_FORMAT,
        "timestampFormat": TIMESTAMP_READ_FORMAT,
        "mode": "FAILFAST",
    }
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    record = F.when(F.col("value") != "", F.col("value"))  # an empty line is a null in a table of one column
    df = _records(spark, path).select(F.from_csv(record, fields, options).alias("r")).select("r.*")
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in schema.fields
        ]
    )


def _records(spark: SparkSession, path: str) -> DataFrame:
    """One column ``value``: each record of a CSV file as text, without the header.

    A line break ends a record unless a quote is open, that is, after an odd
    number of quotes. These are counted for each block of the file first, so
    every task knows whether its block starts within a value. Records that
    reach over the end of a block, at most one for each, are joined apart.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("block"))
    lines = lines.withColumn("odd", F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1)
    inside, within = {}, False
    for block, odd in sorted(map(tuple, lines.groupBy("block").agg(F.count_if("odd") % 2 == 1).collect())):
        inside[block] = within
        within ^= odd
    ends_within = [*inside.values(), within][1:]
    cut = [b for b, ends in zip(inside, ends_within) if inside[b] or ends]
    schema = "value string, block long, place int"
    whole = lines.mapInPandas(_put_together(inside), schema).where("place = 1").select("value")
    if not cut:
        return whole
    pieces = lines.where(F.col("block").isin(cut)).mapInPandas(_put_together(inside), schema).where("place <> 1")
    records = []
    for piece in sorted(pieces.collect(), key=lambda p: (p["block"], p["place"])):
        if piece["place"] == 2:
            records.append([])
        records[-1].append(piece["value"])
    return whole.union(local_rows(spark, [("\n".join(r),) for r in records], whole.schema))


def _put_together(inside: dict[int, bool]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Joins the lines of each record in a block: place 1 is a whole record, 0 the rest of an earlier block's, 2 a begun one."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        block, opened, place, parts = None, False, 1, []
        for batch in batches:
            out = []
            for line, start, odd in zip(batch["value"], batch["block"], batch["odd"]):
                if start != block:
                    if parts:
                        out.append(("\n".join(parts), block, place and 2))
                    block, opened, parts = start, inside[start], []
                    place = 0 if opened else 1
                    header = start == 0
                parts.append(line)
                opened ^= odd
                if not opened:
                    if not header:
                        out.append(("\n".join(parts), block, place))
                    header, place, parts = False, 1, []
            yield pd.DataFrame(out, columns=["value", "block", "place"])
        if parts:
            yield pd.DataFrame([("\n".join(parts), block, place and 2)], columns=["value", "block", "place"])

    return records
