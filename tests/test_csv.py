import datetime as dt

import pytest
from pyspark.sql import types as T

from requestflow.sources.csvfiles import read_csv, write_csv

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("t", T.TimestampNTZType()),
        T.StructField("s", T.StringType()),
        T.StructField("d", T.DoubleType()),
    ]
)
# Made-up values that stress quoting: commas, quotes, line breaks, edge and double spaces.
ROWS = [
    ("1", dt.datetime(2024, 1, 1, 0, 0, 0, 1), "a,b", 1.5),
    ("2", dt.datetime(2024, 1, 1, 10), 'say "hi"', None),
    ("3", None, "  edge  ", 1e20),
    ("4", dt.datetime(2024, 2, 29, 23, 59, 59), "", 0.1),
    ("5", None, None, None),
    ("6", dt.datetime(2024, 3, 1), "line\nbreak\r\nx", -2.0),
    ("7", dt.datetime(2024, 3, 1), "Ünïcödé  double  space", 3.0),
    ("8", None, '"', None),
    ("9", None, "x" * 5000, None),
]


def test_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert write_csv(spark, df, scratch, "t") == len(ROWS)
    back = read_csv(spark, f"{scratch}/t.csv", SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_one_file_is_written_and_read_by_many_tasks(spark, scratch):
    # Made-up values with line breaks and quotes; some are longer than a block of the file.
    values = [(str(i), None, ['a "b"\n', '\n"\r\n', "plain", "\r", "", None, 'x\n"y",\n' * 900][i % 7], None) for i in range(700)]
    df = spark.createDataFrame(values, SCHEMA).repartition(6)
    write_csv(spark, df, scratch, "t")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        back = read_csv(spark, f"{scratch}/t.csv", SCHEMA)
        assert back.rdd.getNumPartitions() > 50
        assert sorted(back.collect(), key=lambda r: int(r.k)) == sorted(df.collect(), key=lambda r: int(r.k))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_null_in_a_single_column_is_read_back(spark, scratch):
    df = spark.createDataFrame([("a",), (None,), ("",)], "s string")
    write_csv(spark, df, scratch, "t")
    assert {r.s for r in read_csv(spark, f"{scratch}/t.csv", df.schema).collect()} == {"a", None, ""}


def test_file_format(spark, scratch):
    df = spark.createDataFrame(ROWS[:5], SCHEMA)
    write_csv(spark, df, scratch, "t")
    lines = open(f"{scratch}/t.csv", encoding="utf-8").read().splitlines()
    assert lines[0] == "k,t,s,d"
    assert set(lines[1:]) == {
        '1,2024-01-01 00:00:00.000001,"a,b",1.5',
        '2,2024-01-01 10:00:00,"say ""hi""",',
        '3,,"  edge  ",1.0E20',
        '4,2024-02-29 23:59:59,"",0.1',
        "5,,,",
    }


def test_existing_file_is_not_replaced(spark, scratch):
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    write_csv(spark, df, scratch, "t")
    with pytest.raises(FileExistsError):
        write_csv(spark, df, scratch, "t")


def test_roundtrip_of_deduplicated_lake(spark, tables):
    from requestflow import jobs

    back = jobs.csv_roundtrip(spark, tables)
    want = jobs.latest_per_key(spark, tables)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_times_that_the_session_zone_skips_are_written_as_they_are(spark):
    from pyspark.sql import functions as F

    from requestflow.sources.csvfiles import csv_lines

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-03-08 02:30:00.5",)], "t string")
        lines = csv_lines(times.select(F.col("t").cast("timestamp_ntz"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.value for r in lines] == ["2026-03-08 02:30:00", "2026-03-08 02:30:00.500000"]
