from pyspark.sql import functions as F

from requestflow.operators.profiles import zip_form


def test_zip_forms(spark):
    # Made-up ZIP texts covering each form.
    values = [("10001",), ("10001-1234",), ("00000",), ("00000-0000",), ("N/A",), (None,), ("1000",), (" 10001",), ("n/a",)]
    df = spark.createDataFrame(values, "z string")
    got = {r["z"]: r["f"] for r in df.select("z", zip_form(F.col("z")).alias("f")).collect()}
    assert got == {
        "10001": "five_digit",
        "10001-1234": "zip_plus_four",
        "00000": "zeros",
        "00000-0000": "zeros",
        "N/A": "not_available",
        None: "missing",
        "1000": "other",
        " 10001": "other",
        "n/a": "other",
    }
