"""Profiles of request attributes: filing channels over time and the forms ZIP codes take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow import functions as RF

# ZIP text forms, checked in this order: null, 'N/A', all zeros, five digits, ZIP+4, anything else.
ZIP_FORMS = (
    ("missing", None),
    ("not_available", r"^N/A$"),
    ("zeros", r"^0{5}(-0{4})?$"),
    ("five_digit", r"^[0-9]{5}$"),
    ("zip_plus_four", r"^[0-9]{5}-[0-9]{4}$"),
)


def channel_mix(enriched: DataFrame) -> DataFrame:
    """Requests per month of creation and filing channel, with the channel's share of the month."""
    per = (
        enriched.where(F.col("created_date").isNotNull())
        .groupBy(RF.month_start("created_date").alias("period"), "open_data_channel_type")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    month_total = per.groupBy("period").agg(F.sum("requests").alias("_total"))
    return per.join(month_total, "period").select(
        "period",
        "open_data_channel_type",
        F.col("requests").cast("long").alias("requests"),
        (F.col("requests") / F.col("_total")).alias("share"),
    )


def zip_form(zip_col: F.Column) -> F.Column:
    """The form class of a ZIP text."""
    expr = F.when(zip_col.isNull(), F.lit("missing"))
    for name, pattern in ZIP_FORMS[1:]:
        expr = expr.when(zip_col.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def zip_profile(staged: DataFrame) -> DataFrame:
    """Requests and distinct ZIP texts per borough label and ZIP form."""
    return (
        staged.withColumn("zip_form", zip_form(F.col("incident_zip")))
        .groupBy("borough", "zip_form")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("incident_zip").alias("distinct_zips"),
        )
    )
