"""What response times depend on: the area, judged apart from its mix of complaints, and single properties of a request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow import functions as RF

# Properties of a request whose influence on response time is measured. Month is the calendar month, years together.
FACTORS: dict[str, Column | str] = {
    "agency": "agency",
    "complaint_type": "complaint_type",
    "borough": "borough",
    "community_board": "community_board",
    "open_data_channel_type": "open_data_channel_type",
    "day_of_week": "day_of_week",
    "time_of_day": "time_of_day",
    "month": "created_date",
}


def area_response_comparison(enriched: DataFrame) -> DataFrame:
    """Whether boroughs and residential districts are slow or fast for the complaints they get.

    Every valid request is compared with the exact median of its own complaint
    type over the whole city, also over requests without a known area.
    ``slow_share`` is the share of an area's requests above that median; one
    exactly at it counts half. 0.5 is typical of the city and more is slower,
    whatever the area's mix of complaint types.

    Requests are first counted per type, area and minute, so a common type or a
    large borough is spread over many tasks, and later steps handle counts.
    """
    board = F.col("community_board")
    known = F.when(RF.is_known_borough("borough"), F.col("borough")).alias("borough")
    district = F.when(RF.is_resolved_district(board) & RF.is_residential_district(board), board).alias("community_board")
    minutes = F.col("response_time").alias("minutes")
    counted = enriched.where("is_response_time_valid").groupBy("complaint_type", known, district, minutes).agg(F.count(F.lit(1)).alias("n"))
    city = counted.groupBy(F.col("complaint_type").alias("type")).agg(F.percentile("minutes", 0.5, F.col("n")).alias("typical"))
    # Twice the slow requests, so that those at the median count in whole numbers.
    slow = F.when(F.col("minutes") > F.col("typical"), 2).when(F.col("minutes") == F.col("typical"), 1).otherwise(0)
    levels = F.array(*(F.struct(F.lit(c).alias("level"), F.col(c).alias("area")) for c in ("borough", "community_board")))
    return (
        counted.join(city, F.col("complaint_type").eqNullSafe(F.col("type")))
        .select("minutes", "n", (slow * F.col("n")).alias("slow"), F.inline(levels))
        .where("area is not null")
        .groupBy("level", "area", "minutes")
        .agg(F.sum("n").alias("n"), F.sum("slow").alias("slow"))
        .groupBy("level", "area")
        .agg(
            F.sum("n").alias("valid_requests"),
            F.percentile("minutes", 0.5, F.col("n")).alias("median_response_time"),
            (F.sum("slow") / (2 * F.sum("n"))).alias("slow_share"),
        )
    )


def response_time_drivers(enriched: DataFrame) -> DataFrame:
    """For each of ``FACTORS``, the share of the variation of response times that it explains by itself.

    Times are taken as log(1 + minutes). The share is the variation between the
    means of a factor's values over the whole variation: 0 if they do not
    matter, 1 if they decide everything. Null is a value of its own. With no
    valid request, or equal times only, the share is null.

    One pass over the requests gives count, mean and variance per factor and
    value, merged from partial ones without sums of squares, which would lose
    precision. The rest works on one row for each value of a factor.
    """
    values = [
        F.struct(F.lit(name).alias("factor"), (F.month(c) if name == "month" else F.col(c)).cast("string").alias("value"))
        for name, c in FACTORS.items()
    ]
    valid = enriched.where("is_response_time_valid")
    y = F.col("y")
    groups = (
        valid.select(F.log1p("response_time").alias("y"), F.inline(F.array(*values)))
        .groupBy("factor", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("within"), F.min(y).alias("low"), F.max(y).alias("high"))
    )
    whole = Window.partitionBy("factor")
    n, apart = F.col("n"), F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole)
    between = F.sum(n * F.col("apart") * F.col("apart"))
    shares = (
        groups.withColumn("apart", apart)
        .groupBy("factor")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.when(F.min("low") < F.max("high"), between / (between + F.sum(n * F.col("within")))).alias("explained_share"),
        )
    )
    names = valid.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FACTORS))).alias("factor"))
    return names.join(shares, "factor", "left").select("factor", F.coalesce("groups", F.lit(0)).cast("long").alias("groups"), "explained_share")
