"""Days on which complaints rose in one district more than in the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestflow import functions as RF


def complaint_surges(enriched: DataFrame, max_days: int = 14) -> DataFrame:
    """The strongest surge of every complaint type in every residential district, if it has any.

    A surge is a run of 1 to ``max_days`` days with more requests than expected
    from the district's usual share of the type and the city's volume on these
    days. So neither a rise in all districts nor a constantly busy district is
    one. ``score`` is the log likelihood ratio of a share that differs on these
    days against a constant one; ties go to the shortest run, then the earliest.

    The best run starts and ends on days with requests in the district, so only
    those are tried. After the first aggregate, rows are days, not requests.
    """
    kept = RF.is_resolved_district("community_board") & RF.is_residential_district("community_board")
    rows = enriched.where(kept & F.col("complaint_type").isNotNull() & F.col("created_date").isNotNull())
    days = rows.groupBy("complaint_type", "community_board", F.to_date("created_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))

    # Requests up to each day: of the type in all districts, and in the district alone.
    by_type, by_district = Window.partitionBy("complaint_type"), Window.partitionBy("complaint_type", "community_board")
    city = days.groupBy("complaint_type", "day").agg(F.sum("n").alias("city_n"))
    city = city.select("complaint_type", "day", "city_n", F.sum("city_n").over(by_type.orderBy("day")).alias("city_sum"), F.sum("city_n").over(by_type).alias("city_all"))
    sums = days.join(city, ["complaint_type", "day"]).withColumns(
        {"own_sum": F.sum("n").over(by_district.orderBy("day")), "own_all": F.sum("n").over(by_district), "number": F.date_diff("day", F.lit("1970-01-01"))}
    )

    # Every day is the last one of a run for each first day that is near enough before it.
    start = F.struct("day", (F.col("own_sum") - F.col("n")).alias("own"), (F.col("city_sum") - F.col("city_n")).alias("city"))
    near = by_district.orderBy("number").rangeBetween(1 - max_days, 0)
    runs = sums.withColumn("firsts", F.collect_list(start).over(near)).withColumn("first", F.explode("firsts")).select(
        "complaint_type",
        "community_board",
        F.col("first.day").alias("first_day"),
        F.col("day").alias("last_day"),
        (F.col("own_sum") - F.col("first.own")).alias("requests"),
        (F.col("own_all") * (F.col("city_sum") - F.col("first.city")) / F.col("city_all")).alias("expected"),
        "city_all",
    )
    n, expected, others = F.col("requests"), F.col("expected"), F.col("city_all") - F.col("requests")
    outside = F.when(others > 0, others * F.ln(others / (F.col("city_all") - expected))).otherwise(0.0)
    scored = runs.where(n > expected).withColumn("score", n * F.ln(n / expected) + outside)
    rank = F.struct("score", -F.date_diff("last_day", "first_day"), -F.unix_date("first_day"))
    best = scored.groupBy("complaint_type", "community_board").agg(
        F.max_by(F.struct("first_day", "last_day", "requests", "expected", "score"), rank).alias("best")
    )
    return best.select("complaint_type", "community_board", "best.*")
