"""Plan shapes: shuffle counts, pre-shuffle reduction, pruning, pushdown, no Python in the hot path."""

import re

from pyspark.sql import functions as F

from requestflow import jobs
from tests.plan_text import plan_of


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_dedup_reduces_before_the_shuffle(spark, small_tables):
    plan = plan_of(jobs.latest_per_key(spark, small_tables))
    assert "WindowGroupLimit" in plan
    assert re.search(r"Exchange hashpartitioning\(unique_key", plan)
    first_limit = plan.rfind("WindowGroupLimit")
    last_exchange = plan.rfind("Exchange hashpartitioning")
    assert first_limit > last_exchange  # the partial limit sits below (before) the exchange
    assert exchanges(plan) == 1


def test_marts_count_minutes_before_they_group(spark, small_tables):
    from requestflow.operators import layers, marts

    enriched = layers.mart_input(layers.enriched_from_raw(jobs.raw(spark, small_tables)))
    for name in ("borough_overall", "borough_summary", "monthly_volume", "weekday_daypart", "community_board_summary"):
        plan = plan_of(getattr(marts, name)(enriched))
        assert exchanges(plan) == 3, name
        assert re.search(r"Exchange hashpartitioning\([^)]*, _groupingexpression#", plan), name
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_marts_follow_rows_added_by_another_process(spark, small_tables, tmp_path):
    stored = f"{tmp_path}/service_requests.parquet"
    first = spark.read.parquet(f"{small_tables}/service_requests.parquet")
    first.write.parquet(stored)
    before = jobs.latest_per_key(spark, str(tmp_path)).count()
    assert jobs.monthly_volume(spark, str(tmp_path)).agg({"total_requests": "sum"}).first()[0] == before
    added = first.limit(5).withColumn("unique_key", F.concat(F.lit("new"), F.monotonically_increasing_id()))
    added.write.mode("append").parquet(stored)
    assert jobs.monthly_volume(spark, str(tmp_path)).agg({"total_requests": "sum"}).first()[0] == before + 5


def test_profile_scans_read_only_needed_columns(spark, small_tables):
    text = jobs.month_partition_counts(spark, small_tables)._jdf.queryExecution().executedPlan().treeString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", text)
    cols = {c.split(":")[0] for c in read.group(1).split(",")}
    assert cols == {"unique_key", "created_date", "created_year", "created_month"}


def test_window_filter_is_pushed_to_the_scan(spark, small_tables):
    text = jobs.window_filter(spark, small_tables)._jdf.queryExecution().executedPlan().treeString()
    assert re.search(r"PushedFilters: \[[^\]]*created_date", text)


def test_oldest_n_is_a_top_n_not_a_full_sort(spark, small_tables):
    plan = plan_of(jobs.oldest_n_cap(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_mart_median_is_exact(spark):

    from requestflow.operators.marts import measured

    df = spark.createDataFrame(
        [("x", k, rt, True) for k, rt in (("1", 1), ("2", 2), ("3", 4), ("4", 10))],
        "g string, unique_key string, response_time long, is_response_time_valid boolean",
    )
    row = measured(df, "g").first()
    assert row["median_response_time"] == 3.0
    assert row["total_response_time"] == 17 and row["avg_response_time"] == 4.25
    assert df.agg(F.percentile_approx("response_time", 0.5)).first()[0] == 2


def _read_schemas(df) -> list[set]:
    """Column sets of every Parquet scan in the physical plan."""
    text = df._jdf.queryExecution().executedPlan().treeString()
    out = []
    for line in text.splitlines():
        m = re.search(r"FileScan parquet \[([^\]]*)\]", line)
        if m:
            out.append({c.split("#")[0] for c in m.group(1).split(",")})
    return out


def test_late_arrivals_reads_only_keys_of_the_lake(spark, small_tables):
    df = jobs.late_arrivals(spark, small_tables)
    lake_scans = [s for s in _read_schemas(df) if "created_year" in s or s == {"unique_key"}]
    assert {"unique_key"} in lake_scans
