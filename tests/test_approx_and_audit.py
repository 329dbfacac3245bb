"""Approximate measures against exact ones, and audit rows against counted records."""

from pyspark.sql import functions as F

from requestflow import jobs
from requestflow.operators import loadstate


def test_approx_median_within_rank_error(spark, tables):
    approx = {r["borough"]: r for r in jobs.approx_borough_medians(spark, tables).collect()}
    exact = {r["borough"]: r for r in jobs.borough_overall(spark, tables).collect()}
    assert set(approx) == set(exact)
    enriched = jobs.enriched_requests(spark, tables)
    for borough, row in approx.items():
        assert row["total_requests"] == exact[borough]["total_requests"]
        v = row["approx_median_response_time"]
        valid = enriched.where((F.col("borough") == borough) & F.col("is_response_time_valid"))
        n = valid.count()
        if n == 0:
            assert v is None
            continue
        below = valid.where(F.col("response_time") <= v).count()
        above = valid.where(F.col("response_time") >= v).count()
        assert below >= 0.49 * n and above >= 0.49 * n, borough
        assert valid.where(F.col("response_time") == v).count() > 0


def test_approx_distinct_within_bounds(spark, tables):
    approx = jobs.approx_monthly_distinct(spark, tables)
    exact = jobs.monthly_volume(spark, tables).select("year", "month_number", "complaint_type", "total_requests")
    joined = approx.join(exact, ["year", "month_number", "complaint_type"], "full_outer").collect()
    assert all(r["approx_requests"] is not None and r["total_requests"] is not None for r in joined)
    for r in joined:
        a, e = r["approx_requests"], r["total_requests"]
        assert abs(a - e) <= (0.05 * e if e >= 100 else 5), (r, a, e)


def test_batch_audit_counts_records(spark, tables):
    pages = jobs.pages(spark, tables)
    rows = loadstate.batch_audit(pages).collect()
    recs = jobs.page_records(spark, tables).join(pages.select("page_id", "batch_start", "batch_end"), "page_id")
    counted = {(r["batch_start"], r["batch_end"]): r["count"] for r in recs.groupBy("batch_start", "batch_end").count().collect()}
    assert len(rows) == pages.select("batch_start", "batch_end").distinct().count()
    for r in rows:
        n = counted.get((r["batch_start"], r["batch_end"]), 0)
        assert r["records"] == n
        assert r["status"] == ("success" if n > 0 else "empty") and r["detail"] is None
    firsts = [r["batch_start"] for r in rows]
    assert len(firsts) == len(set(zip(firsts, [r["batch_end"] for r in rows])))


def test_batch_audit_job_appends(spark, tables):
    out = jobs.batch_audit(spark, tables).collect()
    assert len(out) == jobs.pages(spark, tables).select("batch_start", "batch_end").distinct().count()
