"""Job entry points: each takes a SparkSession and a tables folder and returns a DataFrame.

A tables folder holds ``service_requests.parquet`` (the raw lake, or a copy of
it), ``request_pages.parquet`` (landed API pages), ``ingest_audit.parquet``
and ``load_checkpoints.parquet``. Jobs that write (loads, the warehouse build,
exports) work in a fresh folder under the cluster's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestflow.functions.literals import empty_frame, local_rows, ntz_lit

from requestflow.operators import approx, history, incoming, lakeprofile, layers, loadstate, marts, quality, reports
from requestflow.operators import daily_volume, open_requests, response_analysis, seasons, surges, validation
from requestflow.sources.lake import read_lake_over, read_raw_lake
from requestflow.sources.pages import page_records as _page_records
from requestflow.sources.pages import parse_pages
from requestflow.tables import read_table

# Default parameters of the parameterised jobs.
SOURCE_FRESHNESS_AS_OF = dt.datetime(2026, 6, 10, 0, 0, tzinfo=dt.timezone.utc)
DATA_FRESHNESS_AS_OF = dt.datetime(2026, 6, 8, 9, 0)
WINDOW_SINCE = dt.datetime(2026, 5, 1, 0, 0)
WINDOW_UNTIL = dt.datetime(2026, 6, 1, 9, 30)
OLDEST_SINCE = dt.date(2026, 1, 1)
OLDEST_N = 1000
LOAD_UNTIL = dt.datetime(2026, 8, 5, 9, 0)
BACKFILL_SINCE = dt.date(2026, 6, 1)
CAPPED_LOAD = 5000


# ---- inputs -------------------------------------------------------------------------------


def raw(spark: SparkSession, tables: str) -> DataFrame:
    """The stored raw lake of a tables folder, read with the fixed raw schema."""
    return read_raw_lake(spark, raw_path(tables))


def pages(spark: SparkSession, tables: str) -> DataFrame:
    """The landed API pages of a tables folder."""
    return read_table(spark, tables, "request_pages")


def audit(spark: SparkSession, tables: str) -> DataFrame:
    """The load audit log of a tables folder."""
    return read_table(spark, tables, "ingest_audit")


def checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    """The cursor saves of a tables folder."""
    return read_table(spark, tables, "load_checkpoints")


def stored_cursor(spark: SparkSession, tables: str) -> dt.date | None:
    """The cursor of the latest save: one value, read on the driver as a window bound."""
    return loadstate.current_cursor(checkpoints(spark, tables)).first()["last_created_date"]


# ---- layers -------------------------------------------------------------------------------


def raw_lake_read(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored row (repeats kept) with the fixed raw schema; labels stay two-digit text."""
    return raw(spark, tables)


def latest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """One stored copy per request key, the most recently created, before any typing."""
    return layers.latest_per_key(raw(spark, tables))


def staged_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The deduplicated requests with timestamps and coordinates typed strictly."""
    return layers.stage(latest_per_key(spark, tables))


def enriched_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Staged requests plus response time, validity, weekday, day part and weekend flag."""
    return layers.enrich(staged_requests(spark, tables))


# ---- marts and reports --------------------------------------------------------------------
# Marts, reports and build checks all read the same narrow projection of the
# enriched layer. It is computed anew for each job, so a job never shows an
# older state of the tables; a caller that runs several can persist it.


def mart_input(spark: SparkSession, tables: str) -> DataFrame:
    """The narrow enriched projection of a tables folder."""
    return layers.mart_input(enriched_requests(spark, tables))


def borough_overall(spark: SparkSession, tables: str) -> DataFrame:
    """Request count, mean and exact median response time per known borough."""
    return marts.borough_overall(mart_input(spark, tables))


def borough_summary(spark: SparkSession, tables: str) -> DataFrame:
    """All measures per borough and complaint type, unspecified and null boroughs kept."""
    return marts.borough_summary(mart_input(spark, tables))


def community_board_summary(spark: SparkSession, tables: str) -> DataFrame:
    """All measures per residential community district."""
    return marts.community_board_summary(mart_input(spark, tables))


def monthly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """All measures per month of creation and complaint type."""
    return marts.monthly_volume(mart_input(spark, tables))


def weekday_daypart(spark: SparkSession, tables: str) -> DataFrame:
    """All measures per day part, weekday and complaint type."""
    return marts.weekday_daypart(mart_input(spark, tables))


def agency_summary(spark: SparkSession, tables: str) -> DataFrame:
    """All measures per responding agency."""
    return marts.agency_summary(mart_input(spark, tables))


def complaint_type_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Complaint types ranked by median response time within each known borough."""
    return reports.complaint_type_ranking(borough_summary(spark, tables))


def monthly_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Requests opened and closed per month and still open at each month end."""
    from requestflow.operators.backlog import monthly_backlog as backlog

    return backlog(mart_input(spark, tables))


def channel_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per month and filing channel, with each channel's share of the month."""
    from requestflow.operators.profiles import channel_mix as mix

    return mix(mart_input(spark, tables))


def zip_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and distinct ZIP texts per borough label and ZIP form (five digits, ZIP+4, placeholders)."""
    from requestflow.operators.profiles import zip_profile as profile

    return profile(mart_input(spark, tables))


def area_response_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Which boroughs and districts are slower than the city, whatever complaints they get."""
    return response_analysis.area_response_comparison(mart_input(spark, tables))


def response_time_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """How much of the variation of response times each property of a request explains."""
    return response_analysis.response_time_drivers(mart_input(spark, tables))


def volume_trend_and_season(spark: SparkSession, tables: str) -> DataFrame:
    """Trend and yearly cycle of the request volume per complaint type."""
    return seasons.volume_trend_and_season(monthly_volume(spark, tables))


def censored_response_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Median response time per month and complaint type that counts open requests as lasting at least this long."""
    return open_requests.censored_response_medians(enriched_requests(spark, tables), audit(spark, tables))


def partly_loaded_days(spark: SparkSession, tables: str) -> DataFrame:
    """Requests of every day beside the usual number for its weekday, to find days that were loaded in part."""
    return daily_volume.partly_loaded_days(latest_per_key(spark, tables))


def headline_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct borough labels and all requests, from the borough by complaint type mart."""
    return reports.headline_totals(borough_summary(spark, tables))


def monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per month over all complaint types, in calendar order."""
    return reports.monthly_trend(monthly_volume(spark, tables))


def weekday_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per weekday in four day-part columns, Monday first."""
    return reports.weekday_pivot(weekday_daypart(spark, tables))


def borough_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Known boroughs ranked by exact median response time, fastest first."""
    return reports.borough_ranking(borough_overall(spark, tables))


def district_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Residential districts ranked by exact median response time, fastest first."""
    return reports.district_ranking(community_board_summary(spark, tables))


def approx_borough_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Borough medians of valid response times from a fixed-size sketch."""
    return approx.approx_borough_medians(mart_input(spark, tables))


def approx_monthly_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ distinct request counts per month and complaint type."""
    return approx.approx_monthly_distinct(mart_input(spark, tables))


def mart_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Summed counts of the three all-request marts against the distinct keys."""
    enriched = mart_input(spark, tables)
    return approx.mart_reconciliation(
        enriched,
        {
            "borough_summary": marts.borough_summary(enriched),
            "monthly_volume": marts.monthly_volume(enriched),
            "weekday_daypart": marts.weekday_daypart(enriched),
        },
    )


# ---- build checks -------------------------------------------------------------------------


def raw_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows with no key or no creation time (error)."""
    return quality.raw_not_null(raw(spark, tables))


def staged_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """Staged requests with no key or no creation time (error)."""
    return quality.staged_not_null(mart_input(spark, tables))


def raw_unique_key(spark: SparkSession, tables: str) -> DataFrame:
    """Keys stored more than once in the raw lake (warning)."""
    return quality.repeated_keys(raw(spark, tables))


def staged_unique_key(spark: SparkSession, tables: str) -> DataFrame:
    """Keys occurring more than once after the dedup (error)."""
    return quality.repeated_keys(mart_input(spark, tables))


def borough_accepted_values(spark: SparkSession, tables: str) -> DataFrame:
    """Borough labels outside the five accepted names (warning)."""
    return quality.borough_accepted_values(mart_input(spark, tables))


def status_accepted_values(spark: SparkSession, tables: str) -> DataFrame:
    """Status values outside the accepted list (warning)."""
    return quality.status_accepted_values(mart_input(spark, tables))


def closed_before_created(spark: SparkSession, tables: str) -> DataFrame:
    """Requests closed before they were created (warning)."""
    return quality.closed_before_created(mart_input(spark, tables))


def valid_flag_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Requests flagged valid with a negative response time (error)."""
    return quality.valid_flag_consistency(mart_input(spark, tables))


def check_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The ten build checks with layer, severity, failure count and status."""
    return quality.check_summary(raw(spark, tables), mart_input(spark, tables))


# ---- freshness and load log ---------------------------------------------------------------


def source_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Hours since the last load that did not fail, graded pass / warn / error."""
    return loadstate.source_freshness(audit(spark, tables), SOURCE_FRESHNESS_AS_OF)


def data_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Age of the newest stored request, graded pass / warn / error."""
    return loadstate.data_freshness(raw(spark, tables), DATA_FRESHNESS_AS_OF)


def cursor_rewinds(spark: SparkSession, tables: str) -> DataFrame:
    """Cursor saves that moved the cursor back."""
    return loadstate.cursor_rewinds(checkpoints(spark, tables))


def audit_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Batches, records, fetch seconds and fetch rate per load outcome."""
    return loadstate.audit_rollup(audit(spark, tables))


def batch_fetch_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Min, exact median and max fetch time and rate over successful batches."""
    return loadstate.batch_fetch_rates(audit(spark, tables))


def month_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Load windows cut at month starts, from the stored cursor to the load end time."""
    bounds = loadstate.current_cursor(checkpoints(spark, tables)).select(
        F.col("last_created_date").cast("timestamp_ntz").alias("s"),
        ntz_lit(LOAD_UNTIL).alias("u"),
    )
    return loadstate.month_windows_of(bounds)


def load_cursor(spark: SparkSession, tables: str) -> DataFrame:
    """The cursor after applying the landed window fetches in order."""
    return loadstate.load_cursor(pages(spark, tables), loadstate.current_cursor(checkpoints(spark, tables)))


# ---- lake profile -------------------------------------------------------------------------


def month_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, distinct keys and creation span per month folder."""
    return lakeprofile.month_partition_counts(raw(spark, tables))


def cross_month_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Keys stored in more than one month folder."""
    return lakeprofile.cross_month_duplicates(raw(spark, tables))


def missing_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days in the lake's span with no stored request."""
    return lakeprofile.missing_days(raw(spark, tables))


def window_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows inside a load window (lower bound excluded, upper included, at midnight)."""
    return lakeprofile.window_filter(raw(spark, tables), WINDOW_SINCE, WINDOW_UNTIL)


def oldest_n_cap(spark: SparkSession, tables: str) -> DataFrame:
    """The oldest N stored rows after a start date, one budget for the whole range."""
    return lakeprofile.oldest_n(raw(spark, tables), OLDEST_SINCE, OLDEST_N)


def repeat_incidents(spark: SparkSession, tables: str, distance_m: float = 100, hours: float = 24) -> DataFrame:
    """Which requests report the same incident: of one complaint type, and near each other in place and time."""
    from requestflow.operators.incidents import repeat_incidents as grouped
    from requestflow.tables import new_work_dir

    return grouped(spark, staged_requests(spark, tables), new_work_dir(spark, "repeat_incidents"), distance_m, hours)


def complaint_surges(spark: SparkSession, tables: str, max_days: int = 14) -> DataFrame:
    """For each complaint type and district, the days when complaints rose most beyond what the city's calendar explains."""
    return surges.complaint_surges(enriched_requests(spark, tables), max_days)


# ---- landed pages -------------------------------------------------------------------------


def page_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed page body as one row per record, 18 fields as text."""
    return _page_records(pages(spark, tables))


def record_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Landed records that cannot be stored, each with the first rule it breaks."""
    return validation.rejected(parse_pages(pages(spark, tables)))


def closure_catchup(spark: SparkSession, tables: str) -> DataFrame:
    """Stored requests without closure that later landed pages show closed."""
    return incoming.closure_catchup(raw(spark, tables), page_records(spark, tables))


def request_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every state a request was seen in, stored or landed, with the time it was first and last current."""
    return history.request_history(latest_per_key(spark, tables), page_records(spark, tables))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Keys first landed after the cursor passed their creation day, never stored."""
    return incoming.late_arrivals(raw(spark, tables), page_records(spark, tables), stored_cursor(spark, tables))


# ---- loads --------------------------------------------------------------------------------
# The tables folder is read-only: loads keep the months they change in a fresh
# folder under the shared checkpoint folder, beside a copy of the load state.
# Against a live lake, call ``requestflow.plans.load.apply_pages`` on it directly.


def raw_path(tables: str) -> str:
    """Where a tables folder keeps the stored raw lake."""
    return f"{tables.rstrip('/')}/service_requests.parquet"


def work_area(spark: SparkSession, tables: str, job: str, *, with_state: bool = True):
    """A fresh work folder with a place for changed months and a copy of the load state.

    Returns (work folder, path of the changed months, load state).
    """
    from requestflow.plans.loadstate_store import LoadState
    from requestflow.tables import new_work_dir

    work = new_work_dir(spark, job)
    state = LoadState(f"{work}/state")
    if with_state:
        state.seed(checkpoints(spark, tables), audit(spark, tables))
    return work, f"{work}/lake", state


def incremental_load(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all landed pages to the stored lake; returns the whole lake after the merge."""
    from requestflow.plans.load import apply_pages

    _, lake, state = work_area(spark, tables, "incremental_load")
    apply_pages(spark, lake, pages(spark, tables), state, base=raw_path(tables))
    return read_lake_over(spark, lake, raw_path(tables))


def capped_load(spark: SparkSession, tables: str, max_records: int = CAPPED_LOAD) -> DataFrame:
    """Loads the oldest ``max_records`` landed records, then in a second run all others; returns the whole lake.

    Equals ``incremental_load`` for any budget: the second run goes on behind
    the last record of the first, also within a page, a day or a second.
    """
    from requestflow.plans.load import apply_pages

    _, lake, state = work_area(spark, tables, "capped_load")
    for budget in (max_records, None):
        apply_pages(spark, lake, pages(spark, tables), state, max_records=budget, base=raw_path(tables))
    return read_lake_over(spark, lake, raw_path(tables))


def lookback_load(spark: SparkSession, tables: str, lookback_days: int = 3) -> DataFrame:
    """Applies landed records created after the cursor or up to ``lookback_days`` before it; returns the whole lake.

    Requests that closed after they were first fetched are closed in the lake.
    """
    from requestflow import functions as RF
    from requestflow.plans.load import apply_pages

    start = stored_cursor(spark, tables) - dt.timedelta(days=lookback_days)
    _, lake, state = work_area(spark, tables, "lookback_load")
    recent = RF.after_midnight_of("created_date", start)
    base = raw_path(tables)
    apply_pages(spark, lake, pages(spark, tables), state, record_filter=recent, keep_cursor=True, base=base)
    return read_lake_over(spark, lake, base)


def backfill_load(spark: SparkSession, tables: str) -> DataFrame:
    """A new lake from landed pages alone, for requests created after the start date."""
    from requestflow import functions as RF
    from requestflow.plans.load import apply_pages

    _, lake, state = work_area(spark, tables, "backfill_load", with_state=False)
    apply_pages(
        spark, lake, pages(spark, tables), state, record_filter=RF.after_midnight_of("created_date", BACKFILL_SINCE)
    )
    return read_raw_lake(spark, lake)


def partitioned_write(spark: SparkSession, tables: str) -> DataFrame:
    """Writes landed records into month folders (newest per month and key); rows per folder."""
    from requestflow.plans.load import apply_pages
    from requestflow.sources.lake import month_counts

    _, lake, state = work_area(spark, tables, "partitioned_write", with_state=False)
    report = apply_pages(spark, lake, pages(spark, tables), state)
    if not report.months:
        return empty_frame(spark, "created_year string, created_month string, rows long")
    return month_counts(read_raw_lake(spark, lake))


def partition_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merges landed records into the stored months they touch; returns only those months."""
    from requestflow.plans.load import apply_pages

    _, lake, state = work_area(spark, tables, "partition_upsert")
    report = apply_pages(spark, lake, pages(spark, tables), state, base=raw_path(tables))
    return read_raw_lake(spark, lake) if report.months else raw(spark, tables).limit(0)


def lake_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Leaves one copy of each request in the lake; returns the copies removed, with reasons."""
    from requestflow.plans.repair import repair_lake

    work, lake, state = work_area(spark, tables, "lake_repair", with_state=False)
    return repair_lake(spark, lake, f"{work}/removed", state, base=raw_path(tables))


def batch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """One audit row per landed window fetch, in fetch order, appended to a copy of the audit table.

    The rows (one per window fetch) are fixed once, so the returned rows are
    exactly the appended ones, ``run_at`` included.
    """
    from requestflow.plans.loadstate_store import AUDIT_SCHEMA

    _, _, state = work_area(spark, tables, "batch_audit")
    rows = [tuple(r) for r in loadstate.batch_audit(pages(spark, tables)).collect()]
    new = local_rows(spark, rows, AUDIT_SCHEMA)
    state.append_audit(new)
    return new


# ---- warehouse, exports, refresh ----------------------------------------------------------


def _warehouse(spark: SparkSession, raw_df: DataFrame, job: str, *, enriched_as_table: bool = False):
    """Builds the warehouse into a fresh catalog database; returns (work folder, database, result).

    Raises ``quality.CheckFailed``, which reports the checks, if one of them errs.
    """
    from requestflow.plans.warehouse import build_warehouse, create_database
    from requestflow.tables import new_work_dir

    work = new_work_dir(spark, job)
    database = "rf_" + work.rsplit("-", 1)[-1]
    create_database(spark, database, f"{work}/warehouse")
    result = build_warehouse(spark, raw_df, database, enriched_as_table=enriched_as_table)
    return work, database, result


def warehouse_build(spark: SparkSession, tables: str) -> DataFrame:
    """Builds layers, runs the ten checks and writes the marts; returns the check rows, or fails if a check errs."""
    _, _, result = _warehouse(spark, raw(spark, tables), "warehouse_build")
    return result.summary


def mart_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Builds the warehouse and exports every mart table to one CSV file each."""
    from requestflow.plans.warehouse import export_tables

    work, database, _ = _warehouse(spark, raw(spark, tables), "mart_csv_export")
    return export_tables(spark, database, f"{work}/export")


def serving_extracts(spark: SparkSession, tables: str) -> DataFrame:
    """Builds the warehouse and serves the five marts under their report names."""
    from requestflow.plans.warehouse import publish_serving_views

    _, database, _ = _warehouse(spark, raw(spark, tables), "serving_extracts")
    return publish_serving_views(spark, database)


def csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the borough by complaint type mart to one CSV file; returns its row count."""
    from requestflow.sources.csvfiles import write_csv
    from requestflow.tables import new_work_dir

    work = new_work_dir(spark, "csv_export")
    rows = write_csv(spark, borough_summary(spark, tables), f"{work}/export", "borough_summary")
    return local_rows(spark, [("borough_summary", rows)], T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())]))


def csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Exports the deduplicated raw requests to CSV and reads them back."""
    from requestflow.schema import SOURCE_SCHEMA
    from requestflow.sources.csvfiles import read_csv, write_csv
    from requestflow.tables import new_work_dir

    work = new_work_dir(spark, "csv_roundtrip")
    write_csv(spark, latest_per_key(spark, tables), work, "latest_per_key")
    return read_csv(spark, f"{work}/latest_per_key.csv", SOURCE_SCHEMA)


def touched_month_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Loads the landed pages, then recomputes monthly volume for the touched months only."""
    from requestflow.plans.load import apply_pages
    from requestflow.plans.refresh import (
        monthly_volume_for_months,
        read_monthly_mart,
        write_monthly_mart,
    )

    work, lake, state = work_area(spark, tables, "touched_month_refresh")
    mart_path, base = f"{work}/mart_time_monthly_volume", raw_path(tables)
    write_monthly_mart(monthly_volume(spark, tables), mart_path)
    report = apply_pages(spark, lake, pages(spark, tables), state, base=base)
    refreshed = monthly_volume_for_months(read_lake_over(spark, lake, base), report.months)
    write_monthly_mart(refreshed, mart_path, replaced=report.months)
    periods = [F.lit(f"{y}-{m}-01").cast("date") for y, m in report.months]
    return read_monthly_mart(spark, mart_path).where(F.col("period").isin(*periods))


def incremental_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Stores the five marts of the lake, loads the landed pages and updates the marts from the load's changes."""
    from requestflow.plans.load import apply_pages
    from requestflow.plans.mart_store import read_marts, refresh_marts

    work, lake, state = work_area(spark, tables, "incremental_marts")
    store, base = f"{work}/marts", raw_path(tables)
    refresh_marts(spark, store, raw(spark, tables))
    report = apply_pages(spark, lake, pages(spark, tables), state, base=base)
    refresh_marts(spark, store, read_lake_over(spark, lake, base), report.months)
    return read_marts(spark, store)


def full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The daily job: load the landed pages, build and check the warehouse, export the marts.

    The load is kept even when a build check errs; then nothing is exported
    and ``quality.CheckFailed`` is raised.
    """
    from requestflow.plans.load import apply_pages
    from requestflow.plans.warehouse import build_warehouse, create_database, export_tables
    from requestflow.tables import new_work_dir

    work, lake, state = work_area(spark, tables, "full_refresh")
    apply_pages(spark, lake, pages(spark, tables), state, base=raw_path(tables))
    database = "rf_" + new_work_dir(spark, "db").rsplit("-", 1)[-1]
    create_database(spark, database, f"{work}/warehouse")
    build_warehouse(spark, read_lake_over(spark, lake, raw_path(tables)), database, work_dir=f"{work}/build")
    return export_tables(spark, database, f"{work}/export")


def streaming_load(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the landed pages into a copy of the stored lake; returns the lake.

    Every micro-batch rewrites the months it touches, so one takes all that has
    landed: the cost follows the pages, not the number of their files.
    """
    from requestflow.streaming.pages_stream import stream_pages_into_lake

    work, lake, state = work_area(spark, tables, "streaming_load")
    # A one-name glob: the file source reads folders or patterns, not single files.
    landing = f"{tables.rstrip('/')}/request_pages.parque[t]"
    base = raw_path(tables)
    stream_pages_into_lake(spark, landing, lake, state, f"{work}/stream_checkpoint", base=base)
    return read_lake_over(spark, lake, base)
