"""Warehouse build: raw lake -> staged and enriched views -> ten checks -> five mart tables.

The dedup shuffle runs once: the narrow projection of the enriched layer that
the checks and marts read is written as Parquet to the shared folder, and
every check and mart scans only the columns it needs from that copy. Marts are written only when no check has
status 'error'; on an error the previous mart tables stay as they were.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from requestflow.functions.literals import local_rows
from requestflow.operators import layers, quality
from requestflow.operators.marts import MART_BUILDERS
from requestflow.schema import SERVING_NAMES
from requestflow.sources.csvfiles import write_csv
from requestflow.tables import materialize, new_work_dir

log = logging.getLogger(__name__)

STAGED_VIEW = "stg_requests"
ENRICHED_NAME = "int_requests_enriched"
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
MANIFEST_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
SERVING_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


@dataclass
class BuildResult:
    summary: DataFrame
    published: bool


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """A catalog database whose tables are stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def build_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    database: str,
    *,
    enriched_as_table: bool = False,
    fail_on_error: bool = True,
    work_dir: str | None = None,
) -> BuildResult:
    """Builds the layers, runs the checks and, if none errs, replaces the five mart tables.

    Staged and enriched are registered as temporary views; the enriched layer
    is also written as table ``int_requests_enriched`` when asked. Returns the
    check summary (ten rows, collected once) and whether marts were written.
    With ``fail_on_error`` a failing gate raises ``quality.CheckFailed`` after
    logging the summary. The deduplicated narrow projection is written once
    under ``work_dir`` (a fresh folder in the shared folder by default).
    """
    staged = layers.stage(layers.latest_per_key(raw))
    enriched = layers.enrich(staged)
    staged.createOrReplaceTempView(STAGED_VIEW)
    enriched.createOrReplaceTempView(ENRICHED_NAME)

    work = work_dir or new_work_dir(spark, "warehouse_build")
    narrow = materialize(spark, layers.mart_input(enriched), f"{work}/mart_input")

    rows = quality.check_summary(raw, narrow).collect()
    summary = local_rows(spark, [tuple(r) for r in rows], SUMMARY_SCHEMA)
    for r in rows:
        log.info("check %-30s %-8s %-5s failures=%d %s", r["check"], r["layer"], r["severity"], r["failures"], r["status"])
    try:
        quality.gate(rows)
    except quality.CheckFailed:
        log.error("build checks failed; marts are not written")
        if fail_on_error:
            raise
        return BuildResult(summary, False)

    writes = [(name, build(narrow)) for name, build in MART_BUILDERS.items()]
    if enriched_as_table:
        writes.append((ENRICHED_NAME, enriched))
    # The writes are independent jobs over the same staged input; submitting
    # them together lets the scheduler fill the cluster while one job waits
    # on its last tasks.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [
            pool.submit(df.write.mode("overwrite").saveAsTable, f"`{database}`.`{name}`") for name, df in writes
        ]
        for f in futures:
            f.result()
    return BuildResult(summary, True)


def exportable_tables(
    spark: SparkSession, database: str, *, enriched_prefix: str = "int_requests", enriched_is_table: bool = False
) -> list[str]:
    """Mart tables in name order, then enriched-layer tables when that layer is a table; views never."""
    tables = [t for t in spark.catalog.listTables(database) if (t.tableType or "").upper() != "VIEW" and not t.isTemporary]
    names = sorted(t.name for t in tables if t.name.lower().startswith("mart_"))
    if enriched_is_table:
        names += sorted(t.name for t in tables if t.name.lower().startswith(enriched_prefix.lower()))
    return names


def export_tables(
    spark: SparkSession,
    database: str,
    folder: str,
    *,
    enriched_prefix: str = "int_requests",
    enriched_is_table: bool = False,
) -> DataFrame:
    """Writes each exportable table to ``<folder>/<table>.csv``; returns (table_name, rows)."""
    names = exportable_tables(
        spark, database, enriched_prefix=enriched_prefix, enriched_is_table=enriched_is_table
    )
    if not names:
        log.warning("no tables to export in %s", database)
    manifest = []
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        futures = {name: pool.submit(write_csv, spark, spark.table(f"`{database}`.`{name}`"), folder, name) for name in names}
        for name in names:
            rows = futures[name].result()
            manifest.append((name, rows))
            log.info("exported %s: %d rows", name, rows)
    log.info("exported %d tables, %d rows in total", len(manifest), sum(r for _, r in manifest))
    return local_rows(spark, manifest, MANIFEST_SCHEMA)


def publish_serving_views(spark: SparkSession, database: str) -> DataFrame:
    """Serves the five marts unchanged under their report names as temporary views.

    Returns (report_name, table_name, rows).
    """
    out = []
    for table, report in SERVING_NAMES.items():
        df = spark.table(f"`{database}`.`{table}`")
        df.createOrReplaceTempView(report)
        out.append((report, table, df.count()))
    return local_rows(spark, out, SERVING_SCHEMA)
