"""Build checks: each returns its violating rows; zero rows is a pass.

Three layers are checked: the raw lake, the staged layer and the enriched
layer. ``check_summary`` computes all ten failure counts with one aggregation
per layer (plus one keyed count per uniqueness check) and grades them; the
warehouse build refuses to publish marts when any check has status 'error'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestflow.schema import ACCEPTED_BOROUGHS, ACCEPTED_STATUSES

_NOT_NULL_COLUMNS = ("unique_key", "created_date")


class CheckFailed(RuntimeError):
    """Raised when a check of severity 'error' fails; carries the summary rows."""

    def __init__(self, message: str, summary_rows: list):
        super().__init__(message)
        self.summary_rows = summary_rows


def _null_fields(columns: tuple[str, ...]) -> Column:
    return F.explode(
        F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    )


def not_null(df: DataFrame, keep: tuple[str, ...], columns: tuple[str, ...] = _NOT_NULL_COLUMNS) -> DataFrame:
    """One row per row and per listed column found null (a row null in both gives two)."""
    any_null = None
    for c in columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    return df.where(any_null).select(_null_fields(columns).alias("column"), *keep)


def raw_not_null(raw: DataFrame) -> DataFrame:
    """Stored rows with no key or no creation time; repeats each count."""
    return not_null(raw, ("unique_key", "created_date", "created_year", "created_month"))


def staged_not_null(staged: DataFrame) -> DataFrame:
    """Staged rows with no key or no creation time."""
    return not_null(staged, ("unique_key", "created_date"))


def repeated_keys(df: DataFrame, key: str = "unique_key") -> DataFrame:
    """Non-null keys occurring in more than one row, with their row count.

    A keyed count with map-side partial aggregation: a hot key costs one
    partial row per task, not its rows.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct non-null values outside the list (exact text), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def borough_accepted_values(staged: DataFrame) -> DataFrame:
    return accepted_values(staged, "borough", ACCEPTED_BOROUGHS)


def status_accepted_values(staged: DataFrame) -> DataFrame:
    return accepted_values(staged, "status", ACCEPTED_STATUSES)


def closed_before_created(staged: DataFrame) -> DataFrame:
    """Requests closed strictly before creation; equal times pass."""
    return staged.where(F.col("closed_date") < F.col("created_date")).select(
        "unique_key", "created_date", "closed_date"
    )


def valid_flag_consistency(enriched: DataFrame) -> DataFrame:
    """Requests flagged valid with a negative response time; never any with a correct enrichment."""
    return enriched.where(F.col("is_response_time_valid") & (F.col("response_time") < 0)).select(
        "unique_key", "response_time"
    )


# (check, layer, severity) of the ten build checks, in the order they run.
CHECKS = (
    ("raw_not_null_unique_key", "raw", "error"),
    ("raw_not_null_created_date", "raw", "error"),
    ("raw_unique_key", "raw", "warn"),
    ("staged_unique_key", "staged", "error"),
    ("staged_not_null_unique_key", "staged", "error"),
    ("staged_not_null_created_date", "staged", "error"),
    ("borough_accepted_values", "staged", "warn"),
    ("status_accepted_values", "staged", "warn"),
    ("closed_before_created", "staged", "warn"),
    ("valid_flag_consistency", "enriched", "error"),
)


_CHECK_INFO = {name: (layer, severity) for name, layer, severity in CHECKS}


def _as_check_rows(counts: DataFrame) -> DataFrame:
    """Turns a one-row frame of named failure counts into one row per check."""
    rows = []
    for name in counts.columns:
        layer, severity = _CHECK_INFO[name]
        rows.append(
            F.struct(
                F.lit(name).alias("check"),
                F.lit(layer).alias("layer"),
                F.lit(severity).alias("severity"),
                F.col(name).cast("long").alias("failures"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def check_failures(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Failure counts of the ten checks, one row per check: (check, layer, severity, failures).

    One aggregation per layer plus one keyed count per uniqueness check.
    ``enriched`` may be the narrow mart projection: it needs the key, the
    creation and closure times, borough, status and the two response columns.
    The staged checks read it too, since it keeps every staged row.
    """
    borough, status = F.col("borough"), F.col("status")
    parts = [
        raw.agg(
            F.count_if(F.col("unique_key").isNull()).alias("raw_not_null_unique_key"),
            F.count_if(F.col("created_date").isNull()).alias("raw_not_null_created_date"),
        ),
        repeated_keys(raw).agg(F.count(F.lit(1)).alias("raw_unique_key")),
        repeated_keys(enriched).agg(F.count(F.lit(1)).alias("staged_unique_key")),
        enriched.agg(
            F.count_if(F.col("unique_key").isNull()).alias("staged_not_null_unique_key"),
            F.count_if(F.col("created_date").isNull()).alias("staged_not_null_created_date"),
            F.count_distinct(F.when(~borough.isin(*ACCEPTED_BOROUGHS), borough)).alias(
                "borough_accepted_values"
            ),
            F.count_distinct(F.when(~status.isin(*ACCEPTED_STATUSES), status)).alias(
                "status_accepted_values"
            ),
            F.count_if(F.col("closed_date") < F.col("created_date")).alias("closed_before_created"),
            F.count_if(F.col("is_response_time_valid") & (F.col("response_time") < 0)).alias(
                "valid_flag_consistency"
            ),
        ),
    ]
    out = None
    for part in parts:
        rows = _as_check_rows(part)
        out = rows if out is None else out.unionByName(rows)
    return out


def check_summary_from_failures(failures: DataFrame) -> DataFrame:
    """Grades failure counts: 'pass' at zero, otherwise the check's severity; layer order."""
    order = F.create_map(*[x for i, (name, _, _) in enumerate(CHECKS) for x in (F.lit(name), F.lit(i))])
    return (
        failures.withColumn(
            "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
        )
        .orderBy(order[F.col("check")])
        .select("check", "layer", "severity", "failures", "status")
    )


def check_summary(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """The ten build checks with severity, failure count and status."""
    return check_summary_from_failures(check_failures(raw, enriched))


def gate(summary_rows: list) -> None:
    """Raises ``CheckFailed`` when any check has status 'error'; warnings pass."""
    errors = [r["check"] for r in summary_rows if r["status"] == "error"]
    if errors:
        raise CheckFailed("build checks failed: " + ", ".join(errors), summary_rows)
