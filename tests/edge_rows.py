"""A ten-row raw lake covering the edge cases of dedup, response time and grouping.

The rows are made up for the tests; columns not listed are null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from requestflow.schema import RAW_COLUMNS, RAW_SCHEMA

T = dt.datetime

# key, created_date, closed_date text, borough, community_board, complaint_type, status
EDGE_ROWS = [
    ("k1", T(2024, 1, 1, 10, 0, 59), "2024-01-01T10:01:00.000", "BRONX", "01 BRONX", "Noise", "Closed"),
    ("k2", T(2024, 1, 1, 4, 59, 59), "2024-01-01T04:59:59.000", "BRONX", "01 BRONX", "Noise", "Closed"),
    ("k3", T(2024, 1, 6, 5, 0, 30), "2024-01-06T05:00:10.000", "BRONX", "26 BRONX", "Heat", "Closed"),
    ("k4", T(2024, 1, 7, 12, 0, 0), None, "QUEENS", "Unspecified QUEENS", "Heat", "Open"),
    ("k5", T(2024, 1, 31, 16, 59, 0), None, "BRONX", "02 BRONX", "Noise", "Open"),
    ("k5", T(2024, 2, 1, 0, 0, 0), "2024-02-01T00:10:00.000", "BRONX", "02 BRONX", "Noise", "Closed"),
    ("k6", T(2024, 2, 29, 17, 0, 0), "2024-02-29T17:04:00.000", "BRONX", "02 BRONX", "Heat", "Closed"),
    ("k7", T(2024, 3, 10, 2, 30, 0), "2024-03-10T03:30:00.000", "Unspecified", "0 Unspecified", "Noise", "In Progress"),
    ("k8", T(2024, 3, 11, 21, 0, 0), "2024-03-11T20:00:00.000", None, None, None, None),
    ("k9", None, "2024-03-12T00:00:00.000", "QUEENS", "01 QUEENS", "Noise", "Closed"),
]

# key -> response_time, is_response_time_valid, day_of_week, time_of_day, is_weekend
EXPECTED_ENRICHED = {
    "k1": (1, True, "Monday", "Morning", False),
    "k2": (0, True, "Monday", "Night", False),
    "k3": (0, False, "Saturday", "Morning", True),
    "k4": (None, False, "Sunday", "Afternoon", True),
    "k5": (10, True, "Thursday", "Night", False),
    "k6": (4, True, "Thursday", "Evening", False),
    "k7": (60, True, "Sunday", "Night", True),
    "k8": (-60, False, "Monday", "Night", False),
    "k9": (None, None, None, "Night", None),
}


def edge_lake(spark: SparkSession, rows=EDGE_ROWS) -> DataFrame:
    out = []
    for key, created, closed, borough, board, ctype, status in rows:
        rec = dict.fromkeys(RAW_COLUMNS)
        rec.update(
            unique_key=key,
            created_date=created,
            closed_date=closed,
            borough=borough,
            community_board=board,
            complaint_type=ctype,
            status=status,
            created_year=f"{created.year:04d}" if created else None,
            created_month=f"{created.month:02d}" if created else None,
        )
        out.append(tuple(rec[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(out, RAW_SCHEMA)
