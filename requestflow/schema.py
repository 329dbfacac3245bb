"""Column layout and fixed value lists of service-request data.

A request has 18 source fields, delivered by the records API as text. The raw
lake keeps them as text (only ``created_date`` is a timestamp) and adds two
folder labels; the staged layer types the two other timestamps and the
coordinates. Everything downstream refers to these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of a service request, in source order.
SOURCE_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "borough",
    "status",
    "resolution_action_updated_date",
    "community_board",
    "open_data_channel_type",
    "latitude",
    "longitude",
)

# Month folder labels of the raw lake: four-digit year, two-digit month.
PARTITION_COLUMNS = ("created_year", "created_month")

RAW_COLUMNS = SOURCE_COLUMNS + PARTITION_COLUMNS

# Staged types of the fields that are not plain text.
TIMESTAMP_COLUMNS = ("created_date", "closed_date", "resolution_action_updated_date")
FLOAT_COLUMNS = ("latitude", "longitude")

# One API record: every field is text exactly as received.
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])

# The raw lake: text fields, a zone-less creation time and text folder labels.
RAW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampNTZType() if c == "created_date" else T.StringType())
        for c in RAW_COLUMNS
    ]
)

# When a stored row reached the lake: arrival of its page, offset within the fetch, position in the body, page.
# Lake files written before these columns existed lack them; their rows count as older than any other.
LOAD_ORDER_FIELDS = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("page_id", T.LongType()),
]

LAKE_SCHEMA = T.StructType(RAW_SCHEMA.fields + LOAD_ORDER_FIELDS)

SOURCE_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name in SOURCE_COLUMNS])

STAGED_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.TimestampNTZType()
            if c in TIMESTAMP_COLUMNS
            else T.FloatType()
            if c in FLOAT_COLUMNS
            else T.StringType(),
        )
        for c in SOURCE_COLUMNS
    ]
)

ENRICHED_COLUMNS = SOURCE_COLUMNS + (
    "response_time",
    "is_response_time_valid",
    "day_of_week",
    "time_of_day",
    "is_weekend",
)

# Borough names accepted by the data-quality check, exact text.
ACCEPTED_BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# Request statuses accepted by the data-quality check, exact text.
ACCEPTED_STATUSES = ("Open", "Closed", "Pending", "Assigned", "Canceled")

# Borough label of requests without a known borough.
UNSPECIFIED = "Unspecified"

# Community districts that are parks or airports rather than residential areas.
NON_RESIDENTIAL_DISTRICTS = (
    "26 BRONX",
    "27 BRONX",
    "28 BRONX",
    "55 BROOKLYN",
    "56 BROOKLYN",
    "64 MANHATTAN",
    "80 QUEENS",
    "81 QUEENS",
    "82 QUEENS",
    "83 QUEENS",
    "84 QUEENS",
    "95 STATEN ISLAND",
)

# Day parts by hour of creation: Morning 5-11, Afternoon 12-16, Evening 17-20, else Night.
DAY_PARTS = (("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 20))
NIGHT = "Night"

# Weekday order of report rows: Monday 1 to Saturday 6, anything else 7.
WEEKDAY_RANKS = (
    ("Monday", 1),
    ("Tuesday", 2),
    ("Wednesday", 3),
    ("Thursday", 4),
    ("Friday", 5),
    ("Saturday", 6),
)
OTHER_WEEKDAY_RANK = 7

# The five aggregate tables of the warehouse, in build order.
MART_TABLES = (
    "mart_geo_borough_overall",
    "mart_geo_borough_summary",
    "mart_geo_community_board",
    "mart_time_monthly_volume",
    "mart_time_weekday_hour",
)

# Report names under which the marts are served to the dashboard.
SERVING_NAMES = {
    "mart_geo_borough_overall": "borough_overall",
    "mart_geo_borough_summary": "borough_summary",
    "mart_geo_community_board": "community_board_summary",
    "mart_time_monthly_volume": "monthly_volume",
    "mart_time_weekday_hour": "weekday_hour_heatmap",
}

# Freshness limits in hours.
WARN_AFTER_HOURS = 30.0
ERROR_AFTER_HOURS = 48.0
