"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from requestflow.functions.calendar import (
    day_name,
    day_part,
    is_weekend,
    month_label,
    month_name,
    month_start,
    response_minutes,
    response_valid,
    weekday_rank,
    year_label,
)
from requestflow.functions.predicates import (
    after_midnight_of,
    in_load_window,
    is_known_borough,
    is_resolved_district,
    is_residential_district,
)

__all__ = [
    "after_midnight_of",
    "day_name",
    "day_part",
    "in_load_window",
    "is_known_borough",
    "is_residential_district",
    "is_resolved_district",
    "is_weekend",
    "month_label",
    "month_name",
    "month_start",
    "response_minutes",
    "response_valid",
    "weekday_rank",
    "year_label",
]
