"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import math

import pandas as pd


def cell(v):
    try:
        if v is None or pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, float):
        return float(f"{v:.10g}") if math.isfinite(v) else v
    if isinstance(v, (pd.Timestamp,)) or hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False)), key=repr)
