"""Incidents and surges on made-up requests, against plain calculations."""

import datetime as dt
import math
import random
from requestflow.operators.surges import complaint_surges

STAGED = "unique_key string, created_date timestamp_ntz, complaint_type string, latitude float, longitude float"
NOON = dt.datetime(2025, 3, 1, 12)


def test_a_surge_is_a_rise_in_one_district_only(spark):
    rows = []
    for day in range(60):
        for board in ("01 BRONX", "02 BRONX", "01 QUEENS"):
            n = 4 if board == "01 QUEENS" else 1  # always busier
            n *= 3 if 20 <= day < 25 else 1  # a rise in the whole city
            n += 9 if board == "02 BRONX" and 40 <= day < 43 else 0
            rows += [("Noise", board, NOON + dt.timedelta(days=day))] * n
    rows += [("Noise", "26 BRONX", NOON), (None, "01 BRONX", NOON), ("Heat", "01 BRONX", NOON)]
    table = spark.createDataFrame(rows, "complaint_type string, community_board string, created_date timestamp_ntz")
    surges = {r.community_board: r for r in complaint_surges(table).collect()}
    top = surges["02 BRONX"]
    assert (top.first_day, top.last_day, top.requests) == (dt.date(2025, 4, 10), dt.date(2025, 4, 12), 30)
    assert top.score > 10 * max(r.score for b, r in surges.items() if b != "02 BRONX")
    assert all(r.complaint_type == "Noise" for r in surges.values())  # a type seen in one district only has no surge
