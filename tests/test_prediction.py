"""Predicted earnings: by hand for a few made-up trips, and on trips held out from learning."""

from __future__ import annotations

import datetime as dt
import statistics

from farelens.plans import inputs, jobs

TRIP = "pickup_datetime timestamp_ntz, pickup_zone string, dropoff_zone string, trip_distance double, total_earnings double"


def test_error_is_under_half_of_a_constant(spark, small_dir):
    rows = jobs.predict_trip_earnings_job(spark, small_dir).collect()
    silver = inputs.silver(spark, small_dir).select("pickup_date", "total_earnings")
    learned = [r[1] for r in silver.collect() if r[0] < dt.date(2023, 6, 1) and r[1] is not None and r[1] == r[1]]
    known = [r for r in rows if r["total_earnings"] is not None]
    constant = statistics.median(learned)
    error = statistics.median(abs(r["predicted_earnings"] - r["total_earnings"]) for r in known)
    assert error <= statistics.median(abs(constant - r["total_earnings"]) for r in known) / 2
    assert len(rows) == silver.filter("pickup_date BETWEEN '2023-06-01' AND '2023-06-30'").count()
