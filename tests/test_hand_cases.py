"""Hand-computed cases for cleaning and the reports.

All trips and zones here are made up for the test. Zones 3 and 4 share a
name; code 99 is not listed. Expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelens.operators.cleaning import clean_trips, rejected_trips
from farelens.plans import advice, reports
from farelens.sources.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, ZONE_SCHEMA

NAN = float("nan")


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


# vendor, pickup, dropoff, riders, miles, PU, DO, pay, fare, tip, total
TRIPS = [
    (1, "2023-01-02 05:00:00", "2023-01-02 05:30:00", 1.0, 10.0, 1, 2, 1, 40.0, 8.0, 50.0),
    (1, "2023-01-02 05:00:00", "2023-01-02 05:10:00", 2.0, 2.0, 1, 2, 2, 9.0, 0.0, 10.0),
    (2, "2023-01-01 10:00:50", "2023-01-01 10:01:10", 1.0, 1.0, 3, 1, 0, 3.0, 0.0, 4.0),
    (2, "2023-01-07 10:00:00", "2023-01-07 12:00:59", 0.0, 10.01, 4, 1, None, 90.0, 10.0, 100.0),
    (None, "2023-01-07 23:00:00", "2023-01-08 01:01:00", 7.0, 5.0, 2, 99, 3, 20.0, 0.0, 22.0),
    (1, "2023-01-02 10:01:30", "2023-01-02 10:00:00", None, 0.5, 99, 1, 4, 5.0, 0.0, 6.0),
    (1, None, "2023-01-03 08:10:00", 1.0, 1.0, 1, 2, 1, 5.0, 0.0, 6.0),
    (1, "2023-01-03 08:00:00", None, 1.0, 1.0, 1, 2, 1, 5.0, 0.0, 6.0),
    (1, "2023-01-03 08:00:00", "2023-01-03 08:10:00", 1.0, 0.0, 1, 2, 1, 5.0, 0.0, 6.0),
    (1, "2023-01-03 08:00:00", "2023-01-03 08:10:00", 1.0, NAN, 1, 2, 1, 5.0, 0.0, 6.0),
    (1, "2023-01-03 08:00:00", "2023-01-03 08:10:00", 1.0, 1.0, 1, 2, 1, -5.0, 0.0, -6.0),
    (1, "2023-01-03 08:00:00", "2023-01-03 08:10:00", 1.0, 1.0, 1, 2, 1, None, 0.0, 6.0),
]

ZONES = [(1, "North", "Alpha", "Z"), (2, "North", "Beta", "Z"), (3, "South", "Gamma", "Z"),
         (4, "South", "Gamma", "Z")]


def bronze_of(spark, trips):
    rows = []
    for v, pu, do, riders, miles, pul, dol, pay, fare, tip, total in trips:
        p = ts(pu)
        rows.append(("2023-01", v, p, ts(do), riders, miles, pul, dol, pay, fare, tip, total,
                     p.date() if p else None))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def silver(spark):
    zones = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    return clean_trips(bronze_of(spark, TRIPS), zones).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_keeps_valid_trips(silver):
    got = sorted(rows(silver.select("trip_id", "trip_duration_minutes", "pickup_zone", "dropoff_zone")),
                 key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert got == [
        ("1_20230102050000", 10, "Alpha", "Beta"),
        ("1_20230102050000", 30, "Alpha", "Beta"),
        ("1_20230102100130", -1, None, "Alpha"),
        ("2_20230101100050", 0, "Gamma", "Alpha"),
        ("2_20230107100000", 120, "Gamma", "Alpha"),
        (None, 121, "Beta", None),
    ]


def test_rejected_reasons(spark):
    got = [r["reason"] for r in bronze_of(spark, TRIPS).transform(rejected_trips).collect()]
    assert sorted(got) == sorted(["null_pickup", "null_dropoff", "bad_distance", "bad_distance",
                                  "bad_fare", "bad_fare"])


def test_earnings_by_zone(silver):
    assert rows(reports.earnings_by_zone(silver)) == [
        ("Gamma", "South", 2, 104.0, 52.0, 5.51, 5.0),
        ("Alpha", "North", 2, 60.0, 30.0, 6.0, 4.0),
        ("Beta", "North", 1, 22.0, 22.0, 5.0, 0.0),
    ]


def test_earnings_by_hour(silver):
    assert rows(reports.earnings_by_hour(silver)) == [
        (5, 2, 60.0, 30.0, 6.0, 20.0),
        (10, 3, 110.0, 36.67, 3.84, 39.67),
        (23, 1, 22.0, 22.0, 5.0, 121.0),
    ]


def test_trip_distance_analysis(silver):
    assert rows(reports.trip_distance_analysis(silver)) == [
        ("0-1 miles", 2, 10.0, 5.0, 1.5, 6.67),
        ("1-2 miles", 1, 10.0, 10.0, 2.0, 5.0),
        ("2-5 miles", 1, 22.0, 22.0, 5.0, 4.4),
        ("5-10 miles", 1, 50.0, 50.0, 10.0, 5.0),
        ("10+ miles", 1, 100.0, 100.0, 10.01, 9.99),
    ]


def test_payment_type_analysis(silver):
    assert rows(reports.payment_type_analysis(silver)) == [
        ("Unknown", 1, 100.0, 100.0, 10.0, 10.0),
        ("Credit Card", 1, 50.0, 50.0, 8.0, 16.0),
        ("No Charge", 1, 22.0, 22.0, 0.0, 0.0),
        ("Cash", 1, 10.0, 10.0, 0.0, 0.0),
        ("Dispute", 1, 6.0, 6.0, 0.0, 0.0),
        ("Unknown", 1, 4.0, 4.0, 0.0, 0.0),
    ]


def test_hourly_rate_by_zone(silver):
    assert rows(reports.hourly_rate_by_zone(silver, min_trips=1)) == [
        ("Alpha", "North", 2, 30.0, 20.0, 90.0, 4.0),
        ("Gamma", "South", 1, 100.0, 120.0, 50.0, 10.0),
    ]
    assert rows(reports.hourly_rate_by_zone(silver)) == []


def test_underserved_routes(silver):
    assert rows(reports.underserved_routes(silver, min_trips=1)) == [
        ("Gamma", "Alpha", 1, 100.0, 10.0, 10.0, 50.0),
    ]


def test_day_of_week(silver):
    assert rows(reports.day_of_week_analysis(silver)) == [
        ("Sunday", 1, 1, 4.0, 4.0, 0.0, 1.0),
        ("Monday", 2, 3, 66.0, 22.0, 2.67, 4.17),
        ("Saturday", 7, 2, 122.0, 61.0, 5.0, 7.51),
    ]


def test_best_and_worst_hour(silver):
    assert sorted(rows(advice.best_and_worst_hour(silver))) == [
        ("best", 10, 36.67, 14.67, 66.68),
        ("worst", 23, 22.0, 14.67, 66.68),
    ]


def test_hourly_rate_by_route_and_to_borough(silver):
    # Trips of 0, -1 and 121 minutes are left out; two of 30 and 10 minutes earn 50 and 10.
    assert rows(reports.hourly_rate_by_route(silver, min_trips=1)) == [
        ("Alpha", "Beta", 2, 30.0, 20.0, 90.0), ("Gamma", "Alpha", 1, 100.0, 120.0, 50.0)]
    assert rows(reports.hourly_rate_zone_to_borough(silver, min_trips=1)) == [
        ("Alpha", "North", 2, 30.0, 20.0, 90.0), ("Gamma", "North", 1, 100.0, 120.0, 50.0)]


def test_shares_of_all_trips(silver):
    bands = reports.distance_band_share(silver).select("distance_range", "trips", "pct_of_total")
    assert rows(bands) == [("0-1 miles", 2, 33.3), ("1-2 miles", 1, 16.7), ("2-5 miles", 1, 16.7),
                           ("5-10 miles", 1, 16.7), ("10+ miles", 1, 16.7)]
    twice = silver.union(silver.filter("payment_type = 1"))
    # Equal revenue is ordered by payment code, a missing code last.
    assert rows(reports.payment_method_share(twice).select("payment_method", "total_revenue", "pct_of_total")) == [
        ("Credit Card", 100.0, 28.6), ("Unknown", 100.0, 14.3), ("No Charge", 22.0, 14.3), ("Cash", 10.0, 14.3),
        ("Dispute", 6.0, 14.3), ("Unknown", 4.0, 14.3)]


def test_payment_three_way(silver):
    assert rows(reports.payment_three_way(silver).select("payment_method", "total_revenue")) == [
        ("Other", 100.0), ("Credit Card", 50.0), ("Other", 22.0), ("Cash", 10.0), ("Other", 6.0), ("Other", 4.0)]


def test_rare_routes_by_month(silver):
    # Alpha to Beta earns 30 on average, which is not more than 30.
    assert rows(reports.rare_routes_by_month(silver)) == [("2023-01", "Gamma", "Alpha", 1, 100.0, 10.0, 10.0, 50.0)]


def test_zone_scorecard(silver):
    gamma, alpha = ("Gamma", "South", 2, 104.0, 52.0, 5.51, 5.0), ("Alpha", "North", 2, 60.0, 30.0, 6.0, 4.0)
    beta = ("Beta", "North", 1, 22.0, 22.0, 5.0, 0.0)
    assert rows(reports.zone_scorecard(silver, min_trips=1)) == [(*gamma, 50.0), (*alpha, 90.0), (*beta, None)]
    assert rows(reports.zone_scorecard(silver, min_trips=1, rate_limit=1)) == [(*gamma, None), (*alpha, 90.0), (*beta, None)]
    assert rows(reports.zone_scorecard(silver)) == [(*gamma, None), (*alpha, None), (*beta, None)]


def _trips(spark, specs):
    """Silver rows from (pickup_zone, dropoff_zone, minutes, earnings) specs."""
    base = dt.datetime(2023, 1, 2, 9, 0)
    data = [(f"1_{i}", base, base + dt.timedelta(minutes=m), 9, base.date(), pz, dz, "B", "B",
             1.0, 1.0, m, e, 0.0, e, 1) for i, (pz, dz, m, e) in enumerate(specs)]
    return spark.createDataFrame(data, SILVER_SCHEMA)


def test_trip_floor_counts_after_duration_filter(spark):
    specs = [("Z999", "A", 10, 20.0)] * 999 + [("Z1000", "A", 10, 20.0)] * 1000 + [("Z999", "A", 0, 20.0)] * 5
    got = rows(reports.hourly_rate_by_zone(_trips(spark, specs)).select("pickup_zone", "trips"))
    assert got == [("Z1000", 1000)]


def test_volume_band_edges_and_mean_floor(spark):
    specs = ([("R99", "X", 10, 40.0)] * 99 + [("R100", "X", 10, 40.0)] * 100
             + [("R2000", "X", 10, 40.0)] * 2000 + [("R2001", "X", 10, 40.0)] * 2001
             + [("R30", "X", 10, 30.0)] * 100
             + [("R30plus", "X", 10, 30.0)] * 99 + [("R30plus", "X", 10, 30.4)])
    got = {r[0]: r for r in rows(reports.underserved_routes(_trips(spark, specs)))}
    assert set(got) == {"R100", "R2000", "R30plus"}
    assert got["R30plus"][3] == 30.0


def test_top_k_ties_break_by_key(spark):
    specs = [(f"Z{i:02d}", "A", 10, 50.0) for i in range(21)]
    got = [r[0] for r in rows(reports.earnings_by_zone(_trips(spark, specs)))]
    assert got == [f"Z{i:02d}" for i in range(20)]


def test_tip_share_of_zero_total_is_null(spark):
    specs = [("Z", "A", 10, 5.0), ("Z", "A", 10, -5.0)]
    df = _trips(spark, specs).withColumn("tip_amount", F.lit(1.0))
    assert rows(reports.payment_type_analysis(df).select("tip_percentage")) == [(None,)]


def test_empty_trips_give_empty_reports(spark, silver):
    empty = silver.limit(0)
    for name, fn in reports.REPORTS.items():
        assert fn(empty).count() == 0, name
    assert rows(reports.route_volume_distribution(empty)) == [
        ("under", 0, 0, 0), ("within", 0, 0, 0), ("over", 0, 0, 0)]


def test_hot_zone_is_combined_before_the_shuffle(spark):
    # Made-up trips: one pickup zone holds a third of all rows.
    specs = [("Hot", "A", 10, 20.0)] * 3000 + [(f"Z{i}", "A", 10, 20.0) for i in range(6000)]
    df = _trips(spark, specs).repartition(8)
    report = reports.earnings_by_zone(df, limit=3)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
    top = rows(report)
    assert top[0][:3] == ("Hot", "B", 3000)


def test_backtest_tries_advice_on_the_next_month(spark):
    monday, tuesday = dt.date(2023, 1, 2), dt.date(2023, 1, 3)
    # January speaks for nine o'clock, Tuesday and zone B; there is no February.
    rows = [("2023-01", 8, monday, "A", 10.0), ("2023-01", 8, monday, "A", 12.0), ("2023-01", 9, tuesday, "B", 20.0), ("2023-01", 9, tuesday, "B", 20.0),
            ("2023-01", 9, tuesday, "C", 90.0), ("2023-01", 9, tuesday, None, None),
            ("2023-03", 9, monday, "B", 30.0), ("2023-03", 8, monday, "A", 10.0), ("2023-03", 8, monday, "A", float("nan"))]
    trips = spark.createDataFrame(rows, "source_month string, pickup_hour long, pickup_date date, pickup_zone string, total_earnings double")
    found = {tuple(r) for r in advice.backtest_advice(trips, min_zone_trips=2).collect()}
    assert found == {("2023-03", "hour", "9", 1, 30.0, 20.0, 10.0), ("2023-03", "day", "Tuesday", 0, None, 20.0, None), ("2023-03", "zone", "B", 1, 30.0, 20.0, 10.0)}
