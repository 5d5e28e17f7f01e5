"""Plan checks and laws that hold over whole samples.

Plans: the zone joins are broadcast (trips are not shuffled to join), date
filters reach the Parquet scan, only needed columns are read, and no Python
evaluation runs in any job.
"""

from __future__ import annotations

import datetime as dt

import pytest

from farelens.plans import advice, inputs, jobs, reports, stages
from farelens.sources.tables import TableStore


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_trips_joins_zones_by_broadcast(spark, small_dir):
    plan = plan_of(inputs.silver(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_date_range_is_pushed_to_the_scan(spark, small_dir):
    df = inputs.silver(spark, small_dir, pickup_between=(dt.date(2023, 2, 1), dt.date(2023, 2, 28)))
    plan = plan_of(df)
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(reports.earnings_by_hour(inputs.silver(spark, small_dir)))
    assert "RatecodeID" not in plan and "store_and_fwd_flag" not in plan


@pytest.mark.parametrize("name", [n for n in dir(jobs) if n.endswith("_job")])
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_trip_counts_sum_to_silver(spark, odd_dir):
    silver = inputs.silver(spark, odd_dir).cache()
    n = silver.count()
    for fn in (reports.earnings_by_hour, reports.trip_distance_analysis, reports.payment_type_analysis,
               reports.day_of_week_analysis, reports.daily_earnings, reports.earnings_by_borough,
               reports.monthly_earnings_trend, reports.earnings_by_weekday_hour):
        assert sum(r["trips"] for r in fn(silver).collect()) == n, fn.__name__
    assert sum(r["n_rows"] for r in reports.duration_class_counts(silver).collect()) == n
    shares = [r["pct_of_total"] for r in reports.distance_band_share(silver).collect()]
    assert abs(sum(shares) - 100) <= 0.05 * len(shares)
    silver.unpersist()


def test_inventory_rows_of_current_files_equal_bronze(spark, odd_dir):
    inv = jobs.monthly_file_inventory_job(spark, odd_dir).collect()
    assert sum(r["rows"] for r in inv if r["is_current"]) == inputs.bronze(spark, odd_dir).count()


def test_corrections_balance(spark, odd_dir):
    for r in jobs.corrected_month_changes_job(spark, odd_dir).collect():
        assert r["rows_after"] == r["rows_before"] - r["removed"] + r["added"]


def test_approx_distinct_within_bound(spark, small_dir):
    silver = inputs.silver(spark, small_dir)
    exact = {r[0]: r[1] for r in silver.filter("trip_id is not null")
             .selectExpr("date_format(pickup_date, 'yyyy-MM') m", "trip_id").distinct()
             .groupBy("m").count().collect()}
    for r in reports.approx_distinct_trip_ids_by_month(silver).collect():
        assert abs(r["distinct_trip_ids"] - exact.get(r["pickup_month"], 0)) <= 0.05 * exact.get(r["pickup_month"], 0)


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    silver = inputs.silver(spark, small_dir).filter("trip_duration_minutes between 1 and 120")
    by_hour = {}
    for r in silver.select("pickup_hour", "trip_duration_minutes").collect():
        by_hour.setdefault(r[0], []).append(r[1])
    for r in reports.approx_duration_quantiles_by_hour(silver).collect():
        values = sorted(by_hour[r["pickup_hour"]])
        n = len(values)
        for q, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            target = -(-int(q * n * 1000) // 1000)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_headline_has_one_line_per_topic_with_rows(spark, request, sample):
    silver = inputs.silver(spark, request.getfixturevalue(sample))
    topics = sorted(r["topic"] for r in advice.headline_advice(silver).collect())
    want = ["hour", "day", "payment", "distance", "zone"]
    if reports.hourly_rate_by_route(silver).count():
        want.append("route")
    assert topics == sorted(want)


def test_repartitioning_changes_no_report(spark, odd_dir):
    from compare import normalize
    silver = inputs.silver(spark, odd_dir)
    spread = silver.repartition(7, "trip_id")
    for name, fn in reports.REPORTS.items():
        assert normalize(fn(silver).collect()) == normalize(fn(spread).collect()), name


def test_consecutive_date_ranges_unite_to_the_span(spark, small_dir, scratch):
    from compare import normalize
    d = dt.date
    store = TableStore(spark, scratch)
    stages.run(store, inputs.trip_rows(spark, small_dir), inputs.zone_lines(spark, small_dir))
    whole = stages.silver_between(store, d(2023, 1, 1), d(2023, 2, 28))
    parts = (stages.silver_between(store, d(2023, 1, 1), d(2023, 1, 31))
             .unionByName(stages.silver_between(store, d(2023, 2, 1), d(2023, 2, 28))))
    assert normalize(whole.collect()) == normalize(parts.collect())
    assert stages.silver_between(store, d(2023, 2, 1), d(2023, 1, 1)).count() == 0


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_one_pass_analyze_equals_each_report_alone(spark, request, sample):
    from compare import normalize
    silver = inputs.silver(spark, request.getfixturevalue(sample))
    shared = reports.analyze(silver)
    assert set(shared) == set(reports.REPORTS)
    for name, fn in reports.REPORTS.items():
        alone = fn(silver)
        assert shared[name].columns == alone.columns, name
        assert [tuple(r) for r in shared[name].collect()] == [tuple(r) for r in alone.collect()], name


def test_join_falls_back_beyond_broadcast_bound(spark, small_dir, monkeypatch):
    """Above the row bound the zones are joined by shuffle, with the same rows."""
    from compare import normalize
    from farelens.operators import broadcast, cleaning
    bronze, zones = inputs.bronze(spark, small_dir), inputs.zones(spark, small_dir)
    small = cleaning.clean_trips(bronze, zones)
    monkeypatch.setattr(cleaning, "bounded_broadcast",
                        lambda df: broadcast.bounded_broadcast(df, max_rows=10))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = cleaning.clean_trips(bronze, zones)
        plan = plan_of(big)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert normalize(big.collect()) == normalize(small.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
