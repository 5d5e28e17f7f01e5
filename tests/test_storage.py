"""File scenarios: reruns, several months, schema drift, failed writes, pruning.

Every scenario writes into a fresh folder under the session's checkpoint
folder. Trip files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelens.plans import inputs, reports, stages
from farelens.sources.deliveries import NoMonthlyFiles, bronze_from_files, bronze_trips, read_trip_files
from farelens.sources.schemas import BRONZE_COLUMNS, ZONE_SCHEMA
from farelens.sources.tables import TableStore
from farelens.sources.zones import parse_zone_lines, read_zone_csv


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write_trip_file(folder: str, name: str, int_ids: bool, pickups: list[dt.datetime], extra=False):
    """Write a small monthly trip file in the older (int32) or newer layout."""
    n = len(pickups)
    id_type = pa.int32() if int_ids else pa.int64()
    cols = {
        "VendorID": pa.array([1] * n, id_type),
        "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=12) if p else None for p in pickups],
                                          pa.timestamp("us")),
        "passenger_count": pa.array([1] * n, pa.int64()) if int_ids else pa.array([1.0] * n, pa.float64()),
        "trip_distance": pa.array([2.5] * n, pa.float64()),
        "PULocationID": pa.array([1] * n, id_type),
        "DOLocationID": pa.array([2] * n, id_type),
        "payment_type": pa.array([1] * n, pa.int64()),
        "fare_amount": pa.array([12.0] * n, pa.float64()),
        "tip_amount": pa.array([2.0] * n, pa.float64()),
        "total_amount": pa.array([15.5] * n, pa.float64()),
    }
    if extra:
        cols["Airport_fee"] = pa.array([0.0] * n, pa.float64())
    os.makedirs(local(folder), exist_ok=True)
    pq.write_table(pa.table(cols), f"{local(folder)}/{name}")


def test_several_months_and_schema_drift(spark, scratch):
    data = f"{scratch}/data"
    write_trip_file(data, "yellow_tripdata_2023-01.parquet", True,
                    [dt.datetime(2023, 1, 5, 8), dt.datetime(2023, 1, 31, 23, 59), None])
    write_trip_file(data, "yellow_tripdata_2023-02.parquet", False,
                    [dt.datetime(2023, 2, 1, 7), dt.datetime(2023, 1, 31, 22)], extra=True)
    write_trip_file(data, "other.parquet", False, [dt.datetime(2023, 2, 1, 7)])
    rows = read_trip_files(spark, data)
    bronze = bronze_trips(rows)
    assert bronze.columns == list(BRONZE_COLUMNS)
    got = sorted(((r["source_month"], r["pickup_date"]) for r in bronze.collect()), key=repr)
    assert got == sorted([("2023-01", None), ("2023-01", dt.date(2023, 1, 5)), ("2023-01", dt.date(2023, 1, 31)),
                          ("2023-02", dt.date(2023, 1, 31)), ("2023-02", dt.date(2023, 2, 1))], key=repr)
    assert dict(bronze.dtypes)["VendorID"] == "bigint"
    assert dict(bronze.dtypes)["passenger_count"] == "double"
    direct = bronze_from_files(spark, data)
    assert sorted(map(tuple, direct.collect()), key=repr) == sorted(map(tuple, bronze.collect()), key=repr)


def test_a_trip_file_may_be_a_folder_of_files(spark, scratch):
    data = f"{scratch}/data"
    write_trip_file(data, "yellow_tripdata_2023-01.parquet", True, [dt.datetime(2023, 1, 5, 8)])
    for month in (2, 3):
        for part in range(3):
            write_trip_file(f"{data}/yellow_tripdata_2023-0{month}.parquet", f"part-{part}.parquet", False, [dt.datetime(2023, month, 1 + part, 7)])
    open(f"{local(data)}/yellow_tripdata_2023-02.parquet/_SUCCESS", "w").close()  # the other folder is still being written
    rows = read_trip_files(spark, data).groupBy("source_file", "delivered_at").count().collect()
    assert {r["source_file"]: r["count"] for r in rows} == {"yellow_tripdata_2023-01.parquet": 1, "yellow_tripdata_2023-02.parquet": 3}
    assert len(rows) == 2 and all(r["delivered_at"] for r in rows)


def test_rows_of_a_delivery_stay_where_they_are_read(spark, small_dir):
    rows = inputs.trip_rows(spark, small_dir)
    chosen = [tuple(r) for r in rows.select("source_file", "delivered_at").distinct().orderBy("delivered_at").collect()][1:4:2]
    found = stages.rows_of(rows, chosen)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan
    assert {tuple(r) for r in found.select("source_file", "delivered_at").distinct().collect()} == set(chosen)


def test_no_matching_file_is_an_error(spark, scratch):
    with pytest.raises(NoMonthlyFiles):
        read_trip_files(spark, f"{scratch}/empty")


def test_ingest_rerun_is_idempotent_and_reports_rows(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    rows = inputs.trip_rows(spark, small_dir)
    first = stages.ingest_trips(store, rows)
    before = sorted(map(tuple, stages.read_bronze(store).collect()), key=repr)
    second = stages.ingest_trips(store, rows)
    after = sorted(map(tuple, stages.read_bronze(store).collect()), key=repr)
    assert first.rows_per_file == second.rows_per_file
    assert sum(first.rows_per_file.values()) == len(before)
    assert before == after


def test_failed_write_leaves_previous_table(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    stages.ingest_zones(store, inputs.zone_lines(spark, small_dir))
    before = store.read("zones").count()
    failing = spark.range(10).select(F.assert_true(F.col("id") < 5).alias("x"))
    with pytest.raises(Exception):
        store.replace("zones", failing)
    assert store.read("zones").count() == before


def test_failed_load_leaves_files(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    stages.ingest_trips(store, inputs.trip_rows(spark, small_dir))
    before = stages.read_bronze(store).count()
    name = "yellow_tripdata_2023-01.parquet"
    bad = stages.read_bronze(store).withColumns({"VendorID": F.assert_true(F.lit(False)).cast("bigint"), "source_file": F.lit(name)})
    with pytest.raises(Exception):
        store.replace_files("bronze_trips", bad, [name])
    assert stages.read_bronze(store).count() == before


def test_no_monthly_delivery_leaves_tables_untouched(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    rows = inputs.trip_rows(spark, small_dir)
    stages.ingest_trips(store, rows)
    before = stages.read_bronze(store).count()
    with pytest.raises(NoMonthlyFiles):
        stages.ingest_trips(store, rows.filter(F.col("source_file").startswith("fhv")))
    assert stages.read_bronze(store).count() == before


def test_stages_alone_equal_one_run(spark, small_dir, scratch):
    rows, lines = inputs.trip_rows(spark, small_dir), inputs.zone_lines(spark, small_dir)
    one = TableStore(spark, f"{scratch}/one")
    whole = sorted(map(tuple, stages.run(one, rows, lines).collect()), key=repr)
    alone = TableStore(spark, f"{scratch}/alone")
    stages.ingest_trips(alone, rows)
    stages.ingest_zones(alone, lines)
    stages.clean(alone)
    stages.analyze(alone)
    assert sorted(map(tuple, stages.read_silver(alone).collect()), key=repr) == whole
    assert sorted(map(tuple, inputs.silver(spark, small_dir).collect()), key=repr) == whole
    for name in reports.REPORTS:
        assert alone.exists(f"gold_{name}")


def test_month_replacement_equals_rebuild(spark, odd_dir, scratch):
    store = TableStore(spark, scratch)
    got = stages.replace_months(store, inputs.trip_rows(spark, odd_dir), inputs.zones(spark, odd_dir))
    rebuilt = inputs.silver(spark, odd_dir, keep=("source_month",))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, rebuilt.collect()), key=repr)


def test_stored_silver_prunes_pickup_days(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    stages.run(store, inputs.trip_rows(spark, small_dir), inputs.zone_lines(spark, small_dir))
    trips = stages.silver_between(store, dt.date(2023, 2, 1), dt.date(2023, 2, 3))
    for q in (trips, reports.hourly_rate_by_zone(trips), reports.underserved_routes(trips)):
        plan = q._jdf.queryExecution().executedPlan().toString()
        filters = [line for line in plan.split("PartitionFilters: [")[1:]]
        assert filters and all("pickup_date" in f.split("]")[0] for f in filters)
    days = [r["pickup_date"] for r in trips.collect()]
    assert set(days) == {dt.date(2023, 2, d) for d in (1, 2, 3)}
    whole = inputs.silver(spark, small_dir).filter("pickup_date BETWEEN '2023-02-01' AND '2023-02-03'")
    assert len(days) == whole.count()


def test_zone_lines_parse_like_csv(spark, odd_dir):
    """Python's csv module parses the same lines to the same zones; an empty
    unquoted field is null."""
    import csv
    texts = [r["line"] for r in inputs.zone_lines(spark, odd_dir).orderBy("line_no").collect()][1:]
    want = []
    for text, rec in zip(texts, csv.reader(texts)):
        raw = _split_fields(text)
        want.append((int(rec[0]), *[None if r == "" else v for r, v in zip(raw[1:], rec[1:])]))
    got = [tuple(r) for r in parse_zone_lines(inputs.zone_lines(spark, odd_dir)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _split_fields(line: str) -> list[str]:
    """Raw field texts of a CSV line, quotes kept, to tell empty from quoted-empty."""
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def test_zone_csv_file_reads_the_same(spark, odd_dir, scratch):
    lines = [r["line"] for r in inputs.zone_lines(spark, odd_dir).orderBy("line_no").collect()]
    os.makedirs(local(scratch), exist_ok=True)
    with open(f"{local(scratch)}/taxi_zone_lookup.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    from_file = read_zone_csv(spark, f"{scratch}/taxi_zone_lookup.csv")
    from_lines = parse_zone_lines(inputs.zone_lines(spark, odd_dir))
    assert from_file.schema == ZONE_SCHEMA
    assert sorted(map(tuple, from_file.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)


def test_sql_over_stored_layers(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    stages.run(store, inputs.trip_rows(spark, small_dir), inputs.zone_lines(spark, small_dir))
    got = stages.query(store, "SELECT count(*) AS n FROM clean_trips").first()["n"]
    assert got == inputs.silver(spark, small_dir).count()
    top = stages.query(store, "SELECT pickup_zone FROM gold_earnings_by_zone").count()
    assert top == reports.earnings_by_zone(inputs.silver(spark, small_dir)).count()


def test_invalid_layout_stops_the_load(spark, small_dir, scratch):
    from farelens.sources.deliveries import LayoutError
    store = TableStore(spark, f"{scratch}/store")
    stages.ingest_trips(store, inputs.trip_rows(spark, small_dir))
    before = stages.read_bronze(store).count()
    data = f"{scratch}/bad"
    write_trip_file(data, "yellow_tripdata_2023-07.parquet", False, [dt.datetime(2023, 7, 1, 8)])
    table = pa.Table.from_pandas(pq.read_table(f"{local(data)}/yellow_tripdata_2023-07.parquet").to_pandas()
                                 .astype({"VendorID": str}))
    pq.write_table(table, f"{local(data)}/yellow_tripdata_2023-07.parquet")
    with pytest.raises(LayoutError):
        stages.ingest_trips(store, read_trip_files(spark, data))
    assert stages.read_bronze(store).count() == before


def test_one_stored_partition_per_month_and_day(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    stages.ingest_trips(store, inputs.trip_rows(spark, small_dir))
    folders = set()
    for name, version in store.file_owners("bronze_trips").items():
        month = name[-15:-8]
        month_dir = f"{local(store.table_path('bronze_trips'))}/load={version}/source_file={name}/source_month={month}"
        if os.path.isdir(month_dir):
            folders |= {(month, d) for d in os.listdir(month_dir) if d.startswith("pickup_date=")}
    per_day = stages.bronze_rows_per_day_job(spark, small_dir).count()
    assert len(folders) == per_day


def test_clean_stores_quarantine_beside_silver(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    stages.ingest_trips(store, inputs.trip_rows(spark, small_dir))
    stages.ingest_zones(store, inputs.zone_lines(spark, small_dir))
    stages.clean(store)
    kept = stages.read_silver(store).count()
    rejected = stages.read_quarantine(store)
    assert rejected.count() + inputs.bronze(spark, small_dir).filter(
        "tpep_pickup_datetime is not null and tpep_dropoff_datetime is not null "
        "and trip_distance > 0 and not isnan(trip_distance) and fare_amount > 0 and not isnan(fare_amount)"
    ).count() == stages.read_bronze(store).count()
    assert kept == inputs.silver(spark, small_dir).count()


def test_clean_rewrites_only_changed_files(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    rows = inputs.trip_rows(spark, small_dir)
    stages.ingest_trips(store, rows)
    stages.ingest_zones(store, inputs.zone_lines(spark, small_dir))
    stages.clean(store)
    first = store.file_owners("clean_trips")
    assert stages.stale_files(store) == []
    assert stages.clean(store) == 0
    stages.ingest_trips(store, rows, files=["yellow_tripdata_2023-02.parquet"])
    assert stages.stale_files(store) == ["yellow_tripdata_2023-02.parquet"]
    stages.clean(store)
    second = store.file_owners("clean_trips")
    assert {f for f in first if first[f] != second[f]} == {"yellow_tripdata_2023-02.parquet"}
    assert sorted(map(tuple, stages.read_silver(store).collect()), key=repr) == \
        sorted(map(tuple, inputs.silver(spark, small_dir).collect()), key=repr)


def test_a_second_run_writes_nothing_and_a_changed_rule_everything(spark, scratch, small_dir):
    from farelens.plans import inputs, stages
    from farelens.sources.tables import TableStore
    store, rows, lines = TableStore(spark, scratch), inputs.trip_rows(spark, small_dir), inputs.zone_lines(spark, small_dir)
    first = stages.run(store, rows, lines).count()
    tables = (stages.BRONZE_TABLE, stages.SILVER_TABLE, stages.QUARANTINE_TABLE)
    before = [store.file_owners(t) for t in tables], store.versions(stages.ZONES_TABLE)
    assert stages.run(store, rows, lines).count() == first
    assert ([store.file_owners(t) for t in tables], store.versions(stages.ZONES_TABLE)) == before
    stages.clean(store, passengers=(1, 6))
    assert stages.read_silver(store).count() == inputs.silver(spark, small_dir, passengers=(1, 6)).count() < first


def test_resume_completes_bronze(spark, scratch, small_dir):
    from farelens.plans import inputs, stages
    from farelens.sources.tables import TableStore
    store, rows, log = TableStore(spark, scratch), inputs.trip_rows(spark, small_dir), inputs.load_log(spark, small_dir)
    stages.load_logged(store, rows, log)
    seeded = store.file_owners(stages.BRONZE_TABLE)
    todo = {r["source_file"] for r in stages.resume_ingest(store, rows, log).collect()}
    after = store.file_owners(stages.BRONZE_TABLE)
    assert todo and all(after[m] == v for m, v in seeded.items() if m not in todo)
    full = inputs.bronze(spark, small_dir)
    assert stages.read_bronze(store).exceptAll(full).isEmpty() and stages.read_bronze(store).count() == full.count()


def test_a_monthly_file_without_a_month_is_refused(spark, scratch, small_dir):
    import pytest
    from pyspark.sql import functions as F

    from farelens.plans import inputs, stages
    from farelens.sources.tables import TableStore
    store = TableStore(spark, scratch)
    rows = inputs.trip_rows(spark, small_dir).withColumn("source_file", F.lit("yellow_tripdata_latest.parquet"))
    with pytest.raises(stages.NoMonthInName):
        stages.ingest_trips(store, rows)
    assert not store.file_owners(stages.BRONZE_TABLE)


def test_labels_and_minutes_follow_the_wall_clock(spark):
    from farelens.functions.columns import trip_label, whole_minutes
    # Both times lie in or after the hour that New York skipped on this day.
    trip = spark.sql("SELECT 2 AS v, timestamp_ntz'2023-03-12 02:30:00' AS a, timestamp_ntz'2023-03-12 03:45:00' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert tuple(trip.select(trip_label("v", "a"), whole_minutes("a", "b")).first()) == ("2_20230312023000", 75)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
