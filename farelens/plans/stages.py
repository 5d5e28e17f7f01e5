"""The stored pipeline: ingest, clean and analyze, each runnable alone.

Stages share nothing but the tables in a :class:`TableStore`:

* ``ingest_trips`` writes bronze trips, a delivered file at a time;
* ``ingest_zones`` writes the zone lookup;
* ``clean`` reads bronze and zones and writes silver, partitioned by pickup day;
* ``analyze`` reads silver and writes the seven reports as gold tables.

``run`` runs them in order and stops at the first failure; tables written by
earlier stages stay as they are. Every write replaces its table (or files)
all-or-nothing, so a rerun over the same input yields the same tables.
``run_day`` is the daily job: it does only what newly arrived files call for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.columns import MONTHLY_FILE_GLOB, month_in_name
from farelens.operators.cleaning import clean_trips, rejected_trips
from farelens.plans import inputs, reports
from farelens.plans.diagnostics import bronze_rows_per_day, deliveries_to_load
from farelens.sources.deliveries import (
    NoMonthlyFiles,
    listed_deliveries,
    ranked_deliveries,
    with_bronze_columns,
)
from farelens.sources.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_MONTH_SCHEMA, SOURCE_FILE, ZONE_SCHEMA
from farelens.sources.tables import TableStore, new_version, shared_root
from farelens.sources.zones import parse_zone_lines

BRONZE_TABLE = "bronze_trips"
ZONES_TABLE = "zones"
SILVER_TABLE = "clean_trips"
LOAD_RUNS_TABLE = "load_runs"
QUARANTINE_TABLE = "rejected_trips"
TOTALS_TABLE = "report_totals"
CLEAN_RULE_TABLE = "clean_rule"

# Days that the date-range jobs cover unless told otherwise.
FIRST_DAY, LAST_DAY = dt.date(2023, 1, 1), dt.date(2023, 3, 31)

REJECTED_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("reason", T.StringType())])


@dataclass
class IngestReport:
    """Rows written per delivered file by one ingest."""
    rows_per_file: dict[str, int] = field(default_factory=dict)


class NoMonthInName(ValueError):
    """Raised when a file to load matches the monthly pattern but names no month."""


def rows_of(rows: DataFrame, deliveries: list[tuple]) -> DataFrame:
    """Rows of the given ``(source_file, delivered_at)`` deliveries.

    The list is short and is broadcast: a shuffle by delivery would bring all rows of one
    to a single task. The time range reaches the Parquet scan.
    """
    first, last = (F.lit(str(pick(at for _, at in deliveries))).cast("timestamp_ntz") for pick in (min, max))
    chosen = listed_deliveries(rows.sparkSession, deliveries)
    return rows.filter(F.col("delivered_at").between(first, last)).join(F.broadcast(chosen), ["source_file", "delivered_at"], "left_semi")


def _load(store: TableStore, rows: DataFrame, deliveries: list[tuple]) -> IngestReport:
    """Replace the files of the given ``(source_file, delivered_at)`` deliveries in bronze."""
    if nameless := sorted(name for name, _ in deliveries if not month_in_name(name)):
        raise NoMonthInName(f"no YYYY-MM in the file names {', '.join(nameless)}")
    files = {name: str(at) for name, at in deliveries}
    store.replace_files(BRONZE_TABLE, with_bronze_columns(rows_of(rows, deliveries), keep=("source_file",)), files)
    # The written load is counted from its files' footers; the input is not read again.
    counts = count_per_file(store, BRONZE_TABLE, BRONZE_SCHEMA, files)
    report = IngestReport({name: counts.get(name, 0) for name in files})
    record_run(store, [(name, at, "succeeded", report.rows_per_file[name]) for name, at in deliveries])
    return report


def count_per_file(store: TableStore, table: str, schema: T.StructType, files: Iterable[str]) -> dict[str, int]:
    """Stored rows of some files; files without rows have no entry."""
    stored = store.read_files(table, T.StructType([*schema.fields, SOURCE_FILE]), files)
    return {r["source_file"]: r["count"] for r in stored.groupBy("source_file").count().collect()}


def ingest_trips(store: TableStore, rows: DataFrame, pattern: str = MONTHLY_FILE_GLOB,
                 files: list[str] | None = None, only_new: bool = False, deliveries: DataFrame | None = None) -> IngestReport:
    """Load the latest delivery of every monthly file into bronze.

    ``rows`` are tagged delivery rows (see :mod:`farelens.sources.deliveries`).
    ``files`` limits the load to some of them. With ``only_new``, deliveries that this store has loaded are skipped.
    ``deliveries`` may list the ``source_file`` and ``delivered_at`` of all rows; otherwise the rows are scanned for them.
    Raises :class:`NoMonthlyFiles` when no file matches, and
    :class:`NoMonthInName` when a matching file names no month, before writing
    anything. Each file loaded replaces its own earlier rows, so several files
    may belong to one month.
    """
    latest = [(d["source_file"], d["delivered_at"]) for d in
              ranked_deliveries(rows if deliveries is None else deliveries, pattern).filter("newest_rank = 1").orderBy("source_file").collect()
              if files is None or d["source_file"] in files]
    if not latest:
        raise NoMonthlyFiles(f"no delivered file matches {pattern}")
    if only_new:
        stored = store.file_deliveries(BRONZE_TABLE)
        latest = [(name, at) for name, at in latest if stored.get(name) != str(at)]
    return _load(store, rows, latest) if latest else IngestReport()


def ingest_zones(store: TableStore, zone_lines: DataFrame) -> int:
    """Parse the zone CSV lines into the stored zones; returns rows written, 0 if nothing changed."""
    return store_zones(store, parse_zone_lines(zone_lines))


def store_zones(store: TableStore, zones: DataFrame) -> int:
    """Replace the stored zones, unless they are the same; returns rows written."""
    if store.exists(ZONES_TABLE):
        old = read_zones(store)
        new = zones.select(old.columns)
        if new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty():
            return 0
    store.replace(ZONES_TABLE, zones)
    return read_zones(store).count()


def read_bronze(store: TableStore) -> DataFrame:
    return store.read_files(BRONZE_TABLE, BRONZE_SCHEMA)


def read_zones(store: TableStore) -> DataFrame:
    return store.read(ZONES_TABLE, ZONE_SCHEMA)


def read_silver(store: TableStore, with_month: bool = False) -> DataFrame:
    df = store.read_files(SILVER_TABLE, SILVER_MONTH_SCHEMA)
    return df if with_month else df.select(*SILVER_COLUMNS)


def stale_files(store: TableStore) -> list[str]:
    """Files whose silver or quarantine is older than their bronze load or the zone table.

    Versions are clock-ordered, so a file needs cleaning when its bronze
    load, or the current zone table, was written after either was. A run that
    stopped between the two writes is thus made good by the next.
    """
    bronze = store.file_owners(BRONZE_TABLE)
    silver, rejected = store.file_owners(SILVER_TABLE), store.file_owners(QUARANTINE_TABLE)
    zones = store.versions(ZONES_TABLE)
    zones_version = zones[-1] if zones else ""
    return sorted(f for f, v in bronze.items() if min(silver.get(f, ""), rejected.get(f, "")) < max(v, zones_version))


def clean(store: TableStore, passengers: tuple[float, float] | None = None,
          rebuild: bool = False) -> int:
    """Clean stored bronze into silver; returns rows written.

    Only files whose bronze or zones changed since their silver was written
    are cleaned, so a run after one corrected delivery rewrites one file. With
    ``rebuild``, or another rider rule than last time, all of them are. The bronze rows the cleaning drops go to a
    quarantine table beside silver, each with the first rule it fails.
    """
    rule = str(passengers)
    known = store.read(CLEAN_RULE_TABLE).first()["rule"] if store.exists(CLEAN_RULE_TABLE) else None
    owners = store.file_owners(BRONZE_TABLE)
    files = sorted(owners) if rebuild or rule != known else stale_files(store)
    if not files:
        return 0
    bronze = store.read_files(BRONZE_TABLE, T.StructType([*BRONZE_SCHEMA.fields, SOURCE_FILE]), files)
    silver = clean_trips(bronze, read_zones(store), passengers=passengers, keep=("source_month", "source_file"))
    store.replace_files(SILVER_TABLE, silver, files)
    # Rejected rows are few; one folder per file keeps its files large.
    store.replace_files(QUARANTINE_TABLE, rejected_trips(bronze, keep=("source_file",)), files, partition_by=())
    if rule != known:
        store.replace(CLEAN_RULE_TABLE, store.spark.createDataFrame([(rule,)], "rule string"))
    return store.read_files(SILVER_TABLE, SILVER_MONTH_SCHEMA, files).count()


def read_quarantine(store: TableStore) -> DataFrame:
    """Bronze rows the cleaning dropped, with the first rule each fails."""
    return store.read_files(QUARANTINE_TABLE, REJECTED_SCHEMA)


def analyze(store: TableStore) -> dict[str, DataFrame]:
    """Compute the seven reports from stored silver and store each as a gold table.

    The totals behind the reports are stored for each file, so only files whose silver is
    newer than their totals are read.
    """
    silver, known = store.file_owners(SILVER_TABLE), store.file_owners(TOTALS_TABLE)
    changed = sorted(f for f, v in silver.items() if known.get(f, "") < v)
    totals = reports.report_totals(store.read_files(SILVER_TABLE, T.StructType([*SILVER_MONTH_SCHEMA.fields, SOURCE_FILE]), changed), by=["source_file"])
    if changed:
        store.replace_files(TOTALS_TABLE, totals, changed, partition_by=())
    out = {}
    for name, df in reports.reports_of(store.read_files(TOTALS_TABLE, totals.schema)).items():
        store.replace(f"gold_{name}", df)
        out[name] = store.read(f"gold_{name}")
    return out


def run(store: TableStore, rows: DataFrame, zone_lines: DataFrame) -> DataFrame:
    """Ingest, clean and analyze in order; returns the stored silver trips.

    A repeated run loads only deliveries that are new to the store and cleans
    only the files that they, or changed zones, touch.
    """
    ingest_trips(store, rows, only_new=True)
    ingest_zones(store, zone_lines)
    clean(store)
    analyze(store)
    return read_silver(store)


def replace_months(store: TableStore, rows: DataFrame, zones: DataFrame,
                   pattern: str = MONTHLY_FILE_GLOB) -> DataFrame:
    """Build silver from the first delivery of every monthly file, then apply
    each later delivery in arrival order, replacing only that file's trips.

    Returns silver with ``source_month``. The result equals a full rebuild
    from the latest deliveries, while each refresh rewrites only the files
    delivered again. The deliveries are listed once, whatever their number.
    """
    catalog = ranked_deliveries(rows, pattern).collect()  # one row for each delivery of a monthly file
    if not catalog:
        raise NoMonthlyFiles(f"no delivered file matches {pattern}")
    for rank in range(1, max(d["arrival_rank"] for d in catalog) + 1):
        deliveries = [(d["source_file"], d["delivered_at"]) for d in catalog if d["arrival_rank"] == rank]
        delivered = with_bronze_columns(rows_of(rows, deliveries), keep=("source_file",))
        silver = clean_trips(delivered, zones, keep=("source_month", "source_file"))
        store.replace_files(SILVER_TABLE, silver, [name for name, _ in deliveries])
    return read_silver(store, with_month=True)


def register_layers(store: TableStore) -> list[str]:
    """Register the stored layers as temporary views for SQL.

    Views: ``raw_trips`` (bronze), ``zones``, ``clean_trips`` (silver) and
    ``gold_<report>`` for each stored report. Returns the names registered.
    """
    names = []
    present = {
        "raw_trips": (bool(store.file_owners(BRONZE_TABLE)), read_bronze),
        "zones": (store.exists(ZONES_TABLE), read_zones),
        "clean_trips": (bool(store.file_owners(SILVER_TABLE)), read_silver),
    }
    for view, (stored, reader) in present.items():
        if stored:
            reader(store).createOrReplaceTempView(view)
            names.append(view)
    for name in reports.REPORTS:
        if store.exists(f"gold_{name}"):
            store.read(f"gold_{name}").createOrReplaceTempView(f"gold_{name}")
            names.append(f"gold_{name}")
    return names


def table_sizes(store: TableStore) -> DataFrame:
    """``layer, table_name, n_rows`` of every stored table; an empty report has its row too."""
    sizes = None
    for name in register_layers(store):
        layer = "gold" if name.startswith("gold_") else "silver" if name == "clean_trips" else "bronze"
        rows = store.spark.table(name).agg(F.count("*").alias("n_rows"))
        row = rows.select(F.lit(layer).alias("layer"), F.lit(name.removeprefix("gold_")).alias("table_name"), "n_rows")
        sizes = row if sizes is None else sizes.union(row)
    return sizes if sizes is not None else store.spark.createDataFrame([], "layer string, table_name string, n_rows bigint")


def query(store: TableStore, text: str) -> DataFrame:
    """Run SQL over the stored layers (see :func:`register_layers`)."""
    register_layers(store)
    return store.spark.sql(text)


def record_run(store: TableStore, run_rows: list[tuple]) -> None:
    """Append outcomes to the run log table kept beside the tables."""
    spark = store.spark
    schema = "source_file string, delivered_at timestamp_ntz, status string, rows_written bigint"
    df = spark.createDataFrame(run_rows, schema)
    if store.exists(LOAD_RUNS_TABLE):
        df = store.read(LOAD_RUNS_TABLE).unionByName(df)
    store.replace(LOAD_RUNS_TABLE, df)


def resume_ingest(store: TableStore, rows: DataFrame, log: DataFrame,
                  pattern: str = MONTHLY_FILE_GLOB) -> DataFrame:
    """Load only the latest monthly deliveries that no earlier run loaded.

    Files already loaded are left untouched. Each outcome is recorded in the
    run log table. Returns the deliveries that were loaded.
    """
    todo = deliveries_to_load(rows, log, pattern).collect()
    deliveries = [(d["source_file"], d["delivered_at"]) for d in todo]
    if deliveries:
        try:
            _load(store, rows, deliveries)
        except Exception:
            record_run(store, [(name, at, "failed", None) for name, at in deliveries])
            raise
    return store.spark.createDataFrame(
        [(d["source_file"], d["source_month"], d["delivered_at"], d["rows"]) for d in todo],
        "source_file string, source_month string, delivered_at timestamp_ntz, rows bigint")


def load_logged(store: TableStore, rows: DataFrame, log: DataFrame, pattern: str = MONTHLY_FILE_GLOB) -> IngestReport:
    """Bring bronze to where the run log says that earlier runs left it: the newest delivery loaded of each file."""
    loaded = log.filter("status = 'succeeded'").select("source_file", "delivered_at").distinct()
    newest = (ranked_deliveries(rows, pattern).join(loaded, ["source_file", "delivered_at"], "left_semi")
              .groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at")).orderBy("source_file").collect())
    return _load(store, rows, [tuple(d) for d in newest]) if newest else IngestReport()


# --- jobs of (spark, data_dir) that store their layers ------------------------

def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, shared_root(spark, name, new_version()))


def ingest_monthly_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every monthly file into a fresh bronze table and read it back."""
    store = _store(spark, "ingest")
    ingest_trips(store, inputs.trip_rows(spark, data_dir))
    return read_bronze(store)


def ingest_zone_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parsed zone lookup in a fresh table and read it back."""
    store = _store(spark, "zones")
    ingest_zones(store, inputs.zone_lines(spark, data_dir))
    return read_zones(store)


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then store silver partitioned by pickup day, and read it back."""
    store = _store(spark, "clean")
    ingest_trips(store, inputs.trip_rows(spark, data_dir))
    ingest_zones(store, inputs.zone_lines(spark, data_dir))
    clean(store)
    return read_silver(store)


def run_earnings_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage into a fresh store; returns the stored silver."""
    store = _store(spark, "run")
    return run(store, inputs.trip_rows(spark, data_dir), inputs.zone_lines(spark, data_dir))


def replace_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from first deliveries, then apply corrections month by month."""
    store = _store(spark, "replace")
    return replace_months(store, inputs.trip_rows(spark, data_dir), inputs.zones(spark, data_dir))


def resume_ingest_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries no earlier run loaded, record outcomes, list them."""
    store = _store(spark, "resume")
    rows, log = inputs.trip_rows(spark, data_dir), inputs.load_log(spark, data_dir)
    load_logged(store, rows, log)
    return resume_ingest(store, rows, log)


def rejected_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean into a fresh store; returns the quarantine table."""
    store = _store(spark, "quarantine")
    ingest_trips(store, inputs.trip_rows(spark, data_dir))
    ingest_zones(store, inputs.zone_lines(spark, data_dir))
    clean(store)
    return read_quarantine(store).select(*REJECTED_SCHEMA.fieldNames())


def bronze_rows_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a fresh store; returns the rows of each stored partition."""
    store = _store(spark, "partitions")
    ingest_trips(store, inputs.trip_rows(spark, data_dir))
    return bronze_rows_per_day(read_bronze(store))


def _cleaned_store(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    store = _store(spark, name)
    ingest_trips(store, inputs.trip_rows(spark, data_dir))
    ingest_zones(store, inputs.zone_lines(spark, data_dir))
    clean(store)
    return store


def silver_between(store: TableStore, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Stored silver trips picked up from ``start`` to ``end``; only the partitions of these days are read."""
    return reports.between_dates(read_silver(store), start, end)


def trips_between_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of a range of days."""
    return silver_between(_cleaned_store(spark, data_dir, "dates"))


def hourly_rate_by_zone_for_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rate by pickup zone over a range of days."""
    return reports.hourly_rate_by_zone(silver_between(_cleaned_store(spark, data_dir, "dates")))


def underserved_routes_for_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-paid routes with few trips over a range of days."""
    return reports.underserved_routes(silver_between(_cleaned_store(spark, data_dir, "dates")))


#: How service zones compare: pickups in bronze and silver, and mean earnings.
SERVICE_ZONES_SQL = """
WITH names AS (SELECT DISTINCT service_zone, Zone, Borough FROM zones WHERE service_zone IS NOT NULL),
     codes AS (SELECT DISTINCT service_zone, LocationID FROM zones WHERE service_zone IS NOT NULL),
     raw AS (SELECT service_zone, count(*) AS n FROM raw_trips JOIN codes ON PULocationID = LocationID GROUP BY service_zone),
     clean AS (SELECT service_zone, count(*) AS n, avg(total_earnings) AS mean
               FROM clean_trips JOIN names ON pickup_zone = Zone AND pickup_borough <=> Borough GROUP BY service_zone)
SELECT s.service_zone, coalesce(raw.n, 0) AS raw_pickups, coalesce(clean.n, 0) AS clean_pickups,
       coalesce(CAST(round(try_cast(clean.mean AS DECIMAL(38, 10)), 2) AS DOUBLE), clean.mean) AS avg_earnings
FROM (SELECT DISTINCT service_zone FROM names) s
LEFT JOIN raw ON raw.service_zone = s.service_zone
LEFT JOIN clean ON clean.service_zone = s.service_zone"""


def sql_over_stored_layers_job(spark: SparkSession, data_dir: str, text: str = SERVICE_ZONES_SQL) -> DataFrame:
    """Answer SQL over stored ``raw_trips``, ``zones`` and ``clean_trips``; by default, compare the service zones."""
    return query(_cleaned_store(spark, data_dir, "sql"), text)
