"""Load the source tables of a data directory and build the shared layers.

A data directory holds the delivered trip rows in one Parquet table per file
layout (``trip_records`` for the current layout, ``legacy_trips`` for the
older one), the zone lookup file as ``zone_lookup_lines`` and the ingest run
log as ``load_log``. Every job in :mod:`farelens.plans` starts from here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.cleaning import clean_trips
from farelens.sources.deliveries import bronze_trips, read_tagged_tables
from farelens.sources.zones import read_zone_lines

# Tagged trip tables, one per file layout.
TRIP_TABLES = ("trip_records", "legacy_trips")
ZONE_LINES_TABLE = "zone_lookup_lines"
LOAD_LOG_TABLE = "load_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trip_rows(spark: SparkSession, data_dir: str, more: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """All delivered trip rows of every layout, typed, with their tags; ``more`` names further columns to read."""
    return read_tagged_tables(spark, [table_path(data_dir, t) for t in TRIP_TABLES], more)


def trip_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tagged trip tables as stored, keyed by table name."""
    return {t: spark.read.parquet(table_path(data_dir, t)) for t in TRIP_TABLES}


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed zone lookup."""
    return read_zone_lines(spark, table_path(data_dir, ZONE_LINES_TABLE))


def zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, ZONE_LINES_TABLE))


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, LOAD_LOG_TABLE))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips: the latest delivery of every monthly file."""
    return bronze_trips(trip_rows(spark, data_dir))


def silver(spark: SparkSession, data_dir: str,
           passengers: tuple[float, float] | None = None,
           keep: tuple[str, ...] = (),
           pickup_between: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Silver trips computed from the source tables.

    ``pickup_between`` restricts the trips to pickup dates in a closed range
    before cleaning; the condition is stated on the pickup time itself so it
    reaches the Parquet scan as a pushed filter.
    """
    b = bronze(spark, data_dir)
    if pickup_between is not None:
        b = b.filter(pickup_time_between(*pickup_between))
    return clean_trips(b, zones(spark, data_dir), passengers=passengers, keep=keep)


def pickup_time_between(start: dt.date, end: dt.date, column: str = "tpep_pickup_datetime"):
    """Pickup time on a date from ``start`` to ``end`` inclusive."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    lo_ts = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_ts = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return (F.col(column) >= lo_ts) & (F.col(column) < hi_ts)
