"""The daily job: only new files are loaded, stopped runs are completed, replaced rows are removed.

Deliveries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from farelens.plans import inputs, stages
from farelens.sources.tables import TableStore

TABLES = (stages.BRONZE_TABLE, stages.SILVER_TABLE, stages.QUARANTINE_TABLE)


def _delivery(rows, file, name, at):
    """The trips of one sample file as another file's delivery."""
    return rows.filter(F.col("source_file") == file).withColumns({"source_file": F.lit(name), "delivered_at": F.lit(at).cast("timestamp_ntz")})


def test_data_of_earlier_runs_is_not_removed(spark, small_dir, scratch):
    rows = inputs.trip_rows(spark, small_dir)
    name = "yellow_tripdata_2023-02.parquet"
    stages.ingest_trips(TableStore(spark, scratch), rows, files=[name])
    store = TableStore(spark, scratch)  # another run on the same tables
    stages.ingest_trips(store, rows, files=[name])
    assert store.remove_replaced(stages.BRONZE_TABLE) == []
    stages.ingest_trips(store, rows, files=[name])
    assert len(store.remove_replaced(stages.BRONZE_TABLE)) == 1
    assert stages.read_bronze(store).count() > 0
