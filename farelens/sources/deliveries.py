"""Delivered trip files: from raw rows to the typed bronze table.

A *delivery* is one arrival of one file: all rows sharing ``source_file`` and
``delivered_at``. A file may be delivered again as a correction; the latest
delivery of each monthly file is the one that counts.

Two inputs produce the same delivery rows:

* tables whose rows are already tagged with ``source_file`` and
  ``delivered_at`` (one table per file layout), via :func:`tagged_rows`;
* a directory of Parquet files, via :func:`read_trip_files`, which takes the
  tags from each file's name and modification time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.columns import MONTHLY_FILE_GLOB, glob_to_regex, is_monthly_file, month_of_file
from farelens.operators.broadcast import collect_bounded
from farelens.sources.schemas import BRONZE_COLUMNS, DELIVERY_COLUMNS, TRIP_INPUT_TYPES


class NoMonthlyFiles(RuntimeError):
    """Raised when no delivered file matches the monthly name pattern."""


def _resolve(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name``, compared without regard to case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


class LayoutError(ValueError):
    """Raised when a file layout lacks a trip column or holds it in a type
    that does not convert to the bronze type without loss."""


# Found type -> bronze type conversions that lose nothing.
WIDENINGS = {("int", "bigint"), ("int", "double"), ("bigint", "double")}


def layout_status(found_type: str | None, bronze_type: str) -> str:
    """``ok``, ``widen``, ``missing`` or ``invalid`` for one column."""
    if found_type is None:
        return "missing"
    if found_type == bronze_type:
        return "ok"
    if (found_type, bronze_type) in WIDENINGS:
        return "widen"
    return "invalid"


def check_layout(schema, types: Mapping[str, T.DataType] = TRIP_INPUT_TYPES) -> None:
    """Raise :class:`LayoutError` when a trip column is missing or invalid."""
    found = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    bad = []
    for name, dtype in types.items():
        status = layout_status(found.get(name.lower()), dtype.simpleString())
        if status in ("missing", "invalid"):
            bad.append(f"{name} ({status}: {found.get(name.lower())})")
    if bad:
        raise LayoutError("file layout cannot be loaded: " + ", ".join(bad))


def cast_to_trip_layout(df: DataFrame, more: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Select the delivery tags and trip columns, cast to the bronze types.

    Columns are found without regard to case, so older layouts (``int`` ids,
    ``bigint`` passenger counts, differently cased fee columns) all land on one
    schema. The layout is checked first (see :func:`check_layout`), so a load
    stops before writing anything. ``more`` names further columns to read with
    their types; all others are dropped here, before any shuffle.
    """
    types = {**TRIP_INPUT_TYPES, **(more or {})}
    check_layout(df.schema, types)
    cols = [F.col(c).cast("string" if c == "source_file" else "timestamp_ntz").alias(c)
            for c in DELIVERY_COLUMNS]
    for name, dtype in types.items():
        cols.append(F.col(_resolve(df, name)).cast(dtype).alias(name))
    return df.select(*cols)


def tagged_rows(*tables: DataFrame, more: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Union tagged trip tables of any layout into one typed frame."""
    casted = [cast_to_trip_layout(t, more) for t in tables]
    out = casted[0]
    for t in casted[1:]:
        out = out.unionByName(t)
    return out


def read_tagged_tables(spark: SparkSession, paths: list[str], more: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Read tagged trip tables, one Parquet path per file layout; ``more`` as in :func:`cast_to_trip_layout`."""
    return tagged_rows(*[spark.read.parquet(p) for p in paths], more=more)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _marker(fs, path):
    """The status of the marker that ends the writing of a folder, or None."""
    return next((s for s in fs.listStatus(path) if s.getPath().getName() == "_SUCCESS"), None)


def list_matching_files(spark: SparkSession, data_dir: str,
                        pattern: str = MONTHLY_FILE_GLOB) -> list[str]:
    """Files directly under ``data_dir`` whose names match ``pattern``, in name order.

    A large file may be a folder of that name with several Parquet files, as Spark writes
    it; it counts once its ``_SUCCESS`` marker is there.
    """
    fs, hdir = _hadoop_fs(spark, data_dir)
    if not fs.exists(hdir):
        return []
    regex = glob_to_regex(pattern)
    names = []
    for status in fs.listStatus(hdir):
        if re.match(regex, status.getPath().getName()) and (status.isFile() or _marker(fs, status.getPath())):
            names.append(status.getPath().toString())
    return sorted(names, key=lambda p: p.rsplit("/", 1)[-1])


def read_trip_files(spark: SparkSession, data_dir: str,
                    pattern: str = MONTHLY_FILE_GLOB) -> DataFrame:
    """Read the monthly Parquet files of a directory as tagged delivery rows.

    Files are grouped by their own schema and each group is scanned once and
    cast to the bronze types, so layouts that differ in numeric types can be
    combined (a merged-schema read would reject them). ``source_file`` is the
    file's name and ``delivered_at`` its modification time; for a folder of files, the
    folder's name and the time of its ``_SUCCESS`` marker.

    Raises :class:`NoMonthlyFiles` when nothing matches.
    """
    files = list_matching_files(spark, data_dir, pattern)
    if not files:
        raise NoMonthlyFiles(f"no file matching {pattern} under {data_dir}")
    groups: dict[str, list[str]] = defaultdict(list)
    frames = []
    fs, root = _hadoop_fs(spark, data_dir)
    for f in files:
        path = root.suffix("/" + f.rsplit("/", 1)[-1])
        if fs.getFileStatus(path).isFile():
            groups[spark.read.parquet(f).schema.simpleString()].append(f)
        else:
            written = F.timestamp_millis(F.lit(_marker(fs, path).getModificationTime())).cast("timestamp_ntz")
            frames.append(cast_to_trip_layout(spark.read.parquet(f).withColumns({"source_file": F.lit(path.getName()), "delivered_at": written})))
    for paths in groups.values():
        raw = spark.read.parquet(*paths)
        tagged = raw.select(
            "*",
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        )
        frames.append(cast_to_trip_layout(tagged))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def monthly_rows(rows: DataFrame, pattern: str = MONTHLY_FILE_GLOB) -> DataFrame:
    """Only rows of files that follow the monthly naming pattern."""
    return rows.filter(is_monthly_file("source_file", pattern))


def delivery_list(rows: DataFrame) -> DataFrame:
    """Distinct deliveries ``(source_file, delivered_at)``; a small table."""
    return rows.select(*DELIVERY_COLUMNS).distinct()


def listed_deliveries(spark: SparkSession, deliveries: list[tuple]) -> DataFrame:
    """The given ``(source_file, delivered_at)`` deliveries as a local relation, which no job has to compute."""
    names, times = [name for name, _ in deliveries], [at for _, at in deliveries]
    table = pa.table({"source_file": pa.array(names, pa.string()), "delivered_at": pa.array(times, pa.timestamp("us"))})
    return spark.createDataFrame(table, T.StructType([T.StructField("source_file", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType())]))


def ranked_deliveries(rows: DataFrame, pattern: str = MONTHLY_FILE_GLOB) -> DataFrame:
    """Every monthly delivery with its rank among the file's deliveries.

    ``newest_rank`` is 1 for the latest delivery of the file and
    ``arrival_rank`` is 1 for the earliest. The table has one row per
    delivery, so the window runs over file metadata, never over trip rows.
    """
    d = delivery_list(monthly_rows(rows, pattern))
    by_file = Window.partitionBy("source_file")
    return (d.withColumn("newest_rank", F.row_number().over(by_file.orderBy(F.desc("delivered_at"))))
             .withColumn("arrival_rank", F.row_number().over(by_file.orderBy("delivered_at"))))


def latest_delivery_rows(rows: DataFrame, pattern: str = MONTHLY_FILE_GLOB) -> DataFrame:
    """Rows of the latest delivery of each monthly file; others are dropped.

    The latest delivery per file is found on the small delivery list, checked
    for size and broadcast, then used as a semi-join filter: trip rows are
    never shuffled to pick a delivery.

    Raises :class:`NoMonthlyFiles` when no delivered file is monthly.
    """
    latest = (monthly_rows(rows, pattern).groupBy("source_file")
              .agg(F.max("delivered_at").alias("delivered_at")))
    found = collect_bounded(latest)
    if found is None:
        return rows.join(latest, list(DELIVERY_COLUMNS), "left_semi")
    if not found:
        raise NoMonthlyFiles(f"no delivered file matches {pattern}")
    small = F.broadcast(listed_deliveries(rows.sparkSession, found))
    return rows.join(small, list(DELIVERY_COLUMNS), "left_semi")


def with_bronze_columns(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``source_month`` and ``pickup_date`` and order the bronze columns; ``keep`` names further columns to carry along."""
    out = rows.withColumn("source_month", month_of_file("source_file")) \
              .withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    return out.select(*BRONZE_COLUMNS, *keep)


def bronze_from_files(spark: SparkSession, data_dir: str, pattern: str = MONTHLY_FILE_GLOB) -> DataFrame:
    """Bronze trips read straight from a folder of monthly Parquet files.

    A folder holds each file name once, so every file is the latest delivery
    of its name and no delivery has to be picked: the rows need no scan of
    their tags and no join.
    """
    return with_bronze_columns(read_trip_files(spark, data_dir, pattern))


def bronze_trips(rows: DataFrame, pattern: str = MONTHLY_FILE_GLOB) -> DataFrame:
    """The bronze trips: every row of the latest delivery of each monthly file.

    Nothing is filtered or altered; exact repeats stay. ``source_month`` is the
    month in the file name even when the pickup lies in another month.
    """
    return with_bronze_columns(latest_delivery_rows(rows, pattern))
