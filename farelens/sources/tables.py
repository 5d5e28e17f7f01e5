"""Stored tables with all-or-nothing replacement, on any Hadoop file system.

Layout under a root folder::

    <root>/<table>/v=<version>/...                 whole-table versions
    <root>/<table>/load=<version>/_FILES           files a load replaces, and the delivery of each
    <root>/<table>/load=<version>/source_file=<name>/source_month=<YYYY-MM>/pickup_date=<date>/part-*.parquet

Every write goes to a new folder, and the folder only counts once Spark's
commit has written its ``_SUCCESS`` marker. A failed or interrupted write
therefore leaves the previous contents readable, and a reader never sees a
half-written table.

File tables (bronze and silver trips) are replaced a delivered file at a time: a
load lists the files it replaces, and for each file the newest complete load that
lists it holds its rows. A file listed by a load but without rows in it becomes
empty. Several files may belong to one month. Loads keep the month and
``pickup_date`` partitions, so a filter on the pickup day prunes files.

Versions are ordered text. By default they come from the clock; a caller that
replays the same input (for example a stream batch after a restart) passes a
version derived from the input, so a replay that already committed is not
written twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_COLUMN = "source_file"
FILE_LIST = "_FILES"
SUCCESS_FILE = "_SUCCESS"


class TableNotFound(LookupError):
    """Raised when a table has no complete version."""


def new_version() -> str:
    """A clock-ordered, unique version text."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir`` or the
    context's checkpoint directory); nothing machine-local is used.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return "/".join([base.rstrip("/"), "farelens", *parts, uuid.uuid4().hex])


class TableStore:
    """Tables under one root folder, replaced all-or-nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: set[str] = set()  # folders of this run, the only ones it may remove

    # --- file system helpers -------------------------------------------------

    def _children(self, path: str, prefix: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName()[len(prefix):] for s in self._fs.listStatus(p)
                      if s.isDirectory() and s.getPath().getName().startswith(prefix))

    def _complete(self, path: str) -> bool:
        return self._fs.exists(self._Path(path, SUCCESS_FILE))

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # --- whole tables --------------------------------------------------------

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        base = self.table_path(name)
        return [v for v in self._children(base, "v=") if self._complete(f"{base}/v={v}")]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def replace(self, name: str, df: DataFrame, partition_by: Iterable[str] = (),
                version: str | None = None) -> str:
        """Write ``df`` as the table's new contents; returns the version.

        Readers keep seeing the previous version until this write commits.
        """
        version = version or new_version()
        path = f"{self.table_path(name)}/v={version}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        self._written.add(path)
        return version

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest complete version of a table."""
        versions = self.versions(name)
        if not versions:
            raise TableNotFound(f"table {name} has no complete version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.table_path(name)}/v={versions[-1]}")

    # --- file tables ---------------------------------------------------------

    def loads(self, name: str) -> dict[str, dict[str, str]]:
        """Complete loads of a file table, oldest first: the files each replaces, and the delivery of each."""
        base = self.table_path(name)
        out = {}
        for v in self._children(base, "load="):
            path = f"{base}/load={v}"
            if self._complete(path) and self._fs.exists(self._Path(path, FILE_LIST)):
                out[v] = json.loads(self._read_text(f"{path}/{FILE_LIST}"))
        return out

    def file_owners(self, name: str) -> dict[str, str]:
        """For each file, the newest complete load that replaced it."""
        return {file: version for version, files in self.loads(name).items() for file in files}

    def file_deliveries(self, name: str) -> dict[str, str]:
        """For each file, which delivery of it the table holds, as given to :meth:`replace_files`."""
        return {file: delivery for files in self.loads(name).values() for file, delivery in files.items()}

    def replace_files(self, name: str, df: DataFrame, files: Mapping[str, str] | Iterable[str],
                      partition_by: Iterable[str] = ("source_month", "pickup_date"),
                      version: str | None = None) -> str | None:
        """Replace the listed files of a file table with the rows of ``df``.

        ``df`` carries a ``source_file`` column; its rows must belong to the
        listed files, which may each name their delivery. Rows go to a new load
        partitioned by file and ``partition_by``; the load takes effect for all
        its files at once when the write commits.

        A caller replaying the same input passes the same ``version``: when a
        complete load with that version exists nothing is written and None is
        returned; a half-written one is left alone and ignored, and the rows
        go to a new load whose version sorts right after it.
        """
        files = dict(files) if isinstance(files, Mapping) else dict.fromkeys(files, "")
        version = version or new_version()
        done = [v for v in self.loads(name) if v == version or v.startswith(version + ".")]
        if done:
            return None
        if self._fs.exists(self._Path(f"{self.table_path(name)}/load={version}")):
            version = f"{version}.{new_version()}"
        path = f"{self.table_path(name)}/load={version}"
        self._fs.mkdirs(self._Path(path))
        self._write_text(f"{path}/{FILE_LIST}", json.dumps(files, sort_keys=True))
        keys = [FILE_COLUMN, *partition_by]
        # Rebalance on the partition keys: adaptive execution merges small days
        # into one task and splits a hot day across several, so each task
        # writes few, well-sized files.
        df.hint("rebalance", *keys).write.mode("append").partitionBy(*keys).parquet(path)
        self._written.add(path)
        return version

    def read_files(self, name: str, schema: T.StructType, files: Iterable[str] | None = None) -> DataFrame:
        """Current rows of a file table: each file from its newest load.

        ``schema`` gives every column, partition columns included, so types
        do not depend on how folder names parse. ``files`` limits the rows to some files.
        """
        owners = self.file_owners(name)
        if not owners:
            raise TableNotFound(f"file table {name} has no complete load under {self.root}")
        wanted = set(owners) if files is None else set(files)
        by_load: dict[str, list[str]] = {}
        for file, version in owners.items():
            if file in wanted:
                by_load.setdefault(version, []).append(file)
        stored = schema if FILE_COLUMN in schema.fieldNames() else T.StructType([*schema.fields, T.StructField(FILE_COLUMN, T.StringType())])
        out = self.spark.createDataFrame([], schema)
        for i, (version, current) in enumerate(sorted(by_load.items())):
            # A filter on a partition column: folders of replaced files are not read.
            rows = self.spark.read.schema(stored).parquet(f"{self.table_path(name)}/load={version}").filter(F.col(FILE_COLUMN).isin(current)).select(*schema.fieldNames())
            out = out.unionByName(rows) if i else rows
        return out

    # --- replaced data -------------------------------------------------------

    def remove_replaced(self, name: str) -> list[str]:
        """Remove what newer writes have replaced, as far as this store object wrote it; returns the folders.

        Current files and versions always stay. Data of earlier runs stays too,
        since other readers may rely on it.
        """
        base, owners, removed = self.table_path(name), self.file_owners(name), []
        for version, files in self.loads(name).items():
            path = f"{base}/load={version}"
            current = {f for f in files if owners[f] == version}
            if path in self._written and len(current) < len(files):
                removed += [f"{path}/{FILE_COLUMN}={d}" for d in self._children(path, f"{FILE_COLUMN}=") if unquote(d) not in current] if current else [path]
        removed += [path for v in self.versions(name)[:-1] if (path := f"{base}/v={v}") in self._written]
        for path in removed:
            self._fs.delete(self._Path(path), True)
        return removed
