"""Command line: run the stored pipeline, or one stage of it.

    python -m farelens run     --data /data/trips --root hdfs:///warehouse/farelens
    python -m farelens ingest  --data /data/trips --root ...
    python -m farelens clean   --root ...
    python -m farelens analyze --root ...

``--files DIR`` ingests plain monthly Parquet files from a folder instead of
tagged trip tables, and ``--zones-csv PATH`` reads the zone lookup file.
Stages share nothing but the stored tables, so each can run alone. A failing
stage stops the run with exit status 1 and leaves earlier tables as they were;
wrong arguments end it with status 2 before anything is read or written. At the
end the size of every stored table is printed.
"""

from __future__ import annotations

import argparse
import sys
import traceback

from pyspark.sql import SparkSession

from farelens.plans import inputs, stages
from farelens.sources.deliveries import read_trip_files
from farelens.sources.tables import TableStore
from farelens.sources.zones import read_zone_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farelens")
    parser.add_argument("stage", choices=["ingest", "clean", "analyze", "run"])
    parser.add_argument("--root", required=True, help="folder holding the stored tables")
    parser.add_argument("--data", help="folder of tagged trip tables and zone lines")
    parser.add_argument("--files", help="folder of monthly trip Parquet files")
    parser.add_argument("--zones-csv", help="zone lookup CSV file")
    args = parser.parse_args(argv)
    if args.stage in ("ingest", "run") and not (args.data or (args.files and args.zones_csv)):
        parser.error("ingest needs --data, or both --files and --zones-csv")

    spark = SparkSession.builder.appName(f"farelens-{args.stage}").getOrCreate()
    store = TableStore(spark, args.root)
    steps = {"ingest": lambda: ingest(store, args), "clean": lambda: stages.clean(store), "analyze": lambda: stages.analyze(store)}
    for name in steps if args.stage == "run" else [args.stage]:
        try:
            steps[name]()
        except Exception:
            traceback.print_exc()
            print(f"{name} failed; the tables stored before are unchanged", file=sys.stderr)
            return 1
    for row in stages.table_sizes(store).collect():
        print(f"{row['layer']} {row['table_name']}: {row['n_rows']} rows")
    return 0


def ingest(store: TableStore, args: argparse.Namespace) -> None:
    """Load the trips and the zones that the arguments name; a run loads only what is new."""
    rows = read_trip_files(store.spark, args.files) if args.files else inputs.trip_rows(store.spark, args.data)
    stages.ingest_trips(store, rows, only_new=args.stage == "run")
    if args.zones_csv:
        stages.store_zones(store, read_zone_csv(store.spark, args.zones_csv))
    else:
        stages.ingest_zones(store, inputs.zone_lines(store.spark, args.data))


if __name__ == "__main__":
    sys.exit(main())
