"""The zone lookup: location code to borough and zone name.

The lookup arrives as a CSV file with one header row. Fields are separated by
commas outside double quotes, a quoted field loses its quotes and a doubled
quote inside it becomes one, and an empty unquoted field is null. Text is kept
exactly as written: no trimming, and placeholders such as ``N/A`` stay text.
Nothing is deduplicated: a code listed twice gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.schemas import ZONE_SCHEMA

# CSV options that keep text exactly as written: a doubled quote escapes a
# quote, and no whitespace is trimmed.
ZONE_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def parse_zone_lines(lines: DataFrame, line_col: str = "line",
                     line_no_col: str = "line_no") -> DataFrame:
    """Parse the lines of the zone CSV file (``line_no`` from 1) into zones.

    Line 1 is the header and is skipped; each later line is one zone. Lines
    are parsed in parallel with the built-in CSV parser.
    """
    body = lines.filter(F.col(line_no_col) != F.lit(1))
    parsed = body.select(F.from_csv(F.col(line_col), ZONE_SCHEMA.simpleString(),
                                    ZONE_CSV_OPTIONS).alias("z"))
    return parsed.select("z.*")


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse a Parquet table of ``(line_no, line)`` holding the zone CSV."""
    return parse_zone_lines(spark.read.parquet(path))


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV file itself, skipping its one header row."""
    return (spark.read.schema(ZONE_SCHEMA).options(**ZONE_CSV_OPTIONS)
            .option("header", "true").csv(path))
