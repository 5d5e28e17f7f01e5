"""Column builders shared by every job.

Each function returns a ``Column`` made only of built-in Spark expressions, so
it stays inside whole-stage code generation and can be used in ``select``,
``filter`` or ``groupBy`` alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name pattern of a monthly trip file; other deliveries in the landing area
# (other services, partial uploads) are not monthly trip files.
MONTHLY_FILE_GLOB = "yellow_tripdata_*.parquet"

# Distance bands: upper edges in miles (each edge belongs to the lower band)
# and the label of every band, shortest first.
DISTANCE_EDGES = (1, 2, 5, 10)
DISTANCE_LABELS = ("0-1 miles", "1-2 miles", "2-5 miles", "5-10 miles", "10+ miles")

# Payment codes and their labels in the payment report; any other code,
# or none, reads "Unknown".
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
PAYMENT_OTHER = "Unknown"

# The three-way payment labels: card, cash, and everything else.
PAYMENT_LABELS_THREE_WAY = {1: "Credit Card", 2: "Cash"}
PAYMENT_OTHER_THREE_WAY = "Other"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a file-name glob using ``*`` and ``?``."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def is_monthly_file(source_file: str | Column = "source_file",
                    pattern: str = MONTHLY_FILE_GLOB) -> Column:
    """True when the delivered file's name matches the monthly pattern."""
    return F.coalesce(col(source_file).rlike(glob_to_regex(pattern)), F.lit(False))


def month_of_file(source_file: str | Column = "source_file") -> Column:
    """The ``YYYY-MM`` written in a file name, or null when it holds none."""
    return F.nullif(F.regexp_extract(col(source_file), r"(\d{4}-\d{2})", 1), F.lit(""))


def month_in_name(name: str) -> str:
    """The ``YYYY-MM`` written in a file name, for plans made on the driver."""
    m = re.search(r"(\d{4}-\d{2})", name)
    return m.group(1) if m else ""


def month_text(date: str | Column) -> Column:
    """A date's month as ``yyyy-MM`` text."""
    return F.date_format(col(date), "yyyy-MM")


def is_valid_number(c: str | Column) -> Column:
    """Positive and not NaN; null gives null, which a filter treats as false."""
    c = col(c)
    return (c > 0) & ~F.isnan(c)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero, as a double.

    The value goes through a decimal first so that a mean such as 5.505,
    stored as 5.50499999..., rounds as the decimal it stands for. NaN,
    infinities and values too large for a decimal pass through unchanged.
    """
    c = col(c)
    as_decimal = F.round(c.try_cast("decimal(38,10)"), places).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), c).otherwise(F.coalesce(as_decimal, c))


def trip_label(vendor: str | Column, pickup: str | Column) -> Column:
    """Vendor code as integer text, ``_``, pickup as ``yyyyMMddHHmmss``.

    Null when the vendor or the pickup is null. Two trips of one vendor in
    the same second share the label, so it is not a key. The digits are those of
    the wall clock, whatever the session's time zone.
    """
    digits = F.translate(F.substring(col(pickup).cast("string"), 1, 19), "-: ", "")
    return F.concat(col(vendor).cast("bigint").cast("string"), F.lit("_"), digits)


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole wall-clock minutes from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", col(end) - col(start), F.expr("INTERVAL '1' MINUTE"))


def distance_band(distance: str | Column, edges=DISTANCE_EDGES,
                  labels=DISTANCE_LABELS) -> Column:
    """Band label of a distance; each upper edge belongs to the lower band."""
    d = col(distance)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(d <= edge, label) if expr is None else expr.when(d <= edge, label)
    return expr.otherwise(labels[len(edges)])


def distance_band_index(distance: str | Column, edges=DISTANCE_EDGES) -> Column:
    """Position of the band, 1 for the shortest, for ordering bands."""
    d = col(distance)
    expr = None
    for i, edge in enumerate(edges, start=1):
        expr = F.when(d <= edge, i) if expr is None else expr.when(d <= edge, i)
    return expr.otherwise(len(edges) + 1)


def band_index_of_label(label: str | Column, labels=DISTANCE_LABELS) -> Column:
    """Position of a band label, 1 for the shortest."""
    mapping = F.create_map(*[x for i, lab in enumerate(labels, start=1)
                             for x in (F.lit(lab), F.lit(i))])
    return mapping[col(label)]


def payment_label(code: str | Column, labels: dict[int, str] = PAYMENT_LABELS,
                  other: str = PAYMENT_OTHER) -> Column:
    """Label of a payment code; unlisted codes and null read ``other``."""
    c = col(code)
    expr = None
    for value, label in labels.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise(other)


def weekday_name(date: str | Column) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(col(date), "EEEE")


def weekday_number(date: str | Column) -> Column:
    """Weekday number, 1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(col(date)).cast("bigint")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(numerator, denominator)


def hourly_rate(mean_earnings: Column, mean_minutes: Column) -> Column:
    """Earnings per hour of trip time: mean earnings over mean hours."""
    return F.try_divide(mean_earnings, F.try_divide(mean_minutes, F.lit(60.0)))
