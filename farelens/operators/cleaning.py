"""Bronze to silver: keep valid trips and enrich them with zones.

A trip is valid when both times are present and distance and fare are
positive numbers (null and NaN fail). Valid trips are left-joined to the zone
lookup twice, once per end of the trip; an unlisted or null code gives null
names, and a code listed twice yields one row per listing. The joins
broadcast the size-checked zone table, so trips are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import is_valid_number, trip_label, whole_minutes
from farelens.operators.broadcast import bounded_broadcast
from farelens.sources.schemas import BRONZE_COLUMNS


def rules() -> list[tuple[str, Column]]:
    """Cleaning rules in the order they are checked, each with the condition
    a row must meet to pass it."""
    return [
        ("null_pickup", F.col("tpep_pickup_datetime").isNotNull()),
        ("null_dropoff", F.col("tpep_dropoff_datetime").isNotNull()),
        ("bad_distance", is_valid_number("trip_distance")),
        ("bad_fare", is_valid_number("fare_amount")),
    ]


def passes_cleaning() -> Column:
    """True for a bronze row that the cleaning keeps."""
    cond = None
    for _, ok in rules():
        cond = ok if cond is None else cond & ok
    return F.coalesce(cond, F.lit(False))


def first_failed_rule() -> Column:
    """Name of the first rule a bronze row fails, or null when it passes."""
    expr = None
    for name, ok in rules():
        fails = ~F.coalesce(ok, F.lit(False))
        expr = F.when(fails, name) if expr is None else expr.when(fails, name)
    return expr


def passenger_rule(passengers: tuple[float, float] | None) -> Column:
    """Riders within ``passengers`` (inclusive); a null count passes."""
    if passengers is None:
        return F.lit(True)
    lo, hi = passengers
    return F.coalesce(F.col("passenger_count").between(lo, hi), F.lit(True))


def zone_roles(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The zone table renamed for the pickup and for the dropoff end."""
    z = bounded_broadcast(zones.select("LocationID", "Borough", "Zone"))
    pickup = z.select(F.col("LocationID").alias("PULocationID"),
                      F.col("Zone").alias("pickup_zone"),
                      F.col("Borough").alias("pickup_borough"))
    dropoff = z.select(F.col("LocationID").alias("DOLocationID"),
                       F.col("Zone").alias("dropoff_zone"),
                       F.col("Borough").alias("dropoff_borough"))
    return pickup, dropoff


def clean_trips(bronze: DataFrame, zones: DataFrame,
                passengers: tuple[float, float] | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver trips built from bronze rows and the zone lookup.

    ``passengers`` switches on the optional rider rule, e.g. ``(1, 6)``.
    ``keep`` names bronze columns to carry along after the silver ones,
    such as ``source_month`` for month-by-month replacement.
    """
    pickup, dropoff = zone_roles(zones)
    valid = bronze.filter(passes_cleaning() & passenger_rule(passengers))
    joined = valid.join(pickup, "PULocationID", "left").join(dropoff, "DOLocationID", "left")
    silver = joined.select(
        trip_label("VendorID", "tpep_pickup_datetime").alias("trip_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.hour("tpep_pickup_datetime").cast("bigint").alias("pickup_hour"),
        F.to_date("tpep_pickup_datetime").alias("pickup_date"),
        "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough",
        "passenger_count", "trip_distance",
        whole_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration_minutes"),
        "fare_amount", "tip_amount",
        F.col("total_amount").alias("total_earnings"),
        "payment_type",
        *keep,
    )
    return silver


def rejected_trips(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows the cleaning drops, each with the first rule it fails; ``keep`` names further columns to carry along."""
    return (bronze.filter(~passes_cleaning())
                  .select(*BRONZE_COLUMNS, first_failed_rule().alias("reason"), *keep))
