"""The typed layouts of the bronze, zones and silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Trip columns read from a monthly file, with the type every file layout is
# cast to. Older files hold some of them as int or as another numeric type.
TRIP_INPUT_TYPES: dict[str, T.DataType] = {
    "VendorID": T.LongType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "PULocationID": T.LongType(),
    "DOLocationID": T.LongType(),
    "payment_type": T.LongType(),
    "fare_amount": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "total_amount": T.DoubleType(),
}

# Further columns of the trip files, read only by the jobs that need them.
RATE_CODE: dict[str, T.DataType] = {"RatecodeID": T.DoubleType()}
SURCHARGES: dict[str, T.DataType] = {name: T.DoubleType() for name in (
    "extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee")}

# Columns of a delivery's identity: which file, and when that copy arrived.
DELIVERY_COLUMNS = ("source_file", "delivered_at")

BRONZE_COLUMNS = ("source_month", *TRIP_INPUT_TYPES, "pickup_date")

SOURCE_FILE = T.StructField("source_file", T.StringType())

BRONZE_SCHEMA = T.StructType(
    [T.StructField("source_month", T.StringType())]
    + [T.StructField(name, dtype) for name, dtype in TRIP_INPUT_TYPES.items()]
    + [T.StructField("pickup_date", T.DateType())]
)

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

SILVER_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("pickup_hour", T.LongType()),
    T.StructField("pickup_date", T.DateType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("dropoff_zone", T.StringType()),
    T.StructField("pickup_borough", T.StringType()),
    T.StructField("dropoff_borough", T.StringType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("trip_duration_minutes", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_earnings", T.DoubleType()),
    T.StructField("payment_type", T.LongType()),
])

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Silver as stored: every row keeps the month of the file it came from, so a
# month can be replaced when its file is delivered again.
SILVER_MONTH_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField("source_month", T.StringType())])


def sql_type_name(dtype: T.DataType) -> str:
    """Short SQL name of a type: int, bigint, double, string, timestamp_ntz."""
    return dtype.simpleString()
