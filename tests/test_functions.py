"""Column builders checked against plain Python on generated values."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelens.functions.columns import (
    distance_band,
    glob_to_regex,
    month_in_name,
    payment_label,
    round_half_away,
    trip_label,
    whole_minutes,
)


def python_round(x: float, places: int) -> float:
    """Half away from zero on the value's decimal at 10 places."""
    d = Decimal(x).quantize(Decimal("1e-10"), ROUND_HALF_UP)
    return float(d.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=300))
def test_round_half_away_matches_decimal(spark, values):
    ties = [k / 1000 for k in range(-2005, 2006, 10)]
    data = [(v,) for v in values + ties]
    got = spark.createDataFrame(data, "x double").select(
        "x", round_half_away("x", 2).alias("r2"), round_half_away("x", 1).alias("r1")).collect()
    for row in got:
        assert row["r2"] == python_round(row["x"], 2)
        assert row["r1"] == python_round(row["x"], 1)


def test_round_keeps_nan_and_null(spark):
    got = spark.createDataFrame([(float("nan"),), (None,), (float("inf"),)], "x double") \
        .select(round_half_away("x", 2).alias("r")).collect()
    assert str(got[0]["r"]) == "nan" and got[1]["r"] is None and got[2]["r"] == float("inf")


@given(st.text(alphabet="abcy_-.0123456789*?", max_size=12), st.text(alphabet="abcy_-.0123456789", max_size=12))
def test_glob_matches_like_fnmatch(pattern, name):
    import fnmatch
    assert bool(re.match(glob_to_regex(pattern), name)) == fnmatch.fnmatchcase(name, pattern)


def test_month_in_name():
    assert month_in_name("yellow_tripdata_2023-02.parquet") == "2023-02"
    assert month_in_name("other.parquet") == ""


def test_labels_minutes_and_bands(spark):
    # Made-up trip times and codes for the test.
    rows = [(1, dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 3, 12, 2, 28, 30), 1.0, 1),
            (None, dt.datetime(2023, 1, 1, 0, 0), dt.datetime(2023, 1, 1, 0, 1, 59), 10.0, None),
            (2, dt.datetime(2023, 1, 1, 0, 0, 0, 500000), dt.datetime(2023, 1, 1, 0, 1, 0, 499999), 10.5, 5)]
    df = spark.createDataFrame(rows, "v bigint, a timestamp_ntz, b timestamp_ntz, d double, p bigint")
    got = df.select(trip_label("v", "a"), whole_minutes("a", "b"), distance_band("d"),
                    payment_label("p")).collect()
    assert [tuple(r) for r in got] == [
        ("1_20230312023000", -1, "0-1 miles", "Credit Card"),
        (None, 1, "5-10 miles", "Unknown"),
        ("2_20230101000000", 0, "10+ miles", "Unknown"),
    ]
    assert df.select(F.hour("a")).first()[0] == 2
