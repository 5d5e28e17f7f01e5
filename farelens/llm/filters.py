"""Bit filters of fixed size, made on the cluster and handed to later tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART_BITS = 32768


def bit_filter(hashes: DataFrame, column: str, size: int) -> np.ndarray:
    """Filter of ``size`` bits (a power of two) with the bit of every 64-bit hash set, little-endian.

    Its size is fixed, whatever the number of rows; only parts with set bits are fetched.
    """
    place = F.col(column).bitwiseAND(size - 1)
    parts = hashes.groupBy(F.floor(place / _PART_BITS).cast("int").alias("part")).agg(F.bitmap_construct_agg(place % _PART_BITS).alias("bits"))
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        at = row.part * _PART_BITS // 8
        bits[at : at + _PART_BITS // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits
