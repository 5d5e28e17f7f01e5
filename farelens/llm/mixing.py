"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.scratch import stored


def _poisson_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cumulative probabilities of 0, 1, 2, ... copies at each source's rate."""
    for batch in batches:
        tables = []
        for rate in batch.column("rate").to_pylist():
            n = np.arange(1, int(rate + 12 * rate**0.5) + 30, dtype=float)
            logs = np.concatenate(([0.0], np.cumsum(np.log(rate) - np.log(n)))) if rate else np.array([0.0])
            tables.append(np.cumsum(np.exp(logs - rate)))
        yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("rate"), pa.array(tables, pa.list_(pa.float64()))],
                                         names=["source", "rate", "chances"])


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, *, size: float = 1.0, smoothing: float = 0.5, seed: int = 0,
          length: str | None = None) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in random order.

    ``weights`` gives each source's share of the characters of the mix; a source
    that it lacks leaves the mix. Without ``weights``, shares follow the
    source's size to the power ``smoothing``, which lifts small sources. The mix
    has ``size`` times the characters of ``docs``. ``length`` may name a column
    that holds each text's characters, so that they need not be counted again;
    where it is null, they are counted from the text.

    A source's mean repetition rate is its target over its size. A document's
    number of copies is the Poisson quantile of a number hashed from its
    ``doc_id`` (from its text where that is null), so a rerun gives the same
    mix and no state is kept. Rows that repeat a ``doc_id`` get equally many
    copies. A null ``source`` is a source of its own. Sources whose texts are
    all null or empty can't fill a share: their rows leave the mix and the other
    shares are scaled up.

    Returns the columns of ``docs`` and ``rate``, ``copy`` (from 1) and
    ``place``; these replace columns of the same names. The rows are dealt over
    partitions and sorted within them by ``place``, a hash of document and copy.
    """
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.col(length), F.length("text")) if length else F.length("text")).alias("chars")).where("chars > 0")
    if weights is None:
        share = F.pow("chars", F.lit(smoothing))
    else:
        share = F.coalesce(*(F.when(F.col("source") == k, F.lit(float(v))) for k, v in weights.items()), F.lit(0.0)) if weights else F.lit(0.0)
    sizes = stored(sizes.withColumn("share", share), "sizes")
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("share").alias("all_shares"))
    rate = F.coalesce(F.col("share") * F.col("all_chars") * size / (F.col("all_shares") * F.col("chars")), F.lit(0.0))
    rates = stored(sizes.join(F.broadcast(total)).select("source", rate.alias("rate"))
                   .mapInArrow(_poisson_tables, "source string, rate double, chances array<double>"), "rates")

    kept = [c for c in docs.columns if c not in ("rate", "copy", "place")]
    rates = rates.select(F.struct("source", "rate", "chances").alias("_mix"))
    chance = (F.shiftrightunsigned(own, 11) + 0.5) / float(1 << 53)
    copies = F.size(F.filter("_mix.chances", lambda c: c <= F.col("_chance")))
    dealt = (docs.select(*(F.col(f"`{c}`") for c in kept)).withColumns({"_chance": chance, "_own": own})
             .join(rates, F.col("source").eqNullSafe(F.col("_mix.source"))).withColumn("_copies", copies).where("_copies > 0")
             .select(*(F.col(f"`{c}`") for c in kept), F.col("_mix.rate").alias("rate"), "_own", F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"))
             .withColumn("place", F.xxhash64("_own", "copy", F.lit(seed + 1))).drop("_own"))
    return dealt.repartition("place").sortWithinPartitions("place")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table mixed with small sources lifted."""
    return mixed(spark.read.parquet(f"{data_dir}/documents.parquet"), length="n_chars")
