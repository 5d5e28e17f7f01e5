"""Ranking and share helpers that run on aggregated report rows.

Reports aggregate trips first (partial aggregation before the shuffle, so a
hot zone or hour costs no more than any other); everything here then works on
the few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import round_half_away


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Highest ``measure`` first (nulls last), ties by ``keys`` ascending, nulls last."""
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest ``measure``, ties broken by ``keys``."""
    return df.orderBy(*ranking_order(measure, keys)).limit(k)


def top_k_per_group(df: DataFrame, group: str, measure: str, keys: Sequence[str],
                    k: int) -> DataFrame:
    """The ``k`` best rows within each value of ``group``, in rank order."""
    w = Window.partitionBy(group).orderBy(*ranking_order(measure, keys))
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") <= k)
              .orderBy(F.asc_nulls_last(group), "_rank")
              .drop("_rank"))


def with_share(report: DataFrame, count_col: str = "trips", name: str = "pct_of_total",
               places: int = 1) -> DataFrame:
    """Add each row's percent of all rows' ``count_col``, rounded.

    The total is taken over the aggregated report rows, which number a
    handful (bands, payment codes), never over trips.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return report.withColumn(name, round_half_away(F.try_divide(100.0 * F.col(count_col), total), places))


def best_and_worst(report: DataFrame, key: str, measure: str = "avg_earnings",
                   tie_keys: Sequence[Column] | None = None) -> DataFrame:
    """The best and the worst row of a report by ``measure``, with the gap.

    Rows with a null measure are ignored. Ties go to the smaller ``key``
    unless ``tie_keys`` gives other tie-breakers (each smaller-first). The
    result has ``position`` ('best', 'worst'), ``key``, ``measure``, ``gap``
    (best minus worst) and ``premium_pct`` (gap as a percent of worst, null
    when worst is 0), both rounded to 2 places. No rows when nothing
    qualifies. One global aggregate with ``min_by`` picks both rows, so the
    report is never sorted or collected.
    """
    ties = list(tie_keys) if tie_keys is not None else [F.col(key)]
    chosen = F.struct(F.col(key).alias("k"), F.col(measure).alias("m"))
    picked = (report.filter(F.col(measure).isNotNull())
              .agg(F.min_by(chosen, F.struct(-F.col(measure), *ties)).alias("best"),
                   F.min_by(chosen, F.struct(F.col(measure), *ties)).alias("worst"))
              .filter(F.col("best").isNotNull()))
    gap = F.col("best.m") - F.col("worst.m")
    premium = F.try_divide(100.0 * gap, F.col("worst.m"))
    rows = picked.select(
        F.inline(F.array(
            F.struct(F.lit("best").alias("position"), F.col("best.k").alias(key),
                     F.col("best.m").alias(measure)),
            F.struct(F.lit("worst").alias("position"), F.col("worst.k").alias(key),
                     F.col("worst.m").alias(measure)),
        )),
        round_half_away(gap, 2).alias("gap"),
        round_half_away(premium, 2).alias("premium_pct"),
    )
    return rows.select("position", key, measure, "gap", "premium_pct")
