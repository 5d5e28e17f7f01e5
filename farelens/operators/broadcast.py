"""Size-checked broadcast of small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task. The zone
# lookup has a few hundred rows and the list of file deliveries a few
# hundred more; both stay far below this bound.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` for joins when it has at most ``max_rows`` rows.

    At most ``max_rows + 1`` rows are fetched, as an Arrow table. Within the bound they become a
    local relation marked for broadcast, which is what a broadcast join ships
    to every task anyway, so the small side is computed once. Beyond the bound
    the frame is returned as it is and the join falls back to a shuffle join,
    where adaptive execution splits skewed keys.
    """
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def collect_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list | None:
    """The rows of ``df`` when it has at most ``max_rows`` of them, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None
