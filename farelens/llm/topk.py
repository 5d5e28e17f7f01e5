"""Exact top-k inner-product search by distributed histogram selection.

Every query is scored against every candidate, block by block, as matrix
products. Instead of moving scores, each pass counts them in a histogram per
query; the bin that holds the k-th highest score is split again in the next
pass, until it is one exact score. A last pass fetches what reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.scratch import stored

#: Rows in a block of queries and in one of candidates; bounds the score matrix of a task.
QUERY_ROWS, CANDIDATE_ROWS = 256, 4096
#: Bins that a query's score range is split into in each pass.
BINS = 2048

_BLOCK = "rows int, ids binary, vectors binary"


def _blocks(rows: int):
    """Pack integer vectors into blocks; shorter ones are padded with zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                vectors = part.column("vector")
                lengths = np.diff(vectors.offsets.to_numpy())
                grid = np.zeros((part.num_rows, max(1, int(lengths.max()))), dtype=np.int64)
                grid[np.arange(grid.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"rows": pa.array([len(grid)], pa.int32()), "ids": [part.column("vec_id").to_numpy().tobytes()], "vectors": [grid.tobytes()]})

    return run


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    n = min(queries.shape[1], candidates.shape[1])
    q, c = queries[:, :n], candidates[:, :n]
    if float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * n < 2.0**53:  # then doubles are exact, and fast
        return (q.astype(np.float64) @ c.astype(np.float64).T).astype(np.int64)
    return q @ c.T


def _opened(batch: pa.RecordBatch):
    """Ids and score matrix of each pair of blocks; a query's own id is marked."""
    for row in batch.to_pylist():
        ids = np.frombuffer(row["ids"], np.int64)
        wanted = np.frombuffer(row["q_ids"], np.int64)
        scores = _scores(np.frombuffer(row["q_vectors"], np.int64).reshape(len(wanted), -1), np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1))
        yield row, wanted, ids, scores, wanted[:, None] != ids


def _count(k: int):
    """Highest bins of each query that hold k scores of the block, or all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, wanted, _, scores, other in _opened(batch):
                low, width = (np.frombuffer(row[x], np.int64)[:, None] for x in ("low", "width"))
                bins = np.where(other & (scores >= low), np.minimum((scores - low) // width, BINS), -1)
                out = []
                for i, own in enumerate(bins):
                    own = own[own >= 0]
                    top = np.partition(own, len(own) - k)[-k:] if len(own) > k else own
                    values, counts = np.unique(own[own >= top.min()] if len(top) else top, return_counts=True)
                    out.append((np.full(len(values), wanted[i]), values, counts))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], names=["query_id", "bin", "n"])

    return run


def _fetch(k: int):
    """Each query's candidates that reach its k-th score; of those that equal it, the k smallest ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, wanted, ids, scores, other in _opened(batch):
                out = []
                for i, least in enumerate(np.frombuffer(row["low"], np.int64)):
                    above = np.flatnonzero(other[i] & (scores[i] > least))
                    equal = np.flatnonzero(other[i] & (scores[i] == least))
                    equal = equal[np.argsort(ids[equal], kind="stable")[:k]]
                    at = np.concatenate((above, equal))
                    out.append((np.full(len(at), wanted[i]), ids[at], scores[i][at]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    return run


def _query_blocks(bounds: DataFrame) -> DataFrame:
    """Queries packed with the bounds of the score range that each looks at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(i, QUERY_ROWS)
                packed = next(_blocks(QUERY_ROWS)(iter([part]))).to_pydict()
                extra = {x: [part.column(x).to_numpy().tobytes()] for x in ("low", "width")}
                yield pa.RecordBatch.from_pydict({"q_ids": packed["ids"], "q_vectors": packed["vectors"], **extra})

    return bounds.mapInArrow(run, "q_ids binary, q_vectors binary, low binary, width binary")


def exact_top_k(vectors: DataFrame, is_query: Column, *, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``. Each component x becomes the
    integer floor(``scale`` * x), so scores are exact. Rows marked by
    ``is_query`` are looked up among all rows with another id. Ties go to the
    smaller ``vec_id``. Vectors that are null or hold null or non-finite
    components, and rows without an id, take no part; a shorter vector counts
    as padded with zeros. Queries that repeat an id are looked up once, with
    the smallest of their vectors; repeated candidates each count.

    Returns ``query_id, rank, vec_id, score``, with fewer rows where there are
    fewer candidates. Only histogram bins and, at the end, at most k rows beyond
    the ties of each block are shuffled.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")), "vectors")
    candidates = whole.select("vec_id", "vector").mapInArrow(_blocks(CANDIDATE_ROWS), _BLOCK)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x.cast("double")))
    longest = whole.agg(F.max(length)).first()[0] or 0.0
    # No score is beyond the product of the lengths.
    reach = F.ceil(length * longest).cast("long") + 1
    bounds = whole.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("low", -reach)
    bounds = stored(bounds.withColumn("width", F.ceil((2 * reach + 1) / BINS).cast("long")), "bounds")
    while True:
        pairs = _query_blocks(bounds).crossJoin(candidates)  # blocks, not rows
        bins = pairs.mapInArrow(_count(k), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        kth = bins.withColumn("above", above).where(F.col("above") >= k).groupBy("query_id").agg(F.max("bin").alias("bin"))
        found = bounds.join(kth, F.col("vec_id") == F.col("query_id"), "left")
        # A query with fewer than k candidates keeps its lowest bound, and so gets them all.
        exact = F.col("bin").isNull() | (F.col("width") == 1)
        low = F.coalesce(F.col("low") + F.col("bin") * F.col("width"), F.col("low"))
        bounds = stored(found.select("vec_id", "vector", low.alias("low"), F.when(exact, 1).otherwise(F.ceil(F.col("width") / BINS)).cast("long").alias("width"),
                                     exact.alias("exact")), "bounds")
        if bounds.where("NOT exact").isEmpty():
            break
    hits = _query_blocks(bounds).crossJoin(candidates).mapInArrow(_fetch(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches in the ``embeddings`` table for each hundredth vector."""
    return exact_top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
