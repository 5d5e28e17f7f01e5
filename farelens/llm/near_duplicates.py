"""Groups of near-identical documents, found by min-max hashing.

Every document is a set of word shingles. Under each random permutation of the
shingles both the smallest and the largest are kept: two signature values for
one hash evaluation, and either agrees between two documents with a probability
equal to their Jaccard similarity. Bands of several values are bucket keys;
documents that share a bucket are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.llm.scratch import stored
from farelens.llm.words import mix, shingle_sets, small_batches

#: 40 bands of 6 values miss a pair of similarity 0.8 five times in a million.
BANDS, BAND_VALUES = 40, 6
#: Rounds of comparing with one member of each bucket before the remaining pairs are listed.
HUB_ROUNDS = 3

_SIGNED = "doc_id long, n_shingles long, set_id binary, bands array<long>"
_COMPARED = "a long, b long, linked boolean, size long, shared long, extras array<long>"


def signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Smallest shingle under each permutation, then the largest under each."""
    low = np.full(len(permutations), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(permutations), dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        permuted = np.multiply.outer(permutations, shingles[i : i + 4096])
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate((low, high))


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket key for each band of signature values."""
    grid = values.reshape(bands, -1)
    keys = mix(np.arange(bands, dtype=np.uint64) + np.uint64(1))
    for column in grid.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    """128-bit name of a shingle set, equal for equal sets only."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sign(words: int, bands: int, values: int):
    permutations = mix(np.arange(1, bands * values // 2 + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, names, keys = [], [], []
            known: dict[bytes, np.ndarray] = {}
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                if not len(shingles):
                    names.append(None)
                    keys.append(None)
                    continue
                names.append(name := set_digest(shingles))
                if name not in known:
                    known[name] = band_keys(signature(shingles, permutations), bands)
                keys.append(known[name])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "bands"])

    return run


def _pack(words: int):
    """Full shingle sets of the rows whose text has the set that they are joined for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            packed = [x.tobytes() if set_digest(x) == want else None
                      for x, want in zip(shingle_sets(batch.column("text"), words), batch.column("set_id").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "shingles"])

    return run


def _compare(percent: int, extras: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes, common, more = [], [], [], []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((a, b)))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
                sizes.append(len(b))
                common.append(shared)
                more.append(np.setdiff1d(b, a, assume_unique=True).view(np.int64) if extras else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()),
                 pa.array(common, pa.int64()), pa.array(more, pa.list_(pa.int64()))],
                names=["a", "b", "linked", "size", "shared", "extras"])

    return run


def _compared(pairs: DataFrame, sets: DataFrame, percent: int, *, extras: bool = False) -> DataFrame:
    """Every pair ``a, b`` compared on full sets.

    Adds whether they are ``linked``, the ``size`` of b's set, how many shingles
    are ``shared`` and, if asked for, the ``extras`` that b has and a lacks.
    """
    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y"))
    return stored(joined.mapInArrow(_compare(percent, extras), _COMPARED), "compared")


def near_duplicate_groups(docs: DataFrame, *, percent: int = 80, shingle_words: int = 2,
                          bands: int = BANDS, band_values: int = BAND_VALUES) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent``.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs`` (``doc_id``, ``text``; other columns are ignored). A group's id is
    its smallest ``doc_id``; that document is the one kept.

    - Texts that are null or have no words have no shingles and stay alone.
    - Texts with equal sets are one class, compared once.
    - Rows that repeat a ``doc_id`` belong to one group, whatever their texts.
    - A row without a ``doc_id`` has no group (null) and is kept.

    Every document is first compared with the most central member of its
    buckets; members that are connected by then need no comparison with each
    other. Of the pairs still open, those are compared that can be linked by
    what is known from the first comparison, so no link between different
    texts is lost.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(source.mapInArrow(_sign(shingle_words, bands, band_values), _SIGNED), "signed")
    named = signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(named.groupBy("set_id").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                     .select("set_id", F.col("first.doc_id").alias("class_id"), "first.bands"), "classes")
    of_set = classes.select("set_id", "class_id")
    repeated = named.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").select("doc_id")
    tied = named.join(repeated, "doc_id", "left_semi").join(of_set, "set_id").select("doc_id", "class_id")

    groups = connected_components(_links(source, classes, percent, shingle_words).union(tied))
    found = (signed.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
             .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left"))
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
    return (found.select("doc_id", "n_shingles", group.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _hubs(members: DataFrame) -> DataFrame:
    """``a, b``: for each class b the class a that has most company among those it shares buckets with."""
    hubs = members.groupBy("bucket").agg(F.max(F.struct("company", "class_id")).alias("hub"))
    return (members.join(hubs, "bucket").groupBy("class_id").agg(F.max("hub").alias("hub"))
            .select(F.col("hub.class_id").alias("a"), F.col("class_id").alias("b")).where("a <> b"))


def _links(source: DataFrame, classes: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Pairs of class ids that tie together all classes linked by similarity."""
    keyed = classes.select("class_id", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "bucket").select("bucket", "class_id", F.sum("n").over(Window.partitionBy("class_id")).alias("company")),
                     "members")
    wanted = members.select("class_id").distinct().join(classes.select("class_id", "set_id"), "class_id").withColumnRenamed("class_id", "doc_id")
    sets = stored(source.join(wanted, "doc_id").mapInArrow(_pack(shingle_words), "doc_id long, shingles binary")
                  .where("shingles IS NOT NULL"), "sets")

    central = last = _compared(_hubs(members), sets, percent, extras=True)
    tested = central.select("a", "b", "linked")
    for _ in range(1, HUB_ROUNDS):
        apart = last.where("NOT linked").select(F.col("b").alias("class_id"))
        last = _compared(_hubs(members.join(apart, "class_id", "left_semi")), sets, percent)
        tested = tested.union(last.select("a", "b", "linked"))
    links = tested.where("linked").select("a", "b")
    pairs = stored(_open_pairs(members, central, connected_components(links), percent), "pairs")
    known = tested.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = _compared(pairs.join(known, ["a", "b"], "left_anti"), sets, percent)
    return links.union(rest.where("linked").select("a", "b"))


def _open_pairs(members: DataFrame, central: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, are not connected yet and may still be linked.

    Two classes compared with the same hub can share only what the first shares
    with the hub, and extras that both have and the hub lacks. So either they
    have enough extras in common, or the second is small enough for the first
    part alone to suffice. At least one of them is not connected to the hub.
    """
    grouped = groups.withColumnRenamed("node", "class_id")
    hub_group = groups.select(F.col("node").alias("a"), F.col("component").alias("main"))
    of_hub = stored(central.withColumnRenamed("b", "class_id").join(grouped, "class_id", "left").join(hub_group, "a", "left")
                    .select("a", "class_id", "size", "shared", "extras", F.coalesce("component", "class_id").alias("component"),
                            F.coalesce("main", "a").alias("main")), "of-hub")
    x = of_hub.where("component <> main")
    # Where neither is connected to the hub, the pair is taken once, from its smaller id.
    once = F.expr("component <> other AND (settled OR class_id < y)")
    y = of_hub.join(x.select("a").distinct(), "a", "left_semi").select(
        "a", F.col("class_id").alias("y"), F.col("component").alias("other"), "size", F.col("shared").alias("y_shared"), "extras",
        (F.col("component") == F.col("main")).alias("settled"))
    # Of the extras that a pair needs in common, one is among the rarest of both: the place of an extra counts from the rarest.
    place = F.row_number().over(Window.partitionBy("class_id").orderBy("holders", "extra"))
    extras = of_hub.join(x.select("a").distinct(), "a", "left_semi").select("a", "class_id", F.explode("extras").alias("extra"))
    holders = extras.groupBy("a", "extra").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = stored(extras.join(holders, ["a", "extra"]).select("a", "extra", "class_id", place.alias("place"), F.count("*").over(
        Window.partitionBy("class_id")).alias("n")), "extras")
    needed = f"(ceil({percent} * (size + y_size) / {100 + percent} - 1e-6) - least(shared, y_shared))"
    possible = F.expr(f"place <= n - {needed} + 1 AND y_place <= y_n - {needed} + 1")
    by_extra = (x.select("class_id", "component", "size", "shared").join(ranked, "class_id")
                .join(y.select("y", "other", F.col("size").alias("y_size"), "y_shared", "settled")
                      .join(ranked.select("a", "extra", F.col("class_id").alias("y"), F.col("place").alias("y_place"), F.col("n").alias("y_n")), "y"),
                      ["a", "extra"]).where(once & possible))
    least, most = F.ceil(F.col("size") * percent / 100), F.floor(F.col("shared") * (100 + percent) / percent - F.col("size") + 1e-6)
    by_size = (x.where(least <= most).select("a", "class_id", "component", F.explode(F.sequence(least, most)).alias("size"))
               .join(y.drop("extras"), ["a", "size"]).where("component <> other AND class_id <> y"))

    hubs = of_hub.select("class_id", "a", "component")
    placed = (members.select("bucket", "class_id").join(hubs, "class_id", "left").join(grouped.withColumnRenamed("component", "own"), "class_id", "left")
              .select("bucket", "class_id", F.coalesce("a", "class_id").alias("a"), F.coalesce("component", "own", "class_id").alias("component")))
    mixed = placed.groupBy("bucket").agg(F.min("a").alias("low"), F.max("a").alias("high"), F.min("component").alias("c"), F.max("component").alias("d"))
    placed = placed.join(mixed.where("low < high AND c < d").select("bucket"), "bucket", "left_semi")
    far = placed.select("bucket", F.col("a").alias("hub"), F.col("class_id").alias("y"), F.col("component").alias("other"))
    by_bucket = placed.join(far, "bucket").where("a <> hub AND component <> other AND class_id < y")

    found = by_extra.select("class_id", "y").union(by_size.select("class_id", "y")).union(by_bucket.select("class_id", "y"))
    return found.select(F.least("class_id", "y").alias("a"), F.greatest("class_id", "y").alias("b")).distinct()


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document in the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
