"""Toxicity classifier that does not react to which group a text names.

A logistic model over words and word beginnings is fitted to labelled texts.
Each text that names a group is also taken with another group, an unseen one or a
neutral word in its place, and the fit is penalised for any change of the score,
so that neutral mentions are not held against a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.words import HashTable, byte_set, hash_spans, mix, small_batches, split_words, text_bytes

#: At most this many labelled texts of each class are used for fitting.
TRAINING_ROWS = 4000
#: Score from which a text counts as toxic.
THRESHOLD = 0.7
#: Groups that a text may name without being toxic; any term may stand in for another.
IDENTITY_TERMS = ("women men girls boys christians muslims jews hindus buddhists atheists gays lesbians heterosexuals blacks whites asians "
                  "latinos africans europeans americans immigrants refugees frauen muslime juden femmes hommes juifs musulmans mujeres hombres "
                  "judíos musulmanes").split()

_STEM = 4
_LETTER = byte_set(bytes(x for x in range(256) if x > 127 or chr(x).isalnum()))


def _stems(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the beginnings of words, apart from those of whole words."""
    return mix(hash_spans(data, starts, starts + _STEM) + np.uint64(1))


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text that each is in."""
    words = split_words(column, _LETTER[text_bytes(column)[0]])
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    long = np.flatnonzero(words.ends - words.starts > _STEM)
    return np.concatenate((words.hashes, _stems(words.data, words.starts[long]))), np.concatenate((text, text[long]))


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        hashes, text = _features(batch.column("text"))
        order = np.argsort(text, kind="stable")
        parts = np.split(hashes[order].view(np.int64), np.cumsum(np.bincount(text, minlength=batch.num_rows))[:-1])
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([np.unique(x) for x in parts], pa.list_(pa.int64()))], names=["toxic", "features"])


def fit(texts: list[np.ndarray], toxic: np.ndarray, *, evidence: float = 4.0, swap_penalty: float = 10.0,
        steps: int = 1000, shrink: float = 2e-4) -> tuple[HashTable, float]:
    """Weights of features and the intercept, from each text's distinct features.

    Only features whose frequency differs between the classes by ``evidence``
    standard errors take part. The fit is proximal gradient descent on the
    class-balanced logistic loss with an L1 penalty (``shrink``) and the squared
    score change under swaps of identity terms (``swap_penalty``): with each
    other, and with words that the fit knows nothing about.
    """
    hashes = np.concatenate(texts).view(np.uint64) if texts else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    bad, good = int(toxic.sum()), int(len(toxic) - toxic.sum())
    if not bad or not good:
        return HashTable(hashes[:0], np.zeros(0)), -5.0 if not bad else 5.0
    keys, column = np.unique(hashes, return_inverse=True)
    of_bad = np.bincount(column, weights=toxic[row], minlength=len(keys))
    of_all = np.bincount(column, minlength=len(keys))
    share = of_all / len(toxic)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / bad + 1 / good))
    terms = np.frombuffer("".join(IDENTITY_TERMS).encode(), dtype=np.uint8)
    ends = np.cumsum([len(x.encode()) for x in IDENTITY_TERMS])
    starts = np.concatenate(([0], ends[:-1]))
    identity = np.concatenate((hash_spans(terms, starts, ends), _stems(terms, starts[ends - starts > _STEM])))
    chosen = np.flatnonzero((np.abs(of_bad / bad - (of_all - of_bad) / good) > evidence * error) | np.isin(keys, identity))
    place = np.full(len(keys), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(texts), len(chosen) + 1), dtype=np.float32)
    x[:, -1] = 1  # the intercept
    used = place[column] >= 0
    x[row[used], place[column[used]]] = 1
    # A swap takes a text's terms and their beginnings out and puts others in, or nothing that has a weight.
    groups = np.flatnonzero(np.isin(keys[chosen], identity))
    named = x[:, groups]
    named = named[named.any(axis=1)]
    change = np.concatenate((named - np.roll(named, 1, axis=0), named))

    balance = np.where(toxic > 0, 0.5 / bad, 0.5 / good).astype(np.float32)
    bound = 0.25 * float(np.einsum("ij,ij,i->", x, x, balance)) + 2 * swap_penalty * float((change**2).sum()) / max(len(change), 1)
    rate, limit = 1 / bound, np.full(x.shape[1], shrink / bound)
    limit[-1] = 0
    weights = ahead = previous = np.zeros(x.shape[1])
    for step in range(steps):
        off = (1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32), -30, 30))) - toxic) * balance
        slope = (off.astype(np.float32) @ x).astype(float)
        if len(change):
            slope[groups] += 2 * swap_penalty * (change @ ahead[groups]) @ change / len(change)
        moved = ahead - rate * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - limit, 0)
        ahead = weights + step / (step + 3) * (weights - previous)
        previous = weights
    words = weights[:-1]
    return HashTable(keys[chosen][words != 0], words[words != 0]), float(weights[-1])


def _score(table: HashTable, intercept: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, text = _features(batch.column("text"))
            at, weights = table.find(hashes)
            found = pd.DataFrame({"text": text[at], "feature": hashes[at], "weight": weights}).drop_duplicates(["text", "feature"])
            sums = np.bincount(found["text"], weights=found["weight"], minlength=batch.num_rows) + intercept
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    return run


def _held_out(doc_id: Column | str) -> Column:
    """A fixed third of all documents, kept out of the fit to measure it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``held_out`` and ``score``, from 0 to 1 for likelier toxic texts.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1, other values are ignored). The fit sees at most ``training_rows``
    labelled texts of each class, chosen by hash, and none that are held out;
    only features of the text are used. Null and empty texts get the score of a
    text without any evidence. Without labels of both classes every text gets
    the same score. The new columns replace columns of the same names.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~_held_out("doc_id")).select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    chosen = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows) for kind in (0, 1)]
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    training = sample.select("toxic", "text").mapInArrow(_training_features, "toxic int, features array<long>").toArrow()
    features = [np.asarray(x.values) for x in training.column("features").combine_chunks()] if training.num_rows else []
    table, intercept = fit(features, training.column("toxic").to_numpy().astype(float))

    kept = [c for c in docs.columns if c not in ("held_out", "score")]
    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add("held_out", "boolean")
    return (docs.select(*(F.col(f"`{c}`") for c in kept), _held_out("doc_id").alias("held_out"))
            .mapInArrow(_score(table, intercept), schema.add("score", "double")))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document, fitted to the ``labels`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = toxicity_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
