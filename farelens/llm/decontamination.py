"""Benchmark questions found in documents, also with other numbers and names.

Both sides are rewritten as templates: numbers, names and units become typed
placeholders. Windows of template words are hashed and joined, so a question
that was given new figures still matches. The values that stood in the slots
must then agree: one value of the question stands for one value in the document.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.words import Words, byte_set, hash_spans, mix, passes, runs_of, small_batches, split_words, text_bytes

#: Template words in a window; a shorter question is one window of its own length.
WINDOW = 8
#: Questions of fewer words can't be told from ordinary prose and never match.
SHORTEST = 5
#: Words that are units when they follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t lb lbs oz pound pounds ml l liter liters "
         "litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months "
         "year years percent dollar dollars euro euros cent cents usd eur mph kmh w kw kwh v a hz c f").split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_DIGIT = byte_set(b"0123456789")
_UPPER = byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_POINT = byte_set(b".,")
_LETTER = byte_set(bytes(x for x in range(256) if x > 127 or chr(x).isalnum()))
_SENTENCE_END = byte_set(b".!?:\n")
#: The filter of window hashes has this many bits, whatever the size of the benchmark.
_FILTER_BITS = 1 << 24
#: Added to the words of exact windows, so that these never equal template windows.
_EXACT = np.uint64(0x5851F42D4C957F2D)
_FOUND = "doc_id long, text_key long, item_id long, matched long, windows long, coverage double, slots long, consistency double"


def _unit_hashes() -> np.ndarray:
    joined = np.frombuffer("".join(UNITS).encode(), dtype=np.uint8)
    ends = np.cumsum([len(x) for x in UNITS])
    return np.sort(hash_spans(joined, ends - [len(x) for x in UNITS], ends))


_UNIT_HASHES = _unit_hashes()


def _split(column: pa.Array) -> Words:
    """Words of letters and digits; a point or comma between digits belongs to the number."""
    data, at = text_bytes(column)
    digit = _DIGIT[data]
    inside = _LETTER[data]
    if len(data) > 2:
        between = _POINT[data[1:-1]] & digit[:-2] & digit[2:]
        between[at[(at > 0) & (at < len(data) - 1)] - 1] = False
        between[at[(at > 1) & (at < len(data))] - 2] = False
        inside[1:-1] |= between
    return split_words(column, inside)


def templates(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of every text: their hashes, slot values (0: a literal word), and each text's first word.

    A number is a word that starts with a digit; a unit is a listed word after
    a number; a name is a capitalised word inside a sentence. Names that follow
    each other are one slot.
    """
    data, n = words.data, len(words.hashes)
    if not n:
        return words.hashes, words.hashes, words.first
    stops = np.concatenate(([0], np.cumsum(_SENTENCE_END[data], dtype=np.int64)))
    opens = np.ones(n, dtype=bool)
    opens[1:] = stops[words.starts[1:]] > stops[words.ends[:-1]]
    opens[words.first[:-1][words.first[:-1] < n]] = True

    number = _DIGIT[data[words.starts]]
    after_number = np.concatenate(([False], number[:-1])) & ~opens
    unit = np.zeros(n, dtype=bool)
    maybe = np.flatnonzero(after_number)
    unit[maybe] = np.isin(words.hashes[maybe], _UNIT_HASHES)
    name = _UPPER[data[words.starts]] & ~_UPPER[data[words.ends - 1]] & ~opens & ~number & ~unit
    hashes, values = words.hashes.copy(), np.zeros(n, dtype=np.uint64)
    for slot, placeholder in ((number, _NUMBER), (unit, _UNIT), (name, _NAME)):
        at = np.flatnonzero(slot)
        values[at] = words.hashes[at] | np.uint64(1)
        hashes[at] = placeholder
    kept = ~(name & np.concatenate(([False], name[:-1])))
    first = np.concatenate(([0], np.cumsum(kept)))[words.first]
    return hashes[kept], values[kept], first


def _windows(hashes: np.ndarray, values: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and text of every window of ``n`` words that is at least half literal."""
    runs = runs_of(hashes, n)
    if not len(runs):
        return runs, np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    slots = np.concatenate(([0], np.cumsum(values > 0)))
    good = (text[: len(runs)] == text[n - 1 :]) & (2 * (slots[n:] - slots[:-n]) <= n)
    at = np.flatnonzero(good)
    return runs[at], at, text[at]


def _both_windows(column: pa.Array, sizes: list[tuple[int, bool]]):
    """For each size and kind: the windows, and their words' slot values and texts' first words.

    The windows of the exact kind hold all words as they stand and no slots.
    """
    words = _split(column)
    template = templates(words)
    plain = mix(words.hashes + _EXACT), np.zeros(len(words.hashes), np.uint64), words.first
    for n, exact in sizes:
        kind = plain if exact else template
        yield n, exact, *_windows(*kind, n), *kind[1:]


def _slots(values: np.ndarray, at: np.ndarray, n: int) -> pa.Array:
    found = [values[i : i + n] for i in at.tolist()]
    return pa.array([x[x > 0].view(np.int64) for x in found], pa.list_(pa.int64()))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Template windows of every question; those that have none get exact windows."""
    for batch in small_batches(batches):
        found = np.zeros(batch.num_rows, dtype=bool)
        for n, exact, runs, at, text, values, first in _both_windows(batch.column("text"), [(n, e) for e in (False, True) for n in range(SHORTEST, WINDOW + 1)]):
            length = np.diff(first)[text]
            own = np.flatnonzero(((length == n) | ((length > n) & (n == WINDOW))) & ~(exact & found[text]))
            runs, at, text = runs[own], at[own], text[own]
            if not exact:
                found[text] = True
            total = np.bincount(text, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(text)), batch.column("item_key").take(pa.array(text)), pa.array(runs.view(np.int64)),
                 pa.array((at - first[text]).astype(np.int32)), pa.array(np.full(len(at), n, np.int32)), pa.array(np.full(len(at), exact)),
                 pa.array(total[text].astype(np.int64)), _slots(values, at, n)],
                names=["item_id", "item_key", "window", "item_at", "words", "exact", "windows", "item_slots"])


def _document_windows(sizes: list[tuple[int, bool]], bits: np.ndarray):
    """Windows of documents that pass the filter, with their places and the values in their slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for n, _, runs, at, text, values, first in _both_windows(batch.column("text"), sizes):
                hit = np.flatnonzero(passes(bits, runs, _FILTER_BITS))
                at, text = at[hit], text[hit]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), batch.column("text_key").take(pa.array(text)), pa.array(runs[hit].view(np.int64)),
                     pa.array(at - first[text]), _slots(values, at, n)],
                    names=["doc_id", "text_key", "window", "doc_at", "doc_slots"])

    return run


def best_occurrence(matches: list[dict], enough: int, consistency: float) -> tuple[int, int, float] | None:
    """Windows matched, slots and their consistency where a question stands best in a document.

    Matches of one occurrence have the same distance between their places in
    the document and in the question. From each distance, the nearest match of
    every window is taken, in steps outward, as words may have been put in or
    left out. An occurrence counts if ``enough`` windows with consistent slots
    are found at some step.
    """
    places: dict[int, dict[int, dict]] = {}
    for m in matches:
        places.setdefault(m["item_at"], {})[m["doc_at"]] = m
    ordered = {p: sorted(found) for p, found in places.items()}
    starts = Counter(at - p for p, found in ordered.items() for at in found)
    best = None
    for start, _ in starts.most_common():
        steps = []
        for p, found in ordered.items():
            i = bisect_left(found, start + p)
            steps.append(min((abs(at - p - start), at, p) for at in found[max(0, i - 1) : i + 1]))
        steps.sort()
        seen: Counter = Counter()
        most: Counter = Counter()
        slots = agreed = 0
        for i, (step, at, p) in enumerate(steps, 1):
            m = places[p][at]
            for pair in zip(m["item_slots"], m["doc_slots"], strict=True):
                seen[pair] += 1
                slots += 1
                if seen[pair] > most[pair[0]]:
                    most[pair[0]] += 1
                    agreed += 1
            if i >= enough and (i == len(steps) or steps[i][0] > step):
                share = agreed / slots if slots else 1.0
                if share >= consistency and (best is None or (i, share) > (best[0], best[2])):
                    best = i, slots, share
        if best and best[0] == len(steps) and best[2] == 1.0:
            break
    return best


def _judged(coverage: float, run_words: int, consistency: float):
    names = [x.split()[0] for x in _FOUND.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in (x for i in range(batch.num_rows) for x in batch.slice(i, 1).to_pylist()):
                enough = max(1, min(math.ceil(coverage * row["windows"] - 1e-9), run_words - row["words"] + 1))
                best = best_occurrence(row["matches"], enough, consistency)
                if best:
                    out.append((row["doc_id"], row["text_key"], row["item_id"], best[0], row["windows"], best[0] / row["windows"], best[1], best[2]))
            columns = list(zip(*out, strict=True)) if out else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64() if n in ("coverage", "consistency") else pa.int64()) for n, x in zip(names, columns, strict=True)],
                                             names=names)

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, *, coverage: float = 0.5, run_words: int = 13,
                    consistency: float = 0.8) -> DataFrame:
    """Questions of ``benchmark`` (``item_id, text``) that stand in ``docs`` (``doc_id, text``).

    Returns ``doc_id, text_key, item_id, matched, windows, coverage, slots,
    consistency`` for every document and question where at least ``coverage``
    of the question's windows, or as many as ``run_words`` words in a row have,
    occur in the document, and at least ``consistency`` of the slots agree with
    one mapping of the question's values to the document's (1.0 if it has no
    slots). Both must hold for one occurrence, so a document may repeat the
    question with other values. A question that is mostly values is found only
    as it stands, word for word. ``text_key`` is ``xxhash64(text)`` and tells apart rows that repeat
    or lack a ``doc_id``; equal rows give one result. Null and empty texts
    match nothing, and so do questions of fewer than five words.

    Every document window is tested against a filter of fixed size; only those
    that pass are shuffled for the exact join.
    """
    questions = benchmark.select("item_id", F.xxhash64("text").alias("item_key"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    items = questions.distinct().mapInArrow(
        _item_windows, "item_id long, item_key long, window long, item_at int, words int, exact boolean, windows long, item_slots array<long>")
    place = F.col("window").bitwiseAND(_FILTER_BITS - 1)
    parts = (items.select("words", "exact", place.alias("place")).groupBy(F.floor(F.col("place") / 32768).cast("int").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"), F.collect_set(F.struct("words", "exact")).alias("sizes")).collect())
    bits = np.zeros(_FILTER_BITS // 8, dtype=np.uint8)
    for row in parts:
        bits[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bits, dtype=np.uint8)
    sizes = sorted({tuple(x) for row in parts for x in row.sizes})

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text")).mapInArrow(
        _document_windows(sizes, bits), "doc_id long, text_key long, window long, doc_at long, doc_slots array<long>")
    match = F.struct("item_at", "doc_at", "item_slots", "doc_slots")
    matched = (found.join(items, "window").groupBy("doc_id", "text_key", "item_id", "item_key")
               .agg(F.min("words").alias("words"), F.min("windows").alias("windows"), F.collect_set(match).alias("matches")))
    # All places together hold at least as many windows as any one occurrence.
    most = F.size(F.array_distinct("matches.item_at"))
    return (matched.where((most / F.col("windows") >= coverage) | (most > run_words - F.col("words")))
            .select("doc_id", "text_key", "item_id", "words", "windows", "matches").mapInArrow(_judged(coverage, run_words, consistency), _FOUND))


def benchmark_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions of the ``benchmark`` table found in the ``documents`` table."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
