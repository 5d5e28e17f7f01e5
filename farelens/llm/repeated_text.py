"""Removal of long stretches of text that occur more than once in a corpus, byte for byte.

A stretch of ``WINDOW`` bytes goes if it starts anywhere else too. Windows that may
be equal are brought together by the least hash of the shorter strings in them, and
the suffixes that start there are sorted: equal windows become neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.scratch import stored
from farelens.llm.suffixes import eight_bytes, suffix_ranks
from farelens.llm.words import BLOCK, mix, small_batches, text_bytes

WINDOW = 200
#: Bytes of the strings whose least hash is the key of a window: more than half of it, so that three of them cover neighbouring windows with one key.
GRAM = 128
#: Different pieces with one key that are sorted together, about a megabyte. Windows of larger groups meet by a hash of their own.
CROWD = 5000

_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on."""
    parts, out, width, at = [], _BYTES[data], 1, 0
    while width <= length:
        if length & width:
            parts.append((out, width))
        if 2 * width <= length:
            out = out[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + out[width:]
        width *= 2
    n = max(0, len(data) - length + 1)
    found = np.zeros(n, dtype=np.uint64)
    for part, width in parts:
        found = found * np.uint64(pow(_BASE, width, 1 << 64)) + part[at : at + n]
        at += width
    return mix(found)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values from each place on."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every text, as pieces of neighbours with the same key: place, number of windows, and hash of all their bytes."""
    for batch in small_batches(batches):
        data, at = text_bytes(batch.column("text"))
        for low in range(0, max(1, len(data) - WINDOW + 1), BLOCK):
            part = data[low : low + BLOCK + WINDOW - 1]
            grams = _hashes(part, GRAM)
            keys = _least(grams, WINDOW - GRAM + 1) if len(part) >= WINDOW else grams[:0]
            ends = at[1:] - low
            outside = np.zeros(len(keys) + 1, dtype=np.int32)
            np.add.at(outside, np.clip(np.maximum(ends - WINDOW + 1, at[:-1] - low), 0, len(keys)), 1)
            np.add.at(outside, np.clip(ends, 0, len(keys)), -1)
            inside = np.cumsum(outside[:-1]) == 0
            # A window that starts with its own least string is the last to have it: in text with a period, equal windows so are in different pieces.
            first = inside & np.concatenate(([True], ~inside[:-1] | (keys[1:] != keys[:-1]) | (grams[: len(keys)] == keys)[:-1]))[: len(keys)]
            starts = np.flatnonzero(first)
            stops = np.flatnonzero(inside & np.concatenate((first[1:] | ~inside[1:], [True]))[: len(keys)]) + 1
            size = stops - starts
            piece = size.astype(np.uint64)
            for place in (starts, starts + WINDOW - GRAM, stops + WINDOW - 1 - GRAM):
                piece = mix(piece * np.uint64(_BASE) + grams[place])
            text = np.searchsorted(at, starts + low, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[starts].view(np.int64)), pa.array(piece.view(np.int64)), batch.column("doc").take(pa.array(text)), batch.column("text_key").take(pa.array(text)),
                pa.array(starts + low - at[text]), pa.array(size)], names=["key", "piece", "doc", "text_key", "low", "size"])


_PIECES = "key long, piece long, doc long, text_key long, low long, size long"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    for batch in small_batches(batches):
        data, at = text_bytes(batch.column("text"))
        wanted = batch.column("wanted")
        entries, text = wanted.flatten(), np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
        low, size = (entries.field(x).to_numpy() for x in ("low", "size"))
        whole, starts = data.tobytes(), low + at[text]
        strings = [whole[a:b] for a, b in zip(starts.tolist(), (starts + size + WINDOW - 1).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*[entries.field(x) for x in ("key", "piece", "members")], pa.array(strings, pa.binary())], names=["key", "piece", "members", "bytes"])


def _joined(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some pieces, the place of every window in them, and the piece that it is in."""
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = np.frombuffer(strings.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    size = np.diff(offsets) - WINDOW + 1
    owner = np.repeat(np.arange(len(size)), size)
    return data, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + (offsets[:-1] - offsets[0])[owner], owner


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that other windows of the same key equal, for each piece."""
    for batch in batches:
        weight = np.cumsum(batch.column("pieces").value_lengths().to_numpy())
        i = 0
        while i < batch.num_rows:  # about a megabyte of pieces at a time
            j = max(i + 1, int(np.searchsorted(weight, (weight[i - 1] if i else 0) + BLOCK // WINDOW // 2, side="right")))
            lists = batch.column("pieces").slice(i, j - i)
            entries, group = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            data, places, owner = _joined(entries.field("bytes"))
            ranks = suffix_ranks(eight_bytes(np.concatenate((data, np.zeros(8, np.uint8)))), places, group[owner], WINDOW)
            repeated = np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)
            first = np.searchsorted(owner, np.arange(len(entries)))
            found, counts = np.unique(owner[repeated], return_counts=True)
            starts = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array((repeated - first[owner[repeated]]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("key").slice(i, j - i).take(pa.array(group[found])), entries.field("piece").take(pa.array(found)), starts], names=["key", "piece", "starts"])
            i = j


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of crowded keys by itself, with a hash of its bytes."""
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK // WINDOW // 2):
            part = batch.slice(i, BLOCK // WINDOW // 2)
            data, places, owner = _joined(part.column("bytes"))
            first = np.searchsorted(owner, np.arange(part.num_rows))
            yield pa.RecordBatch.from_arrays([*[part.column(c).take(pa.array(owner)) for c in ("key", "piece")], pa.array((np.arange(len(owner)) - first[owner]).astype(np.int32)),
                                              pa.array(_hashes(data, WINDOW)[places].view(np.int64))], names=["key", "piece", "start", "window"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that repeated windows cover."""
    for batch in small_batches(batches):
        data, at = text_bytes(batch.column("text"))
        whole, kept, removed = data.tobytes(), [], []
        marks = batch.column("marks")
        for i in range(batch.num_rows):
            text = whole[at[i] : at[i + 1]]
            spans = []
            if marks[i].is_valid:
                own = marks[i].values
                low, size, starts = own.field("low").to_numpy(), own.field("size").to_numpy(), own.field("starts")
                all_of_it = np.array(starts.is_null())
                places = np.concatenate((low[all_of_it], np.repeat(low, starts.value_lengths().fill_null(0).to_numpy()) + starts.flatten().to_numpy()))
                ends = np.concatenate((low[all_of_it] + size[all_of_it] - 1, places[all_of_it.sum() :])) + WINDOW
                order = np.argsort(places, kind="stable")
                places, ends = places[order], np.maximum.accumulate(ends[order])
                new = np.flatnonzero(np.concatenate(([True], places[1:] > ends[:-1])))
                spans = list(zip(places[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist(), strict=True))
            edges = [0, *[x for span in spans for x in span], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in spans])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at)), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.large_binary() if len(whole) >> 31 else pa.binary())],
                                         names=["doc_id", "n_bytes", "removed", "kept"])


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row: its bytes without those in a repeated window.

    ``removed`` lists the spans that went (``start``, ``end`` exclusive, in bytes),
    ``kept`` joins the rest, which may cut a character. Every copy of a repeated
    stretch goes, the first one too. Windows never cross documents. A null text is
    empty; rows that repeat a ``doc_id`` are documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
                        F.xxhash64("text").alias("text_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = texts.where(F.octet_length("text") >= WINDOW).mapInArrow(_pieces, _PIECES)
    shared = stored(pieces.groupBy("key").count().where("count > 1").select("key"), "keys")
    found = stored(pieces.join(shared, "key"), "pieces")

    # Equal pieces are merged; where they are the only ones of their key, there is nothing left to sort.
    kinds = stored(found.groupBy("key", "piece").agg(F.count("*").alias("n"), F.min(F.struct("doc", "text_key", "low", "size")).alias("holder")), "kinds")
    members = stored(kinds.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "members")
    several = kinds.join(members, "key").select("holder.doc", "holder.text_key", F.struct("key", "piece", "members", "holder.low", "holder.size").alias("entry"))
    wanted = several.groupBy("doc", "text_key").agg(F.collect_list("entry").alias("wanted"))
    strings = stored(texts.join(wanted, ["doc", "text_key"]).select("text", "wanted").mapInArrow(_cut, "key long, piece long, members long, bytes binary"), "strings")

    by_key = strings.where(F.col("members") <= CROWD).groupBy("key").agg(F.collect_set(F.struct("piece", "bytes")).alias("pieces"))
    sorted_ones = by_key.mapInArrow(_sorted, "key long, piece long, starts array<int>")
    windows = strings.where(F.col("members") > CROWD).mapInArrow(_windows, "key long, piece long, start int, window long").distinct()
    repeated = stored(windows.groupBy("window").count().where("count > 1").select("window"), "windows")
    crowded = windows.join(repeated, "window").groupBy("key", "piece").agg(F.collect_list("start").alias("starts"))
    copies = kinds.where("n > 1").select("key", "piece", F.lit(None).cast("array<int>").alias("starts"))
    marks = stored(copies.union(sorted_ones.union(crowded).join(copies, ["key", "piece"], "left_anti")), "repeated")

    spans = stored(found.join(marks, ["key", "piece"]).groupBy("doc", "text_key").agg(F.collect_list(F.struct("low", "size", "starts")).alias("marks")), "spans")
    return (texts.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "marks")
            .mapInArrow(_without, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated text takes from each row of the ``documents`` table."""
    found = without_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
