"""How far the sources of a corpus differ in the words they use.

Terms count once enough documents of their language hold them. They are found by
growing prefixes: a prefix of few documents is dropped with all that it begins,
so rare and broken words are never counted whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.filters import bit_filter
from farelens.llm.scratch import stored
from farelens.llm.words import byte_set, hash_spans, mix, passes, small_batches, split_words, text_bytes
from farelens.operators.broadcast import bounded_broadcast

MIN_DOCS = 10
#: Shares are whole numbers out of this many, with this much added to every count.
SCALE, SMOOTHING = 1_000_000_000, 2
TOP_TERMS = 10
#: Bytes of the first prefixes; each level doubles them.
FIRST_BYTES = 8
#: Bits of the filter that turns away dropped prefixes. What slips through is counted like the rest, so results don't depend on it.
_FILTER_BITS = 1 << 27
#: Terms and sources compared at once.
_CELLS = 1 << 20

#: Letters are a-z, A-Z and every character beyond ASCII.
_LETTERS = byte_set(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Bytes of each span, A-Z taken as a-z."""
    length = ends - starts
    offsets = np.concatenate(([0], np.cumsum(length)))
    found = _LOWER[data[np.repeat(starts - offsets[:-1], length) + np.arange(offsets[-1])]]
    return pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found)])


def _prefixes(length: int, shorter: int, alive: np.ndarray | None):
    """Terms of up to ``length`` bytes and prefixes of longer ones, with the documents and places that have them.

    Terms of up to ``shorter`` bytes were counted before; ``alive`` holds the
    prefixes of that length that still count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, _ = text_bytes(batch.column("text"))
            words = split_words(batch.column("text"), _LETTERS[data])
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            names = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
            lang, source = (x.indices.to_numpy(zero_copy_only=False).astype(np.int64) for x in names)
            salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names[0].dictionary.to_pylist()], dtype=np.uint64)
            starts, ends = words.starts, words.ends
            if shorter:
                left = np.flatnonzero(ends - starts > shorter)
                before = mix(hash_spans(words.data, starts[left], starts[left] + shorter) ^ salts[lang[doc[left]]])
                left = left[passes(alive, before, _FILTER_BITS)]
                starts, ends, doc = starts[left], ends[left], doc[left]
            whole = ends - starts <= length
            ends = np.minimum(ends, starts + length)
            code = mix(hash_spans(words.data, starts, ends) ^ salts[lang[doc]])
            # Prefixes of longer terms are counted for the whole language.
            group = np.where(whole, source[doc] + 1, 0)
            order = np.lexsort((group, code))
            code, group, doc, starts, ends = code[order], group[order], doc[order], starts[order], ends[order]
            new = np.flatnonzero(np.concatenate(([True], (code[1:] != code[:-1]) | (group[1:] != group[:-1])))) if len(code) else np.zeros(0, np.int64)
            fresh = np.concatenate(([True], doc[1:] != doc[:-1])) if len(code) else np.zeros(0, bool)
            fresh[new] = True
            after = np.append(new[1:], len(code))
            held = np.concatenate(([0], np.cumsum(fresh)))
            yield pa.RecordBatch.from_arrays([
                names[0].dictionary.take(pa.array(lang[doc[new]])), names[1].dictionary.take(pa.array(group[new] - 1, mask=group[new] == 0)),
                _spans(words.data, starts[new], ends[new]), pa.array(group[new] > 0), pa.array(code[new].view(np.int64)),
                pa.array(held[after] - held[new]), pa.array(after - new)], names=["lang", "source", "term", "whole", "code", "docs", "n"])

    return run


def common_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term, total, sources``: terms that at least ``min_docs`` documents of their language hold.

    ``total`` counts their places, ``sources`` lists them by source (``source, n``).
    ``docs`` has ``text, lang, source`` without nulls.
    """
    length, shorter, alive, kept = FIRST_BYTES, 0, None, []
    while True:
        found = docs.mapInArrow(_prefixes(length, shorter, alive), "lang string, source string, term binary, whole boolean, code long, docs long, n long")
        by_source = found.groupBy("lang", "term", "whole", "source").agg(F.min("code").alias("code"), F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        level = stored(by_source.groupBy("lang", "term", "whole")
                       .agg(F.min("code").alias("code"), F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources"))
                       .where(F.col("docs") >= min_docs), "prefixes")
        kept.append(level.where("whole"))
        longer = level.where("NOT whole")
        if longer.isEmpty():
            break
        alive = bit_filter(longer, "code", _FILTER_BITS)
        length, shorter = 2 * length, length
    terms = kept[0]
    for level in kept[1:]:
        terms = terms.union(level)
    return terms.select("lang", F.col("term").cast("string").alias("term"), "total", "sources")


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, as a whole number; decimals hold counts of any size exactly."""
    count, total, terms = (c.cast("decimal(18,0)") for c in (count, total, terms))
    return 1 + F.call_function("div", SCALE * (count + SMOOTHING), total + SMOOTHING * terms)


def shares(counts: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    """The same share for numpy: long division, three digits at a time, as the product may not fit into 64 bits."""
    bottom = bottom.astype(np.uint64)
    top = counts.astype(np.uint64) + np.uint64(SMOOTHING)
    out, rest = np.divmod(top, bottom)
    for _ in range(3):
        digits, rest = np.divmod(rest * np.uint64(1000), bottom)
        out = out * np.uint64(1000) + digits
    return out.astype(np.int64) + 1


def _pair_sums(sides: dict[str, list[tuple[str, int]]]):
    """Divergence of every two sources of a language, summed over the terms at hand.

    ``sides`` gives each language its sources and what their counts are divided by.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                names = [name for name, _ in sides[lang]]
                bottom = np.array([n for _, n in sides[lang]], dtype=np.uint64)
                own = batch.filter(pa.array(langs == lang)).column("sources")
                step = max(1, _CELLS // len(names))
                totals = np.zeros((len(names), len(names)), dtype=np.int64)
                for at in range(0, len(own), step):
                    part = own.slice(at, step)
                    counts = np.zeros((len(part), len(names)), dtype=np.int64)
                    entries = part.flatten()
                    column = np.searchsorted(np.array(names, dtype=object), np.array(entries.field("source").to_pylist(), dtype=object))
                    counts[np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()), column] = entries.field("n").to_numpy()
                    p = shares(counts, bottom)
                    for i in range(len(names) - 1):
                        q = p[:, i : i + 1]
                        totals[i, i + 1 :] += ((p[:, i + 1 :] - q) ** 2 // (p[:, i + 1 :] + q)).sum(axis=0)
                for i, name in enumerate(names[:-1]):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(names) - 1 - i)), pa.array([name] * (len(names) - 1 - i)), pa.array(names[i + 1 :]), pa.array(totals[i, i + 1 :])],
                                                     names=["lang", "source", "item", "value"])

    return run


def source_divergence(docs: DataFrame, *, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how sources differ from each other, and by which terms.

    Part ``pair`` compares a source with every other of its language; part
    ``term`` lists the ``top_terms`` terms that it uses more than the language
    does. ``value`` is ``(p - q)**2 / (p + q)``, rounded down, of the shares p and q
    (summed over all terms for a pair). Null text, language and source count as
    empty; a source without terms is compared all the same. The result has a row
    for every two sources, so the list of sources is small next to it and goes to
    every task.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(common_terms(docs, min_docs), "terms")
    per_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    counted = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    sides = stored(docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left").join(per_lang, "lang", "left")
                   .na.fill(0, ["source_total", "lang_total", "terms"]), "sources")

    listed: dict[str, list[tuple[str, int]]] = {}
    for row in sides.orderBy("lang", "source").toLocalIterator():
        listed.setdefault(row.lang, []).append((row.source, row.source_total + SMOOTHING * row.terms))
    for sources in listed.values():
        sources.sort()
    sums = terms.select("lang", "sources").mapInArrow(_pair_sums(listed), "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = sides.select("lang", "source").join(sides.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(both, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = terms.select("lang", "term", "total", F.inline("sources")).join(bounded_broadcast(sides), ["lang", "source"])
    p, q = share(F.col("n"), F.col("source_total"), F.col("terms")), share(F.col("total"), F.col("lang_total"), F.col("terms"))
    over = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = over.withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")).drop("p", "q").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(by_value)).union(top)


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the ``documents`` table differ in each language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
