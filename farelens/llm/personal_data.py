"""Personal data in documents, with labels kept consistent across each document.

Addresses and numbers of a clear form are found by pattern. Other mentions of
the same person's data (a number without its prefix, the name part of an email
address) are nodes of a conditional random field. Skip edges tie a mention to
the earlier one that it resembles, however far back, and loopy message passing
settles the labels of a document together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_ANY = re.compile(r"[0-9@]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Digits at the end of a number that make two numbers alike, and letters that a name part needs.
_ALIKE_DIGITS, _ALIKE_LETTERS = 7, 5
#: A mention gets a label that is at least this likely.
_LIKELY = 0.5
#: Most that a mention's form alone can say for its being personal.
_FORM_ALONE = 0.3
_ROUNDS = 12


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the data found by pattern, in order."""
    if not _ANY.search(text):
        return []
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _mentions(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, str, int]]:
    """``start, end, key, label`` of all nodes; equal keys are alike, label 0 is not (yet) personal."""
    nodes, names = [], set()
    for start, kind, end in base:
        whole = text[start:end]
        if kind == 0:
            key = whole.partition("@")[0].lower()
            names.add(key)
        else:
            key = whole if kind == 1 else _NOT_DIGIT.sub("", whole)[-_ALIKE_DIGITS:]
        nodes.append((start, end, key, kind + 1))
    taken = np.zeros(len(text) + 1, dtype=bool)
    for start, _, end in base:
        taken[start:end] = True
    for m in _NUMBER.finditer(text):
        if not taken[m.start() : m.end()].any():
            nodes.append((m.start(), m.end(), _NOT_DIGIT.sub("", m[0])[-_ALIKE_DIGITS:], 0))
    names = sorted((x for x in names if len(x) >= _ALIKE_LETTERS), key=len, reverse=True)
    if names:
        for m in re.finditer(rf"(?<![\w.%+-])(?:{'|'.join(map(re.escape, names))})(?![\w@%+-])", text, re.I | re.A):
            if not taken[m.start() : m.end()].any():
                nodes.append((m.start(), m.end(), m[0].lower(), 0))
    return sorted(nodes)


def _shape(text: str, start: int, end: int) -> int:
    """Small class of a mention's form: digits, up to 19, or 0 for a name."""
    digits = len(_NOT_DIGIT.sub("", text[start:end]))
    return 0 if "@" in text[start:end] or digits < _ALIKE_DIGITS else min(digits, 19)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often mentions of each form have each label by pattern, and labels of alike neighbours agree."""
    seen = np.zeros((21, len(KINDS) + 1), dtype=np.int64)
    for batch in batches:
        for value in batch.column("text"):
            text = value.as_py() or ""
            base = base_spans(text)
            if not base:
                continue
            before: dict[str, int] = {}
            for start, end, key, label in _mentions(text, base):
                seen[_shape(text, start, end), label] += 1
                if label and before.get(key):
                    seen[20, int(before[key] == label)] += 1
                before[key] = label
    form, label = np.nonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (form, label, seen[form, label])], names=["form", "label", "n"])


def _labels(evidence: np.ndarray, edges: np.ndarray, tie: float) -> np.ndarray:
    """Label probabilities of all nodes by loopy message passing in log space."""
    if not len(edges):
        return np.exp(evidence - np.logaddexp.reduce(evidence, axis=1, keepdims=True))
    source, target = np.concatenate((edges, edges[:, ::-1])).T
    back = np.concatenate((np.arange(len(edges)) + len(edges), np.arange(len(edges))))
    messages = np.zeros((len(source), evidence.shape[1]))
    for _ in range(_ROUNDS):
        beliefs = evidence.copy()
        np.add.at(beliefs, target, messages)
        out = beliefs[source] - messages[back]
        same, other = out + tie, np.logaddexp.reduce(out, axis=1, keepdims=True)
        new = np.logaddexp(same, other)
        messages = 0.5 * messages + 0.5 * (new - np.logaddexp.reduce(new, axis=1, keepdims=True))
    beliefs = evidence.copy()
    np.add.at(beliefs, target, messages)
    return np.exp(beliefs - np.logaddexp.reduce(beliefs, axis=1, keepdims=True))


def find_spans(text: str, unary: np.ndarray, tie: float) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """``start, kind, end`` of the spans found by pattern, and of those with the random field's added."""
    base = base_spans(text)
    nodes = _mentions(text, base) if base else []
    if len(nodes) == len(base):
        return base, base
    evidence = np.array([unary[_shape(text, start, end)] for start, end, _, _ in nodes])
    edges, before = [], {}
    for i, (_, _, key, label) in enumerate(nodes):
        if label:  # what the patterns find is certain
            evidence[i] = -30.0
            evidence[i, label] = 0.0
        if key in before:
            edges.append((before[key], i))
        before[key] = i
    chances = _labels(evidence, np.array(edges, dtype=np.int64).reshape(-1, 2), tie)
    best = chances.argmax(axis=1)
    added = [(start, int(best[i]) - 1, end) for i, (start, end, _, label) in enumerate(nodes) if not label and best[i] and chances[i, best[i]] >= _LIKELY]
    return base, sorted([*base, *added])


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _find(unary: np.ndarray, tie: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, counts, digests, spans = [], [], [], []
            for value in batch.column("text"):
                text = value.as_py()
                base, found = find_spans(text or "", unary, tie)
                clean.append(redacted(text, found) if found else text)
                counts.append(np.bincount([kind for _, kind, _ in base], minlength=len(KINDS)) if base else np.zeros(len(KINDS), np.int64))
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                spans.append(_joined(found))
            grid = np.array(counts, dtype=np.int64).reshape(-1, len(KINDS))
            rest = [x for x in batch.schema.names if x != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in rest), pa.array(clean, pa.string()), *(pa.array(grid[:, i]) for i in range(len(KINDS))), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                names=[*rest, "redacted", *(f"n_{x}" for x in KINDS), "base_sha256", "spans"])

    return run


def personal_data(docs: DataFrame, *keep: str) -> DataFrame:
    """Personal data in every text of ``docs``, and the text without it.

    Returns the columns ``keep`` of ``docs``, ``redacted``, the counts
    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` (digest) of what the
    patterns find, and ``spans``: these and the mentions tied to them, as
    ``kind:start:end`` in code points. A null text has no data and stays null.

    The random field is fitted to all of ``docs``: how likely each label is for
    a mention's form, and how often alike mentions agree.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    seen = texts.mapInArrow(_counts, "form long, label long, n long").groupBy("form", "label").agg(F.sum("n").alias("n")).collect()
    counts = np.full((21, len(KINDS) + 1), 0.5)
    for row in seen:
        counts[row.form, row.label] += row.n
    chances = counts[:20] / counts[:20].sum(axis=1, keepdims=True)
    # Form alone never makes a mention personal; it takes a tie to data that a pattern finds.
    chances[:, 1:] *= np.minimum(1, _FORM_ALONE / chances[:, 1:].sum(axis=1, keepdims=True))
    chances[:, 0] = 1 - chances[:, 1:].sum(axis=1)
    unary = np.log(np.maximum(chances, 1e-3))
    tie = float(np.log(counts[20, 1] / counts[20, 0])) + 2 * float(-np.log(1e-3))

    kept = docs.select(*keep, F.col("text").cast("string").alias("text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"), "redacted string",
                        *(f"n_{x} long" for x in KINDS), "base_sha256 string", "spans string"])
    return kept.mapInArrow(_find(unary, tie), schema)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of the ``documents`` table."""
    return personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id").drop("redacted")
