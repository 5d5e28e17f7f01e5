"""Removal of repeated stretches and the suffix sort behind it, against plain comparisons."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from rows import docs, no_docs, odd_docs, sentence

from farelens.llm import repeated_text
from farelens.llm.repeated_text import WINDOW, without_repeated_text
from farelens.llm.suffixes import eight_bytes, suffix_ranks


def test_suffixes_rank_like_sorted_strings():
    rng = random.Random(1)
    for _ in range(200):
        length, letters = rng.choice((5, 16, 40, 61)), b"ab\x00\xff"[: rng.randint(1, 4)]
        data = bytes(rng.choice(letters) for _ in range(rng.randint(length, 300)))
        places = [rng.randrange(len(data) - length + 1) for _ in range(rng.randint(1, 60))]
        groups = [rng.randrange(3) for _ in places]
        keys = [(g, data[p : p + length]) for g, p in zip(groups, places, strict=True)]
        words = eight_bytes(np.frombuffer(data + bytes(8), np.uint8))
        assert suffix_ranks(words, np.array(places), np.array(groups), length).tolist() == [sum(k < x for k in keys) for x in keys]


def _expected(rows) -> list[tuple]:
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i : i + WINDOW] for t in texts for i in range(len(t) - WINDOW + 1))
    out = []
    for row, text in zip(rows, texts, strict=True):
        spans: list[list[int]] = []
        for i in range(len(text) - WINDOW + 1):
            if seen[text[i : i + WINDOW]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + WINDOW
                else:
                    spans.append([i, i + WINDOW])
        gone = {i for a, b in spans for i in range(a, b)}
        out.append((row.doc_id, len(text), spans, bytes(c for i, c in enumerate(text) if i not in gone)))
    return sorted(out, key=str)


def _found(frame) -> list[tuple]:
    return sorted(((r.doc_id, r.n_bytes, [list(s) for s in r.removed], bytes(r.kept)) for r in without_repeated_text(frame).collect()), key=str)


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 1])
def test_repeated_stretches_go_byte_for_byte(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    passage, line = sentence(1, 90), "é" * 55 + sentence(2, 15)
    texts = [f"{sentence(10 + i, 20)} {passage[i * 7 :]} {sentence(40 + i, 9)}" for i in range(8)]  # each holds a shorter end
    texts += [f"{sentence(60 + i, 30)}\n{line}\n{sentence(80 + i, 30)}" for i in range(8)]  # a common line, shorter than a window
    texts += ["ab" * 300, sentence(5, 120), sentence(5, 120), sentence(6, 200)[: WINDOW], sentence(6, 200)[1 : WINDOW + 1]]
    texts += [passage[:250] + "é" + passage[250:], None, ""]
    frame = docs(spark, texts)
    found = _found(frame)
    assert found == _expected(frame.collect())
    assert sum(bool(r[2]) for r in found) > 10


def test_repeated_stretches_of_odd_rows(spark):
    frame = odd_docs(spark, sentence(3, 80))
    assert _found(frame) == _expected(frame.collect())
    assert _found(no_docs(spark)) == []


def test_very_long_texts_are_cut_right_across_blocks(spark):
    rng = random.Random(8)
    base = "".join(rng.choices("abcdefgh ", k=2 * repeated_text.BLOCK + 5000))
    at = repeated_text.BLOCK - 150  # the passage crosses from one block to the next
    frame = docs(spark, [base, f"begin#{base[at : at + 400]}# end"])
    found = _found(frame)
    spans = {r[0]: r[2] for r in found}
    assert spans[1] == [[6, 406]] and spans[0] == [[at, at + 400]]
