"""The Merkle manifest against trees built whole."""

from __future__ import annotations

import zlib
from hashlib import sha256

from pyspark.sql import functions as F
from rows import docs, no_docs, odd_docs, sentence

from farelens.llm.merkle import build_manifest, document_manifest, folded, proofs, record_hash


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _record(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings of every leaf on the way up."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(below):
            run = i - i % 3
            for leaf in leaves:
                steps[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        below = [sum(below[i : i + 3], []) for i in range(0, len(below), 3)]
    return nodes[0], steps


def _expected(rows) -> list[tuple]:
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = [(r, _record(r.doc_id, r.source, r.lang, r.n_chars, r.text)) for r in rows if r.source == source]
        own.sort(key=lambda x: (x[0].doc_id is not None, x[0].doc_id or 0, x[1]))
        trees.append((own, *_tree([leaf for _, leaf in own])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, steps), upper in zip(trees, above, strict=True):
        for (r, leaf), lower in zip(own, steps, strict=True):
            text = r.text
            if text is not None and r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            found = _record(r.doc_id, r.source, r.lang, r.n_chars, text)
            for left, right in lower + upper:
                found = _hash(left, found, right)
            out.append((r.doc_id, leaf, subroot, root, _hash(*(a + b for a, b in lower + upper)), found, found == root))
    return sorted(out, key=str)


def _found(frame) -> list[tuple]:
    return sorted((tuple(r) for r in document_manifest(frame).collect()), key=str)


def test_manifest_equals_whole_trees_of_any_size(spark):
    texts = [f"{sentence(i, 3)}\n{i}" for i in range(130)]
    # One source with most rows, and others whose last runs are full, short and single.
    sources = ["hot"] * 9 + ["é", "b", "a"]
    frame = docs(spark, texts, sources)
    found = _found(frame)
    assert found == _expected(frame.collect())
    assert {r[-1] for r in found} == {True, False}


def test_manifest_of_odd_rows(spark):
    frame = odd_docs(spark, "a\nb" * 100_000)
    assert _found(frame) == _expected(frame.collect())
    one = docs(spark, ["alone"])
    assert _found(one) == _expected(one.collect())
    assert _found(no_docs(spark)) == []


def test_only_every_third_level_is_stored(spark):
    leaves = spark.range(100).select("id", F.lit("x").alias("part"), record_hash(F.col("id")).alias("leaf"))
    manifest = build_manifest(leaves, "part", "id")
    assert [level.count() for level in manifest.groups] == [100, 4, 1]
    found = proofs(manifest).withColumn("again", folded(F.col("leaf"), F.col("steps")))
    assert found.where("again <> root").isEmpty()
    assert found.where("size(steps) <> 5").isEmpty()
