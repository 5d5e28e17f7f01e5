"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

Rows are the leaves of one tree a group (such as a source), in order; the roots of
these trees are the leaves of a tree above. Only every ``LEVELS`` th level is
stored. A proof is put together from aligned subtrees: the levels between two
stored ones are computed again from the lower one, give the siblings, and are
dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.scratch import stored

#: Nodes that become one, and levels from a stored one to the next: a subtree has FANOUT ** LEVELS nodes at its foot.
FANOUT, LEVELS = 3, 3
WIDTH = FANOUT**LEVELS


class Manifest(NamedTuple):
    """Stored levels, leaves first. Each has ``tree, at, n, node``: the node at place ``at`` of the ``n`` in its tree.

    ``groups`` are the levels of the trees, ``top`` those of the tree over their
    roots. The first level of ``groups`` also has ``row``, what a leaf stands for;
    that of ``top`` has the number of the tree.
    """

    groups: list[DataFrame]
    top: list[DataFrame]


def record_hash(*columns: Column) -> Column:
    """SHA-256 of a record: each value after its length in bytes, a null as a dash, so that no two records look alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, group: str, *order: str) -> DataFrame:
    """``nodes`` with ``tree`` (a number that ascends with ``group``, nulls first), ``at`` and ``n``.

    A global sort deals out the rows; each is then numbered by its place in its
    partition and the counts of the partitions before, so that no group needs
    to fit into one task.
    """
    ordered = nodes.orderBy(*[F.asc_nulls_first(c) for c in (group, *order)])
    placed = stored(ordered.withColumn("id", F.monotonically_increasing_id()), "sorted").withColumn("part", F.shiftright("id", 33))
    runs = placed.groupBy("part", F.col(group).alias("run")).agg(F.min("id").alias("low"), F.count("*").alias("rows"))
    whole = Window.partitionBy("run")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select(F.col("part").alias("run_part"), "run", (before - F.col("low")).alias("shift"), F.sum("rows").over(whole).alias("n"), F.min("low").over(whole).alias("tree"))
    return (placed.join(starts, (F.col("part") == F.col("run_part")) & F.col(group).eqNullSafe(F.col("run")))
            .withColumn("at", F.col("id") + F.col("shift")).drop("id", "part", "run_part", "run", "shift"))


def _above(nodes: Column) -> Column:
    """The level above: every ``FANOUT`` consecutive nodes, or what is left of them, hashed together."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """Aligned subtrees of a stored level, with the levels inside computed again.

    ``rises`` counts the levels that a tree still has, up to ``LEVELS``; a tree
    that is down to one node stays as it is.
    """
    extra = [c for c in level.columns if c not in ("tree", "at", "n", "node")]
    feet = (level.groupBy("tree", F.floor(F.col("at") / WIDTH).alias("subtree"))
            .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "node", *extra))).alias("feet")))
    inside = feet.withColumn("rises", sum((F.col("n") > FANOUT**k).cast("int") for k in range(LEVELS))).withColumn("level0", F.col("feet.node"))
    for k in range(LEVELS):
        inside = inside.withColumn(f"level{k + 1}", F.when(F.col("rises") > k, _above(F.col(f"level{k}"))).otherwise(F.col(f"level{k}")))
    return inside


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    levels = [stored(leaves, name)]
    while not levels[-1].where("n > 1").isEmpty():
        rows = _subtrees(levels[-1]).select("tree", F.col("subtree").alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"), F.col(f"level{LEVELS}")[0].alias("node"))
        levels.append(stored(rows, name))
    return levels


def build_manifest(records: DataFrame, group: str, *order: str) -> Manifest:
    """The manifest of ``records``, which have a column ``leaf`` with their hash.

    Leaves of a group ascend by ``order``, nulls first, then by their hash. Null
    is a group of its own. No rows give a manifest without nodes.
    """
    rows = records.select(F.col(group).alias("group"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)], F.col("leaf").alias("node"), F.struct(*records.columns).alias("row"))
    leaves = _numbered(rows, "group", *[f"order{i}" for i in range(len(order))], "node").select("tree", "at", "n", "node", "row")
    groups = _levels(leaves, "manifest")
    roots = groups[-1].select(F.lit(0).alias("all"), F.col("tree").alias("number"), "node")
    return Manifest(groups, _levels(_numbered(roots, "all", "number").select("tree", "at", "n", "node", "number"), "manifest-top"))


def _siblings(k: int) -> Column:
    """What stands before and after a node of level ``k`` in its run; ``foot`` is the place of the leaf below."""
    nodes, at = F.col(f"level{k}"), F.floor(F.col("foot") / FANOUT**k).cast("int")
    place = at % FANOUT
    return F.struct(F.array_join(F.slice(nodes, at - place + 1, place), "").alias("left"), F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - place), "").alias("right"))


def _with_steps(level: DataFrame, above: DataFrame | None) -> DataFrame:
    """Nodes of a stored level with their siblings on the way up; ``above`` has the same for the next stored level."""
    subtrees = _subtrees(level)
    if above is not None:
        subtrees = subtrees.join(above.withColumnRenamed("at", "subtree"), ["tree", "subtree"])
    kept = [c for c in (above.columns if above is not None else ()) if c not in ("tree", "at", "steps")]
    feet = subtrees.select("*", F.posexplode("feet").alias("foot", "leaf"))
    steps = F.slice(F.array(*[_siblings(k) for k in range(LEVELS)]), 1, F.col("rises"))
    return feet.select("tree", "leaf.*", *kept, (steps if above is None else F.concat(steps, "steps")).alias("steps"))


def _down(levels: list[DataFrame], above: DataFrame | None) -> DataFrame:
    for level in reversed(levels):
        above = _with_steps(level, above).drop("node") if level is not levels[0] else _with_steps(level, above)
    return above


def proofs(manifest: Manifest) -> DataFrame:
    """``row, leaf, subroot, root, steps`` for every leaf.

    ``steps`` lists, from the leaf to the root, the siblings ``left`` and
    ``right`` of the node reached, as one string each (a node alone in its run
    has two empty ones).
    """
    root = manifest.top[-1].select("tree", "at", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("steps"))
    if len(manifest.top) > 1:
        trees = _down(manifest.top[:-1], root)
    else:
        trees = manifest.top[0].join(root, ["tree", "at"])
    subroots = trees.select(F.col("number").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "root", "steps")
    leaves = _down(manifest.groups[:-1], subroots) if len(manifest.groups) > 1 else manifest.groups[0].join(subroots, ["tree", "at"])
    return leaves.select("row", F.col("node").alias("leaf"), "subroot", "root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_manifest(docs: DataFrame) -> DataFrame:
    """Proof of every document, and whether an altered copy would be noticed.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    Trees are the sources. To show that the proofs hold, about half of the
    documents (by a checksum of ``doc_id``) are checked against a text that lost
    its line breaks: ``verified`` is false where that changes the text. Nulls
    have a hash of their own; rows that repeat a ``doc_id`` are leaves of their own.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = stored(docs.select("doc_id", "source", record_hash(*fields, F.col("text")).alias("leaf"), record_hash(*fields, altered).alias("altered")), "leaves")
    found = proofs(build_manifest(leaves, "source", "doc_id"))
    siblings = F.transform("steps", lambda s: F.concat(s["left"], s["right"]))
    checked = found.select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), folded(F.col("row.altered"), F.col("steps")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs for all rows of the ``documents`` table."""
    return document_manifest(spark.read.parquet(f"{data_dir}/documents.parquet"))
