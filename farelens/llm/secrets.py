"""Credentials in documents, told from copied examples by who else has them.

Candidates are found by pattern, then counted over the whole corpus: a value
that many owners share, or that stands in a large part of one owner's documents,
is an example from some tutorial; one that a single owner has in a small part may
be live, however large the corpus is. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.scratch import stored

#: Kinds in the order of a report: pattern, group with the value, least length of the value, and texts of which one must occur (in lower case) for a match.
PATTERNS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6, ("passw", "secret", "token", "api")),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20, ("akia",)),
    "hex": (r"([0-9a-f]{24,})", 1, 24, ()),
    # Long mixed strings of no known form; they count only if one owner has them.
    "other": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])([A-Za-z0-9+/_-]{20,}+)", 1, 20, ()),
}
BASE = ("assign", "access", "hex")
#: A value found with more owners than this is a copied example.
FEW_OWNERS = 1
#: So is one in more than this share of its owner's documents; a few documents are no sign of copying, however few the owner has.
FEW_SHARE, FEW_DOCUMENTS = 0.01, 10


def _matches(kind: str) -> Column:
    """Array of ``start, kind, end, value`` for the matches of one kind, positions in code points.

    The parts between the matches give the positions: a match starts where the
    parts and matches before it end.
    """
    pattern, group, least, needed = PATTERNS[kind]
    whole, value = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.split("text", pattern, -1).alias("before"))
    kinds = F.lit(list(PATTERNS).index(kind))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["whole"])
        found = F.array(F.struct(start.alias("start"), kinds.alias("kind"), end.alias("end"), x["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    found = F.aggregate(F.filter(steps, lambda x: x["whole"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda x: x["found"])
    possible = F.lit(False) if needed else F.col("text").rlike(pattern)
    for x in needed:
        possible |= F.contains("lowered", F.lit(x))
    return F.when(possible, found).otherwise(empty)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind, comma-joined."""
    names = F.array(*(F.lit(x) for x in PATTERNS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def secret_spans(docs: DataFrame, *, owner: str = "source") -> DataFrame:
    """Credentials in every text of ``docs`` (``doc_id``, ``text`` and an owner column).

    Returns one row per row of ``docs``: ``doc_id``, the counts ``n_assign``,
    ``n_access`` and ``n_hex``, ``base_sha256`` (digest of the spans of these
    kinds), ``spans`` (those and the live-looking strings of no known form),
    ``n_live`` (values that one owner has in a small part of its documents) and
    ``n_example`` (values copied between owners or through many documents). A null text is
    empty. Documents without an owner count as one owner; rows that repeat a
    ``doc_id`` count as one document, those without one each as their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col(owner).cast("string").alias("owner"), text.alias("text")).withColumn("lowered", F.lower("text"))
    found = rows.select("doc_id", "owner", *(_matches(kind).alias(kind) for kind in PATTERNS))
    # Long strings that a known form already covers are left to it.
    known = F.concat(*BASE)
    other = F.filter("other", lambda x: ~F.exists(known, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    found = stored(found.withColumn("other", other).withColumn("row_id", F.monotonically_increasing_id()), "secrets")

    document = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("row_id")).alias("row"))
    each = found.select("row_id", "owner", document.alias("document"), F.explode(F.concat(*PATTERNS)).alias("span")).select(
        "row_id", F.coalesce("owner", F.lit("")).alias("owner"), "document", F.sha2("span.value", 256).alias("name"), "span")
    copies = each.select("name", "owner", "document").distinct().groupBy("name", "owner").agg(F.count("*").alias("documents"))
    counted = copies.groupBy("name").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"), F.min("owner").alias("owner"))
    sizes = found.groupBy(F.coalesce("owner", F.lit("")).alias("owner")).agg(F.count("*").alias("owned"))
    few = (F.col("owners") <= FEW_OWNERS) & (F.col("documents") <= F.greatest(F.lit(FEW_DOCUMENTS), F.col("owned") * FEW_SHARE))
    # Stored, so that Spark can split the join where one value stands in very many documents.
    holders = stored(counted.join(sizes, "owner").select("name", few.alias("live")), "holders")
    live = F.col("live")
    is_other = F.col("span.kind") == len(BASE)
    judged = each.join(holders, "name").groupBy("row_id").agg(
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_example"),
        F.collect_list(F.when(live & is_other, F.col("span"))).alias("live_other"))
    base = _joined(known)
    return found.join(judged, "row_id", "left").select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        F.when(F.size("live_other") > 0, _joined(F.concat(known, "live_other"))).otherwise(base).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every row of the ``documents`` table."""
    return secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
