"""From raw documents to a training mix, in stages that each read what the one before kept.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``run`` writes
the result of every stage to the cluster's shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.decontamination import benchmark_leaks
from farelens.llm.mixing import mixed
from farelens.llm.near_duplicates import near_duplicate_groups
from farelens.llm.personal_data import personal_data
from farelens.llm.scratch import stored
from farelens.llm.toxicity import THRESHOLD, toxicity_scores

#: Words in a shingle when near duplicates are dropped: shorter ones also match texts that merely share phrases.
SHINGLE_WORDS = 5


def _apart(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with every column but the ``used`` ones renamed, and how to select the original columns again.

    A stage can so add columns of any name without touching the user's own.
    """
    names = [c if c in used else f"own {i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(f"`{n}`").alias(c) for n, c in zip(names, docs.columns, strict=True)]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    docs, original = _apart(docs, "doc_id", "text")
    scored = toxicity_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col("score") < THRESHOLD).select(original)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows that share a ``doc_id`` but not their text are documents of their own; of
    rows that repeat both, one remains. Rows without a ``doc_id`` all stay.
    """
    docs, original = _apart(docs, "doc_id", "text")
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = docs.join(repeated, "doc_id", "left_anti").withColumn("key", F.col("doc_id").cast("long"))
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn("key", F.xxhash64("doc_id", "text"))
    keyed = once.unionByName(again)
    groups = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words=SHINGLE_WORDS)
    dropped = stored(groups.where("NOT kept").select(F.col("doc_id").alias("key")).distinct(), "dropped")
    return keyed.join(dropped, "key", "left_anti").select(original)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    docs, original = _apart(docs, "doc_id", "text")
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = stored(leaks.select("text_key").distinct(), "leaked")
    return docs.withColumn("text_key", F.xxhash64("text")).join(leaked, "text_key", "left_anti").select(original)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    docs, original = _apart(docs, "text", "n_chars")
    kept = [c for c in docs.columns if c != "text"]
    clean = personal_data(docs, *kept).withColumnRenamed("redacted", "text")
    if "n_chars" in kept:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(original)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated so that small sources count for more, in random order."""
    return mixed(docs, length="n_chars" if "n_chars" in docs.columns else None)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix made from the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
