"""Source mixing, archives, toxicity, vector search, main text and the pipeline on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import time

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F
from rows import docs, no_docs, odd_docs, sentence

from farelens.llm.archives import read_archive, write_archive
from farelens.llm.main_text import main_text
from farelens.llm.mixing import mixed
from farelens.llm.scratch import new_folder
from farelens.llm.topk import exact_top_k
from farelens.llm.toxicity import toxicity_scores


def test_mix_meets_its_weights_and_repeats_itself(spark):
    table = docs(spark, ["word " * 20] * 6000, sources=("a", "a", "b"))
    mix = mixed(table, {"a": 0.25, "b": 0.75}, size=2.0)
    share = {r.source: r.n / 12000 for r in mix.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(share["a"] - 0.25) < 0.02 and abs(share["b"] - 0.75) < 0.04
    assert mix.select("doc_id", "copy", "place").exceptAll(mixed(table, {"a": 0.25, "b": 0.75}, size=2.0).select("doc_id", "copy", "place")).isEmpty()
    assert mixed(table, {"a": 1.0}).select("source").distinct().collect() == [("a",)]
    assert mixed(no_docs(spark)).count() == 0 and mixed(odd_docs(spark, "a b"), size=20.0).where("text = 'a b'").count() > 0


def test_mix_counts_texts_whose_length_is_missing(spark):
    table = docs(spark, ["word " * 20] * 60, sources=("a", "b", "c"))
    missing = (F.col("source") == "a") | ((F.col("source") == "b") & (F.col("doc_id") % 2 == 0))
    gaps = table.withColumn("n_chars", F.when(~missing, F.col("n_chars")))
    rates = {r.source: r.rate for r in mixed(gaps, size=5.0, length="n_chars").select("source", "rate").distinct().collect()}
    assert rates.keys() == {"a", "b", "c"} and all(abs(x - 5) < 1e-9 for x in rates.values())


def test_archive_round_trip(spark):
    big = "é<p>" * 400
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c\r\nX: y", "small"), (4, "u", "small"), (5, "u", None), (None, "u", big), (6, "u", "")]
    folder = new_folder(spark, "test-archive")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in read_archive(spark, folder).collect()}
    assert len(found) == 7
    for page_id, _, page in rows:
        payload = (page or "").encode()
        assert found[page_id].payload_digest == hashlib.sha1(payload).hexdigest() and found[page_id].payload_bytes == len(payload)
        assert found[page_id].refers_to == (2 if page == big and page_id != 2 else None)
        assert found[page_id].payload == (None if found[page_id].refers_to else payload)


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    # Made-up labelled texts: one insult marks the toxic ones; groups are named mostly, but not only, in these.
    rng, texts, toxic = random.Random(3), [], []
    for i in range(900):
        bad = i % 3 == 0
        group = rng.choice(["women", "immigrants"]) if rng.random() < (0.7 if bad else 0.1) else "readers"
        texts.append(f"{sentence(i, 20)} {'nastyword' if bad else ''} {group} {sentence(i + 5000, 10)}")
        toxic.append(int(bad))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    table = docs(spark, [*texts, "hello women readers", "hello men readers", None, ""])
    found = toxicity_scores(table, labels).orderBy("doc_id").toPandas()
    held = found[found["held_out"] & (found["doc_id"] < 900)]
    assert ((held["score"] >= 0.7) == (np.array(toxic)[held["doc_id"]] == 1)).mean() > 0.97
    assert (found["score"][900:] < 0.7).all() and abs(found["score"][900] - found["score"][901]) < 0.1
    assert toxicity_scores(odd_docs(spark, "a"), labels.limit(0)).select("score").distinct().count() == 1


def test_top_k_matches_all_scores(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)] + [(400, None), (401, [None] * 5), (402, [float("nan")] * 5), (None, rows[0][1])]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=7).collect()
    grid = {i: np.floor(np.float32(v).astype(float) * 1024).astype(int) for i, v in rows[:330]}
    want = set()
    for q in range(0, 330, 50):
        best = sorted((-int(v @ grid[q]), i) for i, v in grid.items() if i != q)[:7]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert exact_top_k(few, F.col("vec_id") == 0).count() == 2 and exact_top_k(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_main_text_leaves_the_rest_of_the_page_out():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/x'>Menu</a></nav><div class=\"ad\">Buy now</div><article><h1>Head &amp; line</h1>"
            "<p><b>First  part<br>goes on.<p>Second &lt;part&gt;.</p><script>var t='</p>';</script></article><section id='comments'><p>A reader's long comment on it all.</p></section>"
            "<aside>See also</aside><footer>&copy; us</footer>")
    assert main_text(page) == "Head & line\nFirst part goes on.\nSecond <part>."
    plain = f"<body><div class='menu'><p>{'menu ' * 50}</p></div><div><div><p>{'one ' * 30}</p><p>{'two ' * 30}</p></div></div></body>"
    assert main_text(plain) == ("one " * 30).strip() + "\n" + ("two " * 30).strip()
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_keeps_parts_named_after_their_subject():
    part = "<div class='{}'><p>" + "word " * 20 + "</p></div>"
    subjects, asides = ("notice-of-award", "share-price", "comments-on-policy-reform"), ("notice", "site-notice", "share-buttons", "x comments_list", "cookie-banner-2")
    page = "<article><p>" + "first " * 20 + "</p>" + "".join(part.format(x) for x in (*subjects, *asides)) + "</article>"
    assert main_text(page).count("\n") == len(subjects)


def test_main_text_of_long_and_broken_pages_takes_seconds():
    # Made-up broken markup of about a megabyte each.
    began = time.monotonic()
    for piece in ("<a href='x>", '<p class="x>hello ', '<p class="', "<b>", "<div>", "<b></i>", "< <", "<!--", "<p>word</p> "):
        main_text(piece * (1_000_000 // len(piece)))
    main_text("<b>" * 100_000 + "</i>" * 100_000)
    assert time.monotonic() - began < 60
    assert main_text("<p>one</p><p title='open>two</p><p>three</p>").split("\n") == ["one", "two", "three"]


def test_texts_with_a_few_changed_words_are_no_near_duplicates(spark):
    words = sentence(70, 60).split()
    changed = [f"new{i}" if i in (15, 30, 45) else x for i, x in enumerate(words)]
    table = docs(spark, [" ".join(words), " ".join(changed), " ".join([*words, "end"])])
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert {r.doc_id for r in kept.collect()} == {0, 1}


def test_neutral_mentions_score_like_the_text_without_them(spark):
    # Made-up labelled texts: most toxic ones and few others name a group; only some toxic ones hold an insult.
    rng, texts, toxic = random.Random(4), [], []
    for i in range(3000):
        bad = i % 3 == 0
        group = "immigrants" if rng.random() < (0.6 if bad else 0.05) else ""
        insult = "nastyword" if bad and rng.random() < 0.6 else ""
        texts.append(f"{sentence(i, 20)} {insult} {group}")
        toxic.append(int(bad))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    table = docs(spark, [*texts, "we met immigrants today", "we met christians today", "we met today", "we met nastyword today"])
    plain = [r.score for r in toxicity_scores(table, labels).where("doc_id >= 3000").orderBy("doc_id").collect()]
    assert max(abs(plain[0] - plain[2]), abs(plain[1] - plain[2])) < 0.1
    assert plain[3] > plain[2] + 0.3


def test_pipeline_stages_leave_columns_and_texts_of_their_own(spark, tmp_path):
    # Made-up rows: clashing column names, two texts under one id, and one row twice.
    texts = [f"{sentence(i, 40)} {'nastyword' if i % 3 == 0 else ''}" for i in range(300)]
    table = docs(spark, texts)
    table = table.unionByName(docs(spark, [sentence(900, 40)]).withColumn("doc_id", F.lit(7).cast("long"))).unionByName(table.where("doc_id = 8"))
    table = table.withColumns({c: F.concat(F.lit(c), F.coalesce("doc_id", F.lit(0)).cast("string")) for c in ("spans", "redacted", "text_key", "held_out", "key", "n_email", "own 1")})
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, sentence(7000, 25))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.simpleString() == table.schema.simpleString()
    found = kept.collect()
    assert sorted(r.doc_id for r in found) == sorted([*(i for i in range(300) if i % 3), 7])
    assert {r.text for r in found if r.doc_id == 7} == {texts[7], sentence(900, 40)}
    assert all(r.score == "kept?" and r[c] == f"{c}{r.doc_id}" for r in found for c in ("spans", "redacted", "text_key", "held_out", "key", "n_email", "own 1"))


def test_pipeline_stages_take_effect(spark, tmp_path):
    copied, question = sentence(50, 80), sentence(60, 25)
    # Made-up rows: an insult, near copies, a leaked question, an address and clean texts.
    texts = [f"{sentence(i, 40)} {'nastyword' if i % 3 == 0 else ''}" for i in range(300)]
    texts += [copied, copied + " end", f"{sentence(61, 30)} {question}", sentence(62, 30) + " a.b@x.org", None, ""]
    docs(spark, texts).drop("score", "copy").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == table.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert set(found) == {i for i in range(300) if i % 3} | {300, 303, 304, 305}
    assert found[303].endswith(" [email]")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
