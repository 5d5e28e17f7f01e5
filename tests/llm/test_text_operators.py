"""Near duplicates, shared passages, leaks, personal data and secrets against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from rows import docs, no_docs, odd_docs, sentence

from farelens.llm.components import connected_components
from farelens.llm.decontamination import benchmark_leaks
from farelens.llm.near_duplicates import near_duplicate_groups
from farelens.llm.personal_data import base_spans, personal_data
from farelens.llm.secrets import secret_spans
from farelens.llm.words import LONG_WORD, split_words


def test_equal_words_hash_alike_whatever_their_place_and_case():
    texts = ["Alpha beta", None, "", "beta  ALPHA\talpha", "x" * (LONG_WORD + 5) + " beta", "X" * (LONG_WORD + 5)]
    words = split_words(pa.array(texts))
    own = [words.hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    alpha, beta = own[0]
    assert own[1] == own[2] == []
    assert own[3] == [beta, alpha, alpha]
    assert own[4][1] == beta and own[4][0] == own[5][0]


def _groups(texts: list[str | None]) -> list[int]:
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 2]) for i in range(len(words) - 1)} if len(words) > 1 else {tuple(words)} - {()}

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    return group


def test_near_duplicate_groups_match_all_pairs(spark):
    rng, texts = random.Random(5), [None, "", "one", "One", sentence(1, 40)]
    for base in range(4):
        for _ in range(12):  # copies that differ more and more, so that some links lead only through others
            words = sentence(base, 60).split()
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(60)] = "changed"
            texts.append(" ".join(words))
    found = near_duplicate_groups(docs(spark, texts)).toPandas().sort_values("doc_id")
    assert found["component_id"].tolist() == _groups(texts)
    assert (found["kept"] == (found["doc_id"] == found["component_id"])).all()


def test_near_duplicate_groups_of_odd_rows(spark):
    found = near_duplicate_groups(odd_docs(spark, "a b c")).toPandas()
    assert len(found) == 8
    assert set(found.loc[found["doc_id"].isin([1, 5]), "component_id"]) == {1}
    assert found.loc[found["doc_id"].isna(), "kept"].all() and found.loc[found["doc_id"].isna(), "component_id"].isna().all()
    assert near_duplicate_groups(no_docs(spark)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}}


def test_leaks_are_found_with_other_numbers_and_names(spark):
    item = "When the train with 12 cars leaves for Paris at 9 km each minute then how far does the train with 12 cars go before it stops"
    items = spark.createDataFrame([(7, item), (8, sentence(3, 30)), (9, None), (10, ""), (11, "too short")], "item_id long, text string")
    # Made-up variants of the question: other values, and values that don't fit together.
    again = item.replace("12", "40").replace("9 km", "3 miles").replace("Paris", "Rome")
    mixed_up = item.replace("12", "40", 1).replace("Paris", "Rome")
    texts = [f"{sentence(1, 20)}. {again}. {sentence(2, 20)}", sentence(4, 90), None, "", f"x y {sentence(3, 30)}", mixed_up]
    found = benchmark_leaks(docs(spark, texts), items, consistency=0.9).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (4, 8)}
    assert all(r.coverage > 0.8 and r.consistency == 1.0 for r in found)
    assert benchmark_leaks(odd_docs(spark, item), items).where("doc_id IS NULL").count() == 1
    assert benchmark_leaks(no_docs(spark), items).count() == benchmark_leaks(docs(spark, texts), items.limit(0)).count() == 0


def test_personal_data_by_pattern():
    # Made-up addresses and numbers.
    text = "a.b@x.org, @x.org c@d e@f.gh.i 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (988) 555-2485 +12"
    assert [text[a:b] for a, _, b in base_spans(text)] == ["a.b@x.org", "e@f.gh.i", "1.2.3.4", "5.6.7.8", "+1 (988) 555-2485"]
    assert base_spans("pay 4111-1111-1111-1111 now") == [(4, 2, 23)]


def test_other_mentions_take_the_label_of_what_they_resemble(spark):
    # Made-up person.
    text = "Write jo.smith7@mail.example.com or +1 (988) 555-2485. " + "word " * 300 + "jo.smith7 wrote; call 988-555-2485, not 123-456-7890."
    found = personal_data(docs(spark, [text, None, ""]), "doc_id").orderBy("doc_id").collect()
    assert found[0].redacted.endswith("[email] wrote; call [phone], not 123-456-7890.")
    assert (found[0].n_email, found[0].n_phone, found[0].spans.count("phone")) == (1, 1, 2)
    assert found[1].redacted is None and found[2].spans == ""
    assert personal_data(no_docs(spark), "doc_id").count() == 0


def test_secrets_and_their_owners(spark):
    # Made-up credentials.
    texts = ["é password = 'hunter22x' end", "AKIA" + "A1" * 8 + " and token:ab", "password=example1", "PASSWORD: example1", None, "key " + "0a" * 12 + "g", "id Zk39fLq02mXcV81bTr5w ok"]
    found = {r.doc_id: r for r in secret_spans(docs(spark, texts)).collect()}
    assert found[0].spans == "assign:2:23" and found[0].base_sha256 == hashlib.sha256(b"assign:2:23").hexdigest()
    assert found[1].spans == "access:0:20" and found[5].spans == "hex:4:28" and found[4].spans == ""
    assert (found[2].n_live, found[2].n_example, found[0].n_live) == (0, 1, 1)
    assert found[6].spans == "other:3:23" and found[6].n_assign == 0
    assert secret_spans(odd_docs(spark, texts[0])).count() == 8
    assert secret_spans(no_docs(spark)).count() == 0


def test_a_secret_copied_through_one_owner_is_an_example(spark):
    # Made-up credentials: one in many documents of a single owner, one in two of them.
    texts = ["password=copied1x"] * 20 + ["password=own2key"] * 2
    found = secret_spans(docs(spark, texts, sources=("a",))).groupBy("n_live", "n_example").count().collect()
    assert {tuple(r) for r in found} == {(0, 1, 20), (1, 0, 2)}


def test_a_secret_in_a_small_part_of_many_documents_may_be_live(spark):
    # Made-up credentials among many documents of one owner.
    texts = ["password=live4key"] * 15 + ["password=copied1x"] * 40 + ["plain text"] * 2000
    found = secret_spans(docs(spark, texts, sources=("a",))).groupBy("n_live", "n_example").count().collect()
    assert {tuple(r) for r in found} == {(1, 0, 15), (0, 1, 40), (0, 0, 2000)}


def test_a_question_is_found_beside_its_variants(spark):
    item = "when the train with 12 cars leaves the town at 9 in the morning then how far does it go before 30 people get off and 4 get on"
    # Made-up variants of the question with other values, on one sheet.
    variants = [item.replace("12", a).replace("9", b).replace("30", c).replace(" 4 ", f" {d} ") for a, b, c, d in
                (("71", "2", "55", "8"), ("20", "8", "41", "6"), ("33", "5", "18", "7"), ("64", "3", "90", "1"), ("15", "6", "27", "9"))]
    halves = item.replace("then how", "then you may ask how")
    texts = [". ".join([*variants, item]), f"{variants[0]}. {sentence(1, 50)}. {variants[1]}", halves]
    found = benchmark_leaks(docs(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"), consistency=1.0).collect()
    assert {r.doc_id for r in found} == {0, 1, 2}


def test_questions_of_mostly_values_are_found_word_for_word(spark):
    item = "Sort 12, 7, 93, 41, 5, 18, 66, 2, 30 and 11"
    texts = [f"{sentence(1, 20)} {item}. {sentence(2, 20)}", item.replace("7", "8").replace("5", "6").replace("30", "31"), sentence(3, 40)]
    found = benchmark_leaks(docs(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.coverage) for r in found] == [(0, 1.0)]
