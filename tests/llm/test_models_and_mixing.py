"""Learned operators by held-out accuracy, mixing by its totals, chat formatting by exact round trips."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from cinelytics.llm import balanced_mix, chat_log, compression_language, severity
from tests.llm.corpus import documents, prose, texts


def test_source_targets_share_everything_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 40), (None, 50), ("d", 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in balanced_mix.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5, 2: a stops at 30 and d at 0; 170 words remain for weights 2, 1 and 2 (null comes last).
    assert found == {"a": 30.0, "b": 68.0, "c": 34.0, "d": 0.0, None: 68.0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(i, i, rng.choice(["a", "b", "c", None]), rng.randint(0, 300)) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, tie long, source string, size long")
    found = balanced_mix.mix(sizes).collect()
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    key = lambda r: (r["doc_id"], r["copies"])
    assert sorted(map(key, found)) == sorted(map(key, balanced_mix.mix(sizes.repartition(3)).collect()))


def test_mix_of_odd_rows_and_of_none(spark):
    assert balanced_mix.mix(balanced_mix.with_sizes(documents(spark))).count() == len(texts())
    assert balanced_mix.mix(balanced_mix.with_sizes(documents(spark, []))).count() == 0


def test_severity_of_held_out_texts(spark):
    # Made-up texts; the insults are invented words with varying endings.
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words = prose(rng, rng.randint(20, 200))
        bad = i % 5 == 0
        for _ in range(rng.randint(2, 8) * bad):
            words.insert(rng.randrange(len(words)), rng.choice(["gruzzle", "blorptic"]) + rng.choice(["", "s", "ish"]))
        rows.append((i, " ".join(words), "en", "s"))
        labels.append((i, int(bad)))
    docs = documents(spark, [*rows, (None, None, None, None), (900, "", None, None)])
    model = severity.fit_severity(docs, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    found = {r["doc_id"]: r for r in severity.grade(docs, model).select("row.doc_id", "severity", "toxic").collect()}
    right = sum(found[i]["toxic"] == bool(bad) for i, bad in labels[400:])
    assert right >= 196
    assert not found[None]["toxic"] and not found[900]["toxic"]
    clean = severity.fit_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert severity.grade(docs, clean).where("toxic").count() == 0


def test_texts_with_a_common_footer_all_teach(spark):
    # Made-up texts; the insult is an invented word, and the footer holds the longest word of each text.
    rng = random.Random(4)
    footer = " unsubscribefromthisextraordinarilylongnewsletter"
    rows = [(i, " ".join(prose(rng, 30) + ["gruzzle"] * (i % 5 == 0)) + footer, "en", "s") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    docs = documents(spark, rows)
    found = severity.grade(docs, severity.fit_severity(docs, labels)).where("toxic").select("row.doc_id").collect()
    assert {r["doc_id"] for r in found} == set(range(0, 200, 5))


def test_a_word_of_two_toxic_texts_is_learned(spark):
    # Made-up texts, one in ten toxic; each invented insult stands in two labelled texts and in one without a label.
    rng = random.Random(6)
    insults = ["gruzzle", "blorptic", "vexnard", "quibzot", "zwackel"]
    rows = [(i, " ".join(prose(rng, 30) + [insults[i // 10 % 5]] * (i % 10 == 0)), "en", "s") for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(100)], "doc_id long, toxic int")
    docs = documents(spark, rows)
    found = severity.grade(docs, severity.fit_severity(docs, labels)).where("toxic").select("row.doc_id").collect()
    assert {r["doc_id"] for r in found} >= set(range(100, 150, 10))


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(prose(rng, rng.randint(15, 200), lang)), lang, "s") for i in range(200) for lang in [("en", "de")[i % 2]]]
    odd = [(300, None, "en", "s"), (301, "", "en", "s"), (302, "12 ?!", "en", "s")]
    dictionaries = compression_language.fit_dictionaries(documents(spark, rows[:100]))
    found = {r["doc_id"]: r["lang_pred"] for r in compression_language.identify(documents(spark, rows[100:] + odd), dictionaries).select("row.doc_id", "lang_pred").collect()}
    assert sum(found[i] == lang for i, _, lang, _ in rows[100:]) >= 98
    assert {found[i] for i in (300, 301, 302)} == {"und"}
    refused = compression_language.identify(documents(spark, rows[100:]), dictionaries, least_margin=1.0)
    assert {r["lang_pred"] for r in refused.collect()} == {"und"}


@given(st.lists(st.sampled_from([*"\\<|>/s[]INST \n", "<|im_end|>", "</s>", "[INST]", "é"])).map("".join))
def test_rendered_messages_read_back(text):
    rendered, start, end = chat_log.render("assistant", text)
    assert chat_log.read_back(rendered) == [("assistant", text)]
    assert chat_log.unescape(rendered[start:end]) == text
    assert not any(c in rendered[start:end] for c in chat_log.CONTROL)


def test_events_fold_into_final_messages(spark):
    # A made-up chat log: a redelivered piece, an edit and a regenerated answer, out of order.
    events = [
        (1, 0, 2, "user", "delta", "lo"), (1, 0, 1, "user", "delta", "hel"), (1, 0, 2, "user", "delta", "lo"),
        (1, 1, 3, "assistant", "delta", "bad"), (1, 1, 4, "assistant", "regenerate", "good"), (1, 1, 5, "assistant", "delta", " day"),
        (1, 2, 6, "user", "delta", "x"), (1, 2, 7, "user", "edit", None), (None, 0, 1, None, "delta", "y"),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, role string, kind string, text string")
    formatted = chat_log.format_conversations(log)
    found = {(r["conv_id"], r["message"]): chat_log.read_back(r["formatted"]) for r in formatted.collect()}
    assert found == {(1, 0): [("user", "hello")], (1, 1): [("assistant", "good day")], (1, 2): [("user", "")], (None, 0): [("", "y")]}
    digests = {r["conv_id"]: r for r in chat_log.conversation_digests(formatted).collect()}
    assert (digests[1]["n_turns"], digests[1]["loss_chars"]) == (3, len("good day"))


def test_pipeline_keeps_columns_until_the_last_step(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count() > 0


def test_rows_without_words_all_stay(spark):
    rows = [(None, None, "en", "a"), (None, None, "de", "b"), (1, "", "en", "a"), (1, " \n", "en", "a"), (2, "one two", "en", "a"), (3, "one two", "en", "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").select("doc_id", "text", "lang", "source")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(rows[:5], key=repr)
