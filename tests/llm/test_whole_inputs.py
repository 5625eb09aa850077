"""Nothing is cut off: whole texts, all sampled texts, all telling words and any number of shards count."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from cinelytics.llm import compression_language, contiguous_shards, piecewise_hash, severity
from tests.llm.corpus import documents, prose


def test_texts_with_the_same_repeated_start_differ():
    rng = random.Random(1)
    repeats = 0
    while repeats < 5:
        line = " ".join(prose(rng, rng.randint(1, 12))) + "\n"
        start = (line * 9000)[:9000]
        one, other = (start + " ".join(prose(rng, 18000))[:36000] for _ in range(2))
        # One line in many ends a chunk in such a text, and then so do all its repeats.
        rolled = piecewise_hash.rolling_hash(line.encode() * 2)[len(line) :]
        repeats += any(int(x) % 1024 == 0 for x in rolled)
        assert piecewise_hash.likeness(*map(piecewise_hash.fingerprint, (one, other))) < 0.7, line


def test_repeats_give_a_short_fingerprint():
    for text in ("a" * 50_000, "\0" * 50_000, "ab\n" * 20_000, "é" * 700):
        assert len(piecewise_hash.fingerprint(text)) < 600
        assert piecewise_hash.likeness(piecewise_hash.fingerprint(text), piecewise_hash.fingerprint(text)) == 1.0


def test_every_sampled_text_is_in_the_dictionary(spark):
    rng = random.Random(2)
    # Made-up texts of one language, each all of a word of its own behind a long common header.
    header = "terms of use " * 40
    rows = [(i, header + f"w{i:03d}x " * 2000, "en", "s") for i in range(compression_language.TEXTS_PER_LANGUAGE)]
    rng.shuffle(rows)
    raw = compression_language.fit_dictionaries(documents(spark, rows))["en"]
    assert len(raw) <= compression_language.DICTIONARY_BYTES
    assert sum(f"w{i:03d}x".encode() in raw for i in range(len(rows))) >= 0.9 * len(rows)


def test_many_shards_stay_even(spark):
    docs = spark.range(100_000, 200_000).selectExpr("id as doc_id", "cast(id as string) as text")
    sizes = [r["count"] for r in contiguous_shards.assign_shards(docs, 20_000).groupBy("shard").count().collect()]
    assert len(sizes) == 20_000
    assert max(sizes) <= 6


def test_all_telling_words_are_learned(spark, monkeypatch):
    # Made-up texts; each invented insult stands in a few toxic ones.
    rng = random.Random(3)
    insults = ["".join(rng.choices("bcdfgklmpqvwxz", k=8)) for _ in range(40)]
    rows = [(i, " ".join(prose(rng, 20) + [insults[i // 2 % 40]] * (i % 2)), "en", "s") for i in range(800)]
    monkeypatch.setattr(severity, "MOST_TERMS", 10, raising=False)
    model = severity.fit_severity(documents(spark, rows), spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, toxic int"))
    found = severity.grade(documents(spark, rows), model).where("toxic").count()
    assert found >= 390


def test_rows_that_differ_in_their_source_alone_are_mixed_apart(spark):
    rows = [(1, "one two three", "en", source) for source in ["a"] * 40 + ["b"] * 38 + [None] * 2]
    taken = Counter(r["source"] for r in corpus_pipeline.mix_sources(spark, documents(spark, rows), "").collect())
    # 80 texts by weights 5, 2 and 1, of which the missing source can give 6 at most.
    assert taken.total() == 80 and taken[None] == 6
    assert abs(taken["a"] - 74 * 5 / 7) < 1.5 and abs(taken["b"] - 74 * 2 / 7) < 1.5
