"""Ranked search, spelling variants and text likelihoods against plain versions that look at everything."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from cinelytics.llm import lexical_ranking, spelling_variants, subword_lattice
from tests.llm.corpus import documents, prose, texts

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def ranked_by_hand(docs: list[tuple], items: list[tuple], best: int = 20) -> list[tuple]:
    find = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+").findall
    bags = [(doc[0], Counter(find((doc[1] or "").translate(LOWER)))) for doc in docs]
    count, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    holding = Counter(word for _, bag in bags for word in bag)
    rows = []
    for item_id, text in items:
        wanted, found = find((text or "").translate(LOWER)), []
        for doc_id, bag in bags:
            m = 100 - 25 + 25 * bag.total() * count // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holding[w] + 1))) * (1_000_000_000 * bag[w] // (1000 * bag[w] + 12 * m))
                for w in wanted
                if w in bag
            )
            if score > 0:
                found.append((-score, doc_id is not None, doc_id or 0, doc_id))
        rows += [(item_id, rank, doc_id, -less) for rank, (less, _, _, doc_id) in enumerate(sorted(found)[:best], 1)]
    return rows


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_best_documents_equal_a_full_comparison(spark, monkeypatch):
    rng = random.Random(3)
    docs = texts() + [(100 + i, "One two, two three", "en", "s1") for i in range(30)]
    asked = [(i, " ".join(prose(rng, rng.choice([1, 8, 40])))) for i in range(12)] + [(20, None), (21, "?!"), (22, "two THREE two"), (23, "nowhere")]
    wanted = ranked_by_hand(docs, asked)
    key = lambda row: repr(row)
    found = lexical_ranking.search(documents(spark, docs), items(spark, [*asked, asked[0]]))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(wanted, key=key)
    # The same in several passes, with small matrices.
    monkeypatch.setattr(lexical_ranking, "BLOCK_BYTES", 500)
    monkeypatch.setattr(lexical_ranking, "MATRIX_CELLS", 1)
    found = lexical_ranking.search(documents(spark, docs).repartition(3), items(spark, asked))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(wanted, key=key)


def test_nothing_to_search_or_to_search_for(spark):
    assert lexical_ranking.search(documents(spark, []), items(spark, [(1, "one two")])).count() == 0
    assert lexical_ranking.search(documents(spark), items(spark, [])).count() == 0
    assert lexical_ranking.search(documents(spark), items(spark, [(1, None)])).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_pairs(spark):
    # Made-up words over few letters, so that many are near each other and letter pairs repeat.
    rng = random.Random(8)
    counts = {"".join(rng.choices("abé", k=rng.randint(7, 10))): rng.choice([2, 3, 30, 400, 5000]) for _ in range(500)}
    near = {w: [v for v in counts if one_letter_apart(v, w)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v.encode()), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    wanted = {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    found = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert set(map(tuple, found.collect())) == wanted
    assert len({w for w in counts if forms[w] and forms[forms[w]]}) > 0


def test_words_that_are_counted(spark):
    rows = [(1, "Kitchens, KITCHENS and kitchen", "en", "s"), (2, "Übungen ÜBUNGEN übungen", "de", "s"), (2, None, None, None), (None, "kitchen's übungen", "en", "s")]
    found = {r["word"]: r["n"] for r in spelling_variants.count_words(documents(spark, rows)).collect()}
    # Only A-Z are lower-cased, and an apostrophe ends a word.
    assert found == {"kitchens": 2, "kitchen": 2, "Übungen": 2, "übungen": 2}
    empty = spelling_variants.count_words(documents(spark, []), 31)
    assert spelling_variants.group_variants(empty).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return subword_lattice.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_every_way_to_write_a_word_counts(pieces):
    known = dict(zip(pieces.hashes.tolist(), pieces.log_p[0]))

    def log_p(piece: bytes) -> float:
        return known.get(subword_lattice.piece_hash(piece), -math.inf)

    def written(rest: bytes) -> float:
        return 1.0 if not rest else sum(math.exp(log_p(rest[:i])) * written(rest[i:]) for i in range(1, len(rest) + 1))

    words = [b"the", b"cats", "é-ß".encode(), b"\xff\x00x", b"a"]
    expected = [written(b" " + word) for word in words]
    assert np.allclose(np.exp(pieces.log_probabilities(words)[0] - pieces.log_end[0]), expected)
    # In all ways to write a word, its pieces add up to the word.
    sizes = np.zeros(len(pieces.hashes))
    for piece in {w[i:j] for w in (b" the", b" cats") for i in range(5) for j in range(i + 1, 6)}:
        if log_p(piece) > -math.inf:
            sizes[np.searchsorted(pieces.hashes, np.uint64(subword_lattice.piece_hash(piece)))] = len(piece)
    assert np.isclose(pieces.expected_uses([b"the", b"cats"], 0) @ sizes, 9)


def test_base_score_and_counts(spark, pieces):
    docs = texts()
    held_out = lambda doc: doc[0] is not None and doc[0] % 5 == 0
    tokens = lambda doc: [*(doc[1] or "").translate(LOWER).encode().split(), None]
    learned = Counter(t for doc in docs if not held_out(doc) for t in tokens(doc))
    total = learned.total()
    wanted = sorted(
        (repr(doc[0]), len(tokens(doc)), sum(t in learned for t in tokens(doc)), round(sum(math.log10((learned[t] + 1) / (total + len(learned) + 1)) for t in tokens(doc)), 3))
        for doc in docs
    )
    table = documents(spark, docs)
    counted = subword_lattice.count_words(table.selectExpr("text", "lang", "coalesce(doc_id % 5 = 0, false) as held_out"))
    scores = subword_lattice.score_words(counted, pieces)
    assert scores.learned_tokens == total
    found = subword_lattice.score_texts(table, scores).collect()
    assert sorted((repr(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in found) == wanted
    assert all(-math.inf < r["score"] < 0 for r in found)
    # Looked up in the table rather than in memory, words count the same, but for what their language tells.
    few = subword_lattice.Scores(scores.table, total, {}, scores.known[-2:], scores.base[-2:], scores.frequent[-2:])
    again = subword_lattice.score_texts(table, few).collect()
    assert sorted((repr(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in again) == wanted


def test_likelihood_of_held_out_texts(spark, pieces):
    rng = random.Random(1)
    vocabulary = {lang: prose(rng, 400, lang) for lang in ("en", "de")}
    # One word in 50 is new.
    write = lambda lang: [w if rng.random() > 0.02 else prose(rng, 1, lang)[0] + "er" for w in rng.choices(vocabulary[lang], k=100)]
    rows = [(i, " ".join(write(lang)), lang, "s") for i in range(300) for lang in [("en", "de")[i % 2]]]
    counted = subword_lattice.count_words(documents(spark, rows).selectExpr("text", "lang", "doc_id % 3 = 0 as held_out"))
    scores = subword_lattice.score_words(counted, pieces)
    found = {r["doc_id"]: r for r in subword_lattice.score_texts(documents(spark, rows[::3]), scores).collect()}
    assert all(r["score"] > r["base_score"] for r in found.values())


def test_unseen_words_of_the_language_are_likelier_than_others(spark, pieces):
    rng = random.Random(2)
    rows = [(i, " ".join(prose(rng, 100)), "en", "s") for i in range(100)]
    unseen = [(i, " ".join(w + "tionings" for w in prose(rng, 20)), "en", "s") for i in range(200, 220)]
    backwards = [(i + 100, text[::-1], lang, source) for i, text, lang, source in unseen]
    table = documents(spark, [*rows, *unseen, *backwards])
    scores = subword_lattice.score_words(subword_lattice.count_words(table.selectExpr("text", "lang", "doc_id >= 200 as held_out")), pieces)
    found = {r["doc_id"]: r["score"] for r in subword_lattice.score_texts(table, scores).collect()}
    assert all(found[i] > found[i + 100] for i, *_ in unseen)


def test_likelihoods_without_training_texts(spark, pieces):
    nothing = subword_lattice.count_words(documents(spark, []).selectExpr("text", "lang", "true as held_out"))
    scores = subword_lattice.score_words(nothing, pieces)
    assert subword_lattice.score_texts(documents(spark, []), scores).count() == 0
    held_out = subword_lattice.count_words(documents(spark).selectExpr("text", "lang", "true as held_out"))
    found = subword_lattice.score_texts(documents(spark), subword_lattice.score_words(held_out, pieces)).collect()
    assert len(found) == len(texts()) and all(r["n_known"] == 0 and r["score"] > -math.inf for r in found)
