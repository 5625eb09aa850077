"""How likely a text is under a subword model that counts every way of cutting its words into pieces.

The pieces come from an existing vocabulary.  A word can be written with many
sequences of them; its probability is the sum over all, found by a forward
recursion over the lattice of pieces (in logarithms, so that long words don't
vanish).  Words seen in training have a probability of their own besides, which
leaves to the lattice what an unseen word is likely to take.  No piece spans a
space, so the probability of a text is the product over its words and its end.
Every distinct word is therefore scored once, and texts add up their words' scores.

Pieces and frequent words have weights of their own in each large language.  The
language of a text that is scored is not asked for: probabilities are sums over all.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.text import few_rows, read_table, stored

#: A word with at least this share of all tokens is looked up in the task; there are at most 1/share of them.
FREQUENT_SHARE = 2.0**-17
#: A language with at least this share of the training tokens has weights of its own.
LANGUAGE_SHARE = 1 / 16
#: In a text of one language, this share of words comes from the whole corpus.
FOREIGN_SHARE = 0.1
#: Longer words are looked up by their SHA-256 digest.
LONGEST_KEY = 64
#: Rounds of reestimating the weights of the pieces.
ROUNDS = 2
#: The vocabulary's own weights count as much as this many pieces seen in training.
PRIOR_PIECES = 1000.0
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Leading bits of a hash by which pieces are found.
INDEX_BITS = 18
#: Words that are taken together.
JOINED_WORDS = 50_000
#: Bytes of words for which the lattice is computed at once.
LATTICE_BYTES = 1 << 20

#: Base of the polynomial hash by which pieces are recognised.
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Spreads the hashes of short strings over all leading bits.
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _prefix_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of the columns of ``letters`` (one word of equal length each)."""
    hashes = np.zeros((len(letters) + 1, letters.shape[1]), np.uint64)
    for i, row in enumerate(letters):
        hashes[i + 1] = hashes[i] * _BASE + row + np.uint64(1)
    return hashes


def piece_hash(piece: bytes) -> int:
    """What :class:`Pieces` knows ``piece`` by."""
    return int((_prefix_hashes(np.frombuffer(piece, np.uint8).astype(np.uint64)[:, None])[-1] * _MIX)[0])


def _log_sum(terms: np.ndarray) -> np.ndarray:
    top = terms.max(axis=0)
    return top + np.log(np.exp(terms - np.where(np.isfinite(top), top, 0)).sum(axis=0))


@dataclass(frozen=True)
class Pieces:
    """Pieces as UTF-8, by ascending hash, with the natural logarithms of their probabilities in each language.

    A piece that starts a word begins with a space.  The probabilities of these add up to
    1 in a language, and so do those of all other pieces and of the word's end.
    ``first`` is the place of the first hash that has given leading bits, or the next
    ones; ``crowd`` hashes at most have the same.
    """

    hashes: np.ndarray
    first: np.ndarray
    crowd: int
    starts: np.ndarray
    lengths: np.ndarray
    log_p: np.ndarray
    log_end: np.ndarray

    def weighted(self, weights: np.ndarray, ends: np.ndarray) -> Pieces:
        """The same pieces with probabilities in proportion to ``weights``, one row a language."""
        first = weights[:, self.starts].sum(axis=1, keepdims=True)
        later = weights[:, ~self.starts].sum(axis=1, keepdims=True) + ends[:, None]
        return replace(self, log_p=np.log(weights / np.where(self.starts, first, later)), log_end=np.log(ends / later[:, 0]))

    def _edges(self, hashes: np.ndarray, end: int, log_p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the pieces that may end at ``end`` begin, their places in the vocabulary and log probabilities."""
        lengths = self.lengths[self.lengths <= end]
        powers = np.array([pow(int(_BASE), int(n), 1 << 64) for n in lengths], np.uint64)
        wanted = (hashes[end] - hashes[end - lengths] * powers[:, None]) * _MIX
        place = self.first[wanted >> np.uint64(64 - INDEX_BITS)]
        for _ in range(self.crowd - 1):
            place += self.hashes.take(place, mode="clip") < wanted
        place = np.minimum(place, len(self.hashes) - 1)
        return end - lengths, place, np.where(self.hashes[place] == wanted, log_p[..., place], -np.inf)

    def _forward(self, hashes: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """Log probabilities of all beginnings of the words, in each language of ``log_p``."""
        reached = np.full((len(hashes), *log_p.shape[:-1], hashes.shape[1]), -np.inf)
        reached[0] = 0
        for end in range(1, len(hashes)):
            begin, _, edges = self._edges(hashes, end, log_p)
            reached[end] = _log_sum(reached[begin] + np.moveaxis(edges, -2, 0))
        return reached

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of the probability of each word in each language, over all ways to write it with pieces."""
        found = np.empty((len(self.log_end), len(words)))
        for where, letters in _by_length(words):
            found[:, where] = self._forward(_prefix_hashes(letters), self.log_p)[-1] + self.log_end[:, None]
        return found

    def expected_uses(self, words: list[bytes], language: int) -> np.ndarray:
        """How often each piece is used in writing ``words``, each way of writing counted by its probability."""
        log_p = self.log_p[language]
        uses = np.zeros(len(self.hashes))
        for _, letters in _by_length(words):
            hashes = _prefix_hashes(letters)
            before = self._forward(hashes, log_p)
            after = np.full(before.shape, -np.inf)
            after[-1] = 0
            places, shares = [], []
            for end in range(len(letters), 0, -1):
                begin, place, edges = self._edges(hashes, end, log_p)
                onward = edges + after[end]
                fits = np.isfinite(edges)
                places.append(place[fits])
                shares.append(np.exp((before[begin] + onward - before[-1])[fits]))
                after[begin] = np.logaddexp(after[begin], onward)
            uses += np.bincount(np.concatenate(places), np.concatenate(shares), len(uses))
        return uses


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in ``words`` and their letters, one column a word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if len(same):
            step = max(1, LATTICE_BYTES // (int(sizes[same[0]]) + 1))
            for first in range(0, len(same), step):
                some = same[first : first + step]
                text = b"".join(b" " + words[i] for i in some)
                yield some, np.frombuffer(text, np.uint8).reshape(len(some), -1).T.astype(np.uint64)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches: the lattice is cheaper for many words of equal length."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(b.num_rows for b in some) >= JOINED_WORDS:
            yield pa.concat_batches(some)
            some = []
    if some:
        yield pa.concat_batches(some)


def load_pieces(path: str) -> Pieces:
    """The pieces of the sentencepiece vocabulary at ``path``, weighted by its scores.

    A vocabulary of merges scores its pieces by rank (0, -1, -2, ...), which Zipf's law
    turns into weights.  Single bytes are pieces too, so that every word can be written.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranks: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " not in piece[1:]:
                ranks[piece] = -model.get_score(i)
    last = max(ranks.values(), default=0.0)
    for piece in [b" ", *(bytes([b]) for b in range(256) if b != 0x20)]:
        ranks.setdefault(piece, last)
    pieces = list(ranks)
    hashes = np.array([piece_hash(p) for p in pieces], np.uint64)
    order = np.argsort(hashes)
    starts = np.array([p.startswith(b" ") for p in pieces])[order]
    lengths = np.array(sorted({len(p) for p in pieces}))
    weights = 1 / (2 + np.array([[ranks[p] for p in pieces]])[:, order])
    hashes = hashes[order]
    leading = hashes >> np.uint64(64 - INDEX_BITS)
    first = np.minimum(np.searchsorted(leading, np.arange(1 << INDEX_BITS, dtype=np.uint64)), len(hashes) - 1).astype(np.int32)
    return Pieces(hashes, first, int(np.bincount(leading.astype(np.int64)).max()), starts, lengths, weights, weights).weighted(weights, weights[:, ~starts].sum(axis=1) / 2)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` (UTF-8), ``learned`` and ``total`` for all words of ``docs`` (``text``, ``lang``, ``held_out``).

    Words are runs of other than ASCII white space, with A-Z in lower case.  ``learned``
    leaves out the texts that are held out.  The null word is the end of a text.
    """
    names = ["lang", "word", "learned", "total"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[tuple, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, held_out), some in counts.items():
                times = np.fromiter(some.values(), np.int64, len(some))
                columns = [pa.array([lang] * len(some), pa.string()), pa.array(some, pa.binary()), pa.array(times * (not held_out)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, names=names)
            counts.clear()

        for batch in few_rows(batches):
            for text, *kind in zip(batch.column("text"), batch.column("lang").to_pylist(), batch.column("held_out").to_pylist()):
                some = counts[tuple(kind)]
                some.update((text.as_py() or "").encode().lower().split())
                some[None] += 1
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield from flush()
        yield from flush()

    counted = docs.select("text", F.col("lang").cast("string").alias("lang"), "held_out").mapInArrow(
        run, "lang string, word binary, learned long, total long"
    )
    return counted.groupBy("lang", "word").agg(F.sum("learned").alias("learned"), F.sum("total").alias("total"))


def fit_pieces(words: DataFrame, pieces: Pieces, languages: dict[str | None, int], rounds: int = ROUNDS) -> Pieces:
    """``pieces`` with weights that suit the distinct ``words`` (``lang``, ``word``) of each language.

    ``languages`` gives their rows from 1; words of other languages share row 0.
    """
    count = len(languages) + 1
    prior = PRIOR_PIECES * np.exp(pieces.log_p[:1])
    prior_ends = PRIOR_PIECES * np.exp(pieces.log_end[:1])
    pieces = replace(pieces, log_p=np.repeat(pieces.log_p[:1], count, 0), log_end=np.repeat(pieces.log_end[:1], count))
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            uses = np.zeros((count, len(pieces.hashes) + 1))
            for batch in _joined(batches):
                some = defaultdict(list)
                for lang, word in zip(batch.column("lang").to_pylist(), batch.column("word").to_pylist()):
                    some[languages.get(lang, 0)].append(word)
                for language, members in some.items():
                    uses[language, :-1] += pieces.expected_uses(members, language)
                    uses[language, -1] += len(members)
            place = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(uses.ravel()[place])], names=["place", "uses"])

        # One row for each piece and language at most reaches the driver.
        found = words.select("lang", "word").mapInArrow(run, "place long, uses double").groupBy("place").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.zeros(count * (len(pieces.hashes) + 1))
        uses[found["place"].to_numpy()] = found["uses"].to_numpy()
        uses = uses.reshape(count, -1)
        pieces = pieces.weighted(uses[:, :-1] + prior, uses[:, -1] + prior_ends)
    return pieces


@dataclass(frozen=True)
class Scores:
    """What texts are scored with: all words in a table, frequent ones and the end of a text also in memory.

    The last places of ``frequent`` are for a word that isn't frequent and for the end.
    """

    table: DataFrame
    learned_tokens: int
    places: dict[bytes, int]
    known: np.ndarray
    base: np.ndarray
    frequent: np.ndarray


def score_words(words: DataFrame, pieces: Pieces) -> Scores:
    """Log10 probabilities of all ``words`` (as :func:`count_words` gives them).

    ``base`` adds one to each count.  ``score`` takes an equal discount from the count of
    every word seen in training and gives what that frees to the lattice, which writes
    any word; a seen word can come about either way.
    """
    by_language = stored(words, "words-by-language")
    words = stored(by_language.groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("total").alias("total")), "words")
    totals = words.selectExpr(
        "coalesce(sum(total), 0) as tokens",
        "coalesce(sum(learned), 0) as learned",
        "count_if(learned > 0) as distinct",
        "count_if(learned > 0 and word is not null) as words",
        "count_if(learned = 1 and word is not null) as once",
        "count_if(learned = 2 and word is not null) as twice",
        "coalesce(sum(if(word is null, learned, 0)), 0) as ends",
    ).first()
    large = by_language.groupBy("lang").agg(F.sum("learned").alias("tokens"), F.expr("count_if(learned > 0 and word is not null)").alias("distinct"))
    large = large.where(F.col("tokens") >= max(totals["learned"], 1) * LANGUAGE_SHARE).orderBy("lang").collect()
    languages = {r["lang"]: i for i, r in enumerate(large, 1)}
    pieces = fit_pieces(by_language.where("learned > 0 and word is not null"), pieces, languages)
    shares = np.array([1, *(r["distinct"] for r in large)])
    shares = np.log(shares / shares.sum())
    discount = totals["once"] / (totals["once"] + 2 * totals["twice"]) if totals["once"] and totals["twice"] else 0.5
    # One more unseen word and one more end than were counted keep both possible.
    mass = totals["learned"] + 2
    unseen = (discount * totals["words"] + 1) / mass

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            learned = batch.column("learned").to_numpy()
            spelled = _log_sum(pieces.log_probabilities(batch.column("word").to_pylist()) + shares[:, None]) + np.log(unseen)
            with np.errstate(divide="ignore"):
                whole = np.log(np.where(learned > 0, learned - discount, 0) / mass)
            score = pa.array(np.logaddexp(whole, spelled) / np.log(10))
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("key", "total", "learned")), score], names=["key", "total", "learned", "score"])

    denominator = totals["learned"] + totals["distinct"] + 1
    scored = words.where("word is not null").select("word", _key().alias("key"), "total", "learned").mapInArrow(
        run, "key binary, total long, learned long, score double"
    )
    table = stored(
        scored.select("key", "total", (F.col("learned") > 0).cast("int").alias("known"), F.log10((F.col("learned") + 1) / denominator).alias("base"), "score"),
        "word-scores",
    )
    frequent = table.where(F.col("total") >= totals["tokens"] * FREQUENT_SHARE).toArrow()
    places = {key: i for i, key in enumerate(frequent["key"].to_pylist())}
    end = (totals["ends"] + 1) / mass
    overall = frequent["score"].to_numpy()
    overall = np.array([*overall, np.log10(max(1 - (10**overall).sum() - end, 1 / mass)), np.log10(end)])
    return Scores(
        table.drop("total"),
        totals["learned"],
        places,
        np.array([*frequent["known"].to_numpy(), 0, totals["ends"] > 0], np.int64),
        np.array([*frequent["base"].to_numpy(), 0, np.log10((totals["ends"] + 1) / denominator)]),
        _language_weights(by_language, table.where(F.col("total") >= totals["tokens"] * FREQUENT_SHARE), places, overall, {r["lang"]: r["tokens"] for r in large}),
    )


def _key() -> Column:
    return F.when(F.octet_length("word") > LONGEST_KEY, F.sha2("word", 256).cast("binary")).otherwise(F.col("word"))


def _language_weights(words: DataFrame, frequent: DataFrame, places: dict[bytes, int], overall: np.ndarray, languages: dict[str | None, int]) -> np.ndarray:
    """Log10 probabilities of the frequent words in the whole corpus (first column) and in each of ``languages``.

    ``languages`` gives the number of their training tokens.  Words that aren't frequent
    have one place together.  There, the weight is what a language changes in their
    probabilities, which are in the table of words.
    """
    weights = np.tile(overall[:, None], len(languages) + 1)
    named = [lang for lang in languages if lang is not None]
    found = (
        words.where(F.col("lang").isin(named) | (F.col("lang").isNull() & F.lit(None in languages)))
        .select("lang", _key().alias("key"), "learned")
        .join(F.broadcast(frequent.select("key", F.lit(True).alias("frequent"))), "key", "left")
        .where("frequent or key is null")
        .select("lang", "key", "learned")
        .toArrow()
    )
    columns = {lang: i for i, lang in enumerate(languages, 1)}
    counts = np.zeros(weights.shape)
    for lang, key, learned in zip(*(found[c].to_pylist() for c in ("lang", "key", "learned"))):
        counts[-1 if key is None else places[key], columns[lang]] = learned
    for lang, tokens in languages.items():
        own = counts[:, columns[lang]]
        own[-2] = tokens - own.sum()
        with np.errstate(divide="ignore"):
            own = np.log((1 - FOREIGN_SHARE) * own / tokens)
        weights[:, columns[lang]] = np.logaddexp(own, np.log(FOREIGN_SHARE) + overall * np.log(10)) / np.log(10)
    weights[-2] -= overall[-2]
    return weights


def score_texts(docs: DataFrame, scores: Scores) -> DataFrame:
    """Log10 probability of each row of ``docs`` (``doc_id``, ``text``), by its whole text.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``base_score`` and ``score``, one row for each row of ``docs``.  A null text
    is empty: it has an end only.  Rows may repeat and have no id.
    """
    names = ["doc_id", "tie", "sums", "rare"]
    sums = pa.struct([("rows", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    rare = pa.list_(pa.struct([("key", pa.binary()), ("times", pa.int32())]))
    places, known, base, frequent = scores.places, scores.known, scores.base, scores.frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            own, others = [], []
            for text in batch.column("text"):
                words = Counter((text.as_py() or "").encode().lower().split())
                there, times, rest = [len(known) - 1], [1], []
                for word, n in words.items():
                    key = word if len(word) <= LONGEST_KEY else hashlib.sha256(word).hexdigest().encode()
                    if (place := places.get(key)) is not None:
                        there.append(place)
                        times.append(n)
                    else:
                        rest.append({"key": key, "times": n})
                there.append(len(known) - 2)
                times.append(sum(x["times"] for x in rest))
                by_language = times @ frequent[there]
                best = by_language.max()
                score = best + np.log10(np.mean(10 ** (by_language - best)))
                own.append({"rows": 1, "n_tokens": words.total() + 1, "n_known": times @ known[there], "base_score": times @ base[there], "score": score})
                others.append(rest)
            columns = [batch.column("doc_id"), batch.column("tie"), pa.array(own, sums), pa.array(others, rare)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select("doc_id", F.xxhash64("text").alias("tie"), "text")
    parts = rows.mapInArrow(
        run,
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tie long,"
        " sums struct<rows long, n_tokens long, n_known long, base_score double, score double>, rare array<struct<key binary, times int>>",
    )
    # A text's own sums travel with its first rare word.  Texts without one get a key that no word
    # has, since words hold no space, and that differs from row to row.
    parts = parts.select("doc_id", "tie", "sums", F.posexplode_outer("rare").alias("place", "word")).select(
        "doc_id",
        "tie",
        F.when(F.coalesce("place", F.lit(0)) == 0, F.col("sums")).alias("sums"),
        F.coalesce("word.key", F.concat_ws(" ", F.lit(""), "doc_id", "tie").cast("binary")).alias("key"),
        "word.times",
    )

    def total(own: str, other: str) -> Column:
        return F.sum(F.coalesce(f"sums.{own}", F.lit(0)) + F.coalesce(F.col("times") * F.col(other), F.lit(0))).alias(own)

    summed = parts.join(scores.table, "key", "left").groupBy("doc_id", "tie").agg(
        F.sum("sums.rows").alias("rows"),
        F.sum("sums.n_tokens").alias("n_tokens"),
        total("n_known", "known"),
        total("base_score", "base"),
        total("score", "score"),
    )
    # Equal rows were added up together.
    each = [(F.col(c) / F.col("rows")).cast(summed.schema[c].dataType).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return summed.select("doc_id", *each, F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")


def document_likelihoods(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probabilities of all ``documents`` in ``folder``, learned from six sevenths of them.

    ``held_out`` marks the seventh that nothing was learned from.  ``vocabulary`` is the
    path of a sentencepiece model; by default, ``piece_bpe_32k.model`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    pieces = load_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = read_table(spark, folder, "documents")
    scores = score_words(count_words(docs.select("text", "lang", held_out.alias("held_out"))), pieces)
    return score_texts(docs, scores).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(scores.learned_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
