"""Words that differ from a much more frequent word by one letter, and the word they lead to.

Two such words share most of their letter pairs, and rare pairs tell best where to
look.  Each word has a prefix: its three rarest pairs.  Two of these that don't
overlap are its pivots; one wrong letter can spoil only one of them.  The other one
is in the prefix of the word sought (or the roles are swapped), at the same distance
from the end that is free of errors.  So pivots are looked up in an index of
prefixes, and what is found is confirmed by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.text import few_rows, read_table, stored

#: Letters that words are made of; only A-Z are lower-cased before.
LETTERS = "A-Za-zÀ-ÿ"
#: Shorter words have too many neighbours that mean something else.
LEAST_LETTERS = 7
LEAST_TIMES = 2
#: How many times more frequent a word must be for another to count as its variant.
FORM_RATIO = 10
#: One run in this many has lost a letter before it is counted.
LOSSY = 31
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000


def count_words(docs: DataFrame, lossy: int = 0) -> DataFrame:
    """``word`` and ``n`` for words of at least 7 letters that occur at least twice in ``docs`` (``doc_id``, ``text``).

    With ``lossy``, one run of letters in so many loses one of its letters first, as if
    mistyped; which ones depends on the run and the document's id alone.
    """
    find = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}").findall

    def read(doc_id: str | None, text: str) -> Iterator[str]:
        start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
        for word in find(text.encode().lower().decode()):
            if lossy and (chance := crc32(word.encode(), start)) % lossy == 0:
                lost = chance % len(word)
                word = word[:lost] + word[lost + 1 :]
                if len(word) < LEAST_LETTERS:
                    continue
            yield word

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            counted = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return counted

        for batch in few_rows(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                counts.update(read(doc_id, text.as_py() or ""))
            if len(counts) > COUNTED_WORDS:
                yield flush()
        yield flush()

    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)


def _pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two rarest pairs of ``prefix`` (place, rank; by place) that don't overlap."""
    best, rarest, waiting = None, None, []
    for place, rank in prefix:
        while waiting and waiting[0][1] <= place - 2:
            rarest = min(filter(None, (rarest, waiting.pop(0))))
        if rarest and (best is None or rarest[0] + rank < best[0]):
            best = (rarest[0] + rank, rarest[1], place)
        waiting.append((rank, place))
    return best[1], best[2]


def _asked(side: int, word: str, place: int) -> set[int]:
    """Keys of the words that equal ``word`` from ``place`` on and have one error before.

    The error is in the first or the second half of what comes before the pivot in the
    other word, where the pivot may stand one place off.  The other half is in the key.
    """
    keys = set()
    for shift in (-1, 0, 1):
        half = (place + shift) // 2
        if half >= 0:
            keys.add(xxhash.xxh3_64_intdigest(f"{side}{word[:half]} {word[place:]}") - (1 << 63))
            keys.add(xxhash.xxh3_64_intdigest(f"{side}{len(word) - place} {word[max(half - shift, 0) :]}") - (1 << 63))
    return keys


def _offered(side: int, word: str, place: int) -> list[int]:
    """Keys under which ``word`` is found by a pivot at ``place``, one for an error in each half before it."""
    half = place // 2
    keys = (f"{side}{word[:half]} {word[place:]}", f"{side}{len(word) - place} {word[half:]}")
    return [xxhash.xxh3_64_intdigest(k) - (1 << 63) for k in keys]


def index_words(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``) with the keys they ask for and offer, and ``rank``, that of their prefix's last pair."""
    pair = F.explode(F.array_distinct(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))).alias("pair")
    # The alphabet bounds the number of letter pairs.
    counted = words.select(pair).groupBy("pair").count().orderBy("count", "pair").collect()
    ranks = {r["pair"]: i for i, r in enumerate(counted)}

    def keys(word: str) -> tuple[int, list[int], list[int]]:
        pairs = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
        last = sorted(pairs)[2]
        prefix = [(i, rank) for i, rank in enumerate(pairs) if rank <= last]
        first, second = _pivots(prefix)
        # Errors after a pivot are errors before it in the word read backwards.
        backwards, end = word[::-1], len(word) - 2
        asks = _asked(0, word, second) | _asked(1, backwards, end - first)
        offers = {k for i, _ in prefix for k in (*_offered(0, word, i), *_offered(1, backwards, end - i))}
        return last, list(asks), list(offers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, asks, offers = zip(*map(keys, batch.column("word").to_pylist()))
            columns = [pa.array(rank, pa.int32()), pa.array(asks, pa.list_(pa.int64())), pa.array(offers, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *columns], names=["word", "n", "rank", "asks", "offers"])

    return words.mapInArrow(run, "word string, n long, rank int, asks array<long>, offers array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that differ by one inserted, deleted or replaced letter: ``word``, ``n``, ``near``, ``near_n``.

    Each pair comes in both orders.
    """
    index = stored(index_words(words), "word-index")
    asking = index.select("word", "n", "rank", F.explode("asks").alias("key"))
    offering = index.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("rank").alias("near_rank"), F.explode("offers").alias("key"))
    # A pivot is sure to be in the other word's prefix only if that one reaches as far.
    found = asking.join(offering, "key").where("rank <= near_rank and word <> near and levenshtein(word, near, 1) = 1")
    pairs = found.select("word", "n", "near", "near_n")
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """``form``, ``root``, ``n_near`` and ``form_n`` for all ``words`` (distinct ``word``, its count ``n``).

    The form of a word is the most frequent one of those near it (of equal ones, the first
    in the alphabet), if at least 10 times as frequent; otherwise it has none.  The root is
    where forms lead in the end: the word itself if it has no form.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    near = stored(
        near.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")),
        "near-words",
    )
    # Every step is to a word 10 times as frequent, so a path is short, and each round doubles what is walked.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all ``documents`` in ``folder``, one run of letters in 31 mistyped."""
    return group_variants(count_words(read_table(spark, folder, "documents"), LOSSY))
