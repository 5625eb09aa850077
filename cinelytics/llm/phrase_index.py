"""Finding benchmark passages in a corpus with a distributed positional inverted index.

The index is a stored table.  Each task reads its documents in segments of a few
megabytes and writes, for every term of a segment, the list of positions where
it stands.  Benchmark passages of 13 words are then looked up by joins: the lists
of a passage's rarest term say which segments can hold it and where it could
begin; within a segment, the other terms' lists, shifted by their place in the
passage, are intersected with these places, rarest first.  What is left are exact
matches.  With ``slack``, terms may also stand near their place.

Only lists of terms that the benchmark has are read again, and neither the index
nor the passages are ever gathered in one place.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelytics.llm.text import WORD_BYTES, read_table, stored, words

#: Words in a row that count as taken from a benchmark.
PASSAGE_WORDS = 13
#: Passages that are looked up in a segment at a time, on average at most.
PART_PASSAGES = 200_000
#: Bytes of text in a segment of the index; a longer text is a segment of its own.
SEGMENT_BYTES = 16 << 20
#: Stands in the index for the documents of a segment; no word is empty.
DOCUMENTS = ""


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
            w = words(text or b"")
            rows += [(item, b" ".join(w[i : i + PASSAGE_WORDS]).decode()) for i in range(max(bool(w), len(w) - PASSAGE_WORDS + 1))]
        items, texts = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(texts, pa.string())], names=["item", "passage"])


def passages(benchmark: DataFrame) -> DataFrame:
    """All runs of 13 words in each item (``item_id``, ``text``); a shorter item is one run, one without words none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    return items.mapInArrow(_passages, "item string, passage string").distinct()


def _segment(digests: list[str], texts: list[bytes]) -> pa.RecordBatch:
    """Index rows of some documents; a free position between two keeps matches inside them."""
    joined = b" ".join(texts).translate(WORD_BYTES)
    in_word = np.concatenate([[0x20], np.frombuffer(joined, np.uint8), [0x20]]) != 0x20
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    # All words without the spaces between them are the buffer of a text array.
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    letters = pa.py_buffer(joined.translate(None, b" "))
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), letters).dictionary_encode()
    terms = found.indices.to_numpy().astype(np.int64)
    sizes = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    position = np.arange(len(terms)) + np.repeat(np.arange(len(sizes)), sizes)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    counts = np.append(np.bincount(terms, minlength=len(found.dictionary)), len(begins))
    places = np.concatenate([np.sort(terms << 32 | position) & 0xFFFFFFFF, begins]).astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(counts), secrets.randbits(63))),
            pa.concat_arrays([found.dictionary, pa.array([DOCUMENTS])]),
            pa.array(counts),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(places)),
            pa.array([None] * len(found.dictionary) + [digests], pa.list_(pa.string())),
        ],
        names=["segment", "term", "n", "places", "digests"],
    )


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests, texts, size = [], [], 0
    for batch in batches:
        for digest, text in zip(batch.column("digest"), batch.column("text")):
            digests.append(digest.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= SEGMENT_BYTES:
                yield _segment(digests, texts)
                digests, texts, size = [], [], 0
    if texts:
        yield _segment(digests, texts)


def build_index(docs: DataFrame) -> DataFrame:
    """Store the positional index of all texts in ``docs``.

    One row for each ``term`` of each ``segment``: the ascending positions (``places``) where it
    stands, and their number ``n``.  The term ``DOCUMENTS`` has the positions where the
    segment's documents begin, the end of the last one, and the texts' ``digests``.
    """
    texts = docs.where(F.col("text").isNotNull()).select(F.md5("text").alias("digest"), F.col("text").cast("binary").alias("text"))
    return stored(
        texts.mapInArrow(_segments, "segment long, term string, n long, places array<int>, digests array<string>"), "index"
    )


def _by_rarity(index: DataFrame, runs: DataFrame) -> DataFrame:
    """Passages all of whose terms the index has: ``passage``, ``places`` of its words from the rarest on, the rarest ``term``."""
    terms = runs.select("passage").distinct().select("passage", F.posexplode(F.split("passage", " ")).alias("place", "term"))
    known = index.select("term", "n").join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("n"))
    ranked = terms.join(known, "term").groupBy("passage").agg(F.array_sort(F.collect_list(F.struct("n", "place", "term"))).alias("ranked"))
    return ranked.where(F.size("ranked") == F.size(F.split("passage", " "))).select(
        "passage", F.col("ranked.place").alias("order"), F.col("ranked")[0]["term"].alias("term")
    )


def _intersect(slack: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Matches in one segment, from its lists and the passages whose rarest term it has."""

    def run(lists: pa.Table, tests: pa.Table) -> pa.Table:
        number = {t: i for i, t in enumerate(lists["term"].to_pylist())}
        rows = [
            (passage, [number[w[i]] for i in order], order)
            for passage, order in zip(tests["passage"].to_pylist(), tests["order"].to_pylist())
            if number.keys() >= set(w := passage.split(" "))
        ]
        digest, start, end, passage = [], np.empty(0, np.int64), np.empty(0, np.int64), []
        if rows:
            places = [x.values.to_numpy() for x in lists["places"]]
            begins = places[number[DOCUMENTS]].astype(np.int64)
            digests = lists["digests"][number[DOCUMENTS]].as_py()
            # All lists in one ascending array: the term's number above, the position below.
            postings = np.concatenate([np.int64(i) << 32 | p.astype(np.int64) for i, p in enumerate(places)])
            lengths = np.array([len(order) for _, _, order in rows])
            terms, shifts = np.zeros((2, len(rows), PASSAGE_WORDS), dtype=np.int64)
            for i, (_, numbers, order) in enumerate(rows):
                terms[i, : len(order)], shifts[i, : len(order)] = numbers, order
            rarest = [places[t] for t in terms[:, 0]]
            test = np.repeat(np.arange(len(rows)), [len(p) for p in rarest])
            at = np.concatenate(rarest).astype(np.int64)
            doc = np.searchsorted(begins, at, side="right") - 1
            start = at - shifts[test, 0]
            for k in range(1, PASSAGE_WORDS):
                term, due = terms[test, k] << 32, start + shifts[test, k]
                first = np.searchsorted(postings, term | np.maximum(due - slack, begins[doc]))
                last = term + np.minimum(due + slack, begins[doc + 1] - 2)
                hit = (k >= lengths[test]) | (postings[np.minimum(first, len(postings) - 1)] <= last) & (first < len(postings))
                test, doc, start = test[hit], doc[hit], start[hit]
            end = np.minimum(start + lengths[test], begins[doc + 1] - 1) - begins[doc]
            start = np.maximum(start - begins[doc], 0)
            digest, passage = [digests[d] for d in doc], [rows[t][0] for t in test]
        return pa.table(
            [pa.array(digest, pa.string()), pa.array(start), pa.array(end), pa.array(passage, pa.string())],
            names=["digest", "start", "end", "passage"],
        )

    return run


def look_up(index: DataFrame, runs: DataFrame, slack: int = 0) -> DataFrame:
    """Where the texts of ``index`` hold the passages of ``runs``: ``digest`` of the text, ``start``, ``end`` (words), ``passage``."""
    tests = stored(_by_rarity(index, runs), "passages")
    parts = 1 + tests.count() // PART_PASSAGES
    tests = tests.withColumn("part", F.pmod(F.xxhash64("passage"), F.lit(parts)))
    likely = index.select(F.col("segment").alias("in_segment"), "term").join(tests.withColumnRenamed("part", "in_part"), "term")
    needed = tests.select("part", F.explode(F.concat(F.split("passage", " "), F.array(F.lit(DOCUMENTS)))).alias("term")).distinct()
    lists = index.join(needed, "term").select("segment", "part", "term", "places", "digests")
    return (
        lists.groupBy("segment", "part")
        .cogroup(likely.select("in_segment", "in_part", "passage", "order").groupBy("in_segment", "in_part"))
        .applyInArrow(_intersect(slack), "digest string, start long, end long, passage string")
    )


def _merged(matches: DataFrame) -> DataFrame:
    """The words of each text that belong to a match, as ranges (``spans``) that don't touch."""
    by_start = W.partitionBy("digest").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(W.unboundedPreceding, -1))
    fresh = matches.select("digest", "start", "end").distinct().withColumn("fresh", F.coalesce(F.col("start") > before, F.lit(True)))
    ranges = fresh.withColumn("nth", F.sum(F.col("fresh").cast("int")).over(by_start)).groupBy("digest", "nth")
    return (
        ranges.agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("digest")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(words(t.as_py() or b"")) for t in texts], pa.int64())


def find_passages(docs: DataFrame, benchmark: DataFrame, slack: int = 0, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Where each row of ``docs`` holds passages of 13 words from ``benchmark``.

    Returns ``row`` (a struct of ``columns`` of ``docs``, by default all), ``n_words``, ``spans`` (words that
    belong to a passage found, as merged ranges) and ``items`` (``item_id`` as text of the items
    found, sorted).  ``slack`` also finds passages whose words stand up to so many places
    from where they should, measured from the rarest one.  Null and empty texts have no words;
    repeated rows each give a row; an empty benchmark is found nowhere.  An item without an id
    marks words but is not listed.
    """
    runs = stored(passages(benchmark), "runs")
    matches = stored(look_up(build_index(docs), runs, slack), "matches")
    items = matches.select("digest", "passage").distinct().join(runs, "passage").groupBy("digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = _merged(matches).join(items, "digest")
    rows = docs.select(
        F.struct(*columns).alias("row"),
        F.md5("text").alias("digest"),
        F.arrow_udf(_count_words, "long")(F.col("text").cast("binary")).alias("n_words"),
    )
    return rows.join(found, "digest", "left").select(
        "row",
        "n_words",
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )


def contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words in passages) and ``contaminated``: at least one, and a twentieth of the words or more."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all ``documents`` of ``folder``: counts for each document, and whether it is contaminated."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), columns=("doc_id",))
    return contamination(found).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
