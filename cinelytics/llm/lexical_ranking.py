"""The documents that match each query text best, by the words they share.

Only words of the queries matter, so a document shrinks to the counts of those
words and a factor for its length.  Documents that agree in both have the same
score for every query: they form a class, which is scored once and stands for
its members with the smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelytics.llm.text import few_rows, read_table, stored, words

#: Documents that are returned for each query.
BEST = 20
#: Query text that is searched for at once; more takes further passes over the documents.
BLOCK_BYTES = 32 << 20
#: Entries of the matrix of queries' words and classes that is computed at once.
MATRIX_CELLS = 1 << 21


def _lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values, pa.int32()))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (its words), ``terms`` and ``times``: how often each word of ``vocabulary`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sizes, found = [], []
            for text in batch.column("text"):
                all_words = words((text.as_py() or "").encode())
                sizes.append(len(all_words))
                places = np.array([vocabulary[w] for w in all_words if w in vocabulary], np.int32)
                found.append(np.unique(places, return_counts=True))
            lengths = [len(terms) for terms, _ in found]
            columns = [_lists(np.concatenate(part), lengths) for part in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *columns], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, times array<int>"
    )


def equal_bags(counted: DataFrame, documents: int, total_words: int, best: int = BEST) -> DataFrame:
    """Classes of documents with equal ``m``, ``terms`` and ``times``, with the ``best`` smallest ids of each as ``members``.

    ``m`` is the length factor of a document.  Classes are found by a hash and confirmed by
    the lists themselves.  Documents without a word of the vocabulary belong to none.
    """
    bag = ["digest", "m", "terms", "times"]
    bags = (
        counted.where("size(terms) > 0")
        .withColumn("m", F.expr(f"100L - 25L + (25L * n * {documents}L) div {max(total_words, 1)}L"))
        .select("doc_id", F.xxhash64("m", "terms", "times").alias("digest"), *bag[1:])
    )
    first = bags.withColumn("place", F.row_number().over(W.partitionBy(*bag).orderBy("doc_id"))).where(F.col("place") <= best)
    return first.groupBy(*bag).agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members")).select(
        "m", "terms", "times", F.col("members.doc_id").alias("members")
    )


def score_classes(classes: DataFrame, queries: list[np.ndarray], weights: np.ndarray, best: int = BEST) -> DataFrame:
    """``query`` (its place in ``queries``), ``score`` and ``members`` of the classes that may hold its best documents.

    ``queries`` are places in ``weights``, with repeats.  A task passes on ``best`` classes
    for each query: further ones, in the order of score and smallest id, can't be among the best.
    """
    flat = np.concatenate(queries)
    starts = np.cumsum([0, *map(len, queries[:-1])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 4  # query, score, smallest id, place in members
        members: list[list] = []

        def prune() -> None:
            nonlocal kept, members
            order = np.lexsort((kept[2], -kept[1], kept[0]))
            query = kept[0][order]
            order = order[np.arange(len(order)) - np.searchsorted(query, query) < best]
            used, place = np.unique(kept[3][order], return_inverse=True)
            kept = [*(part[order] for part in kept[:3]), place]
            members = [members[i] for i in used]

        step = max(1, MATRIX_CELLS // max(len(flat), len(weights)))
        for batch in few_rows(batches, step):
            m, terms, times = (batch.column(c) for c in ("m", "terms", "times"))
            column = np.repeat(np.arange(len(m)), terms.value_lengths().to_numpy())
            tf, term = times.flatten().to_numpy().astype(np.int64), terms.flatten().to_numpy()
            values = np.zeros((len(weights), len(m)), np.int64)
            values[term, column] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m.to_numpy()[column]))
            scores = np.add.reduceat(values[flat], starts, axis=0)
            # The worst score that still counts, for queries that have enough classes.
            enough = np.bincount(kept[0], minlength=len(queries)) >= best
            least = np.full(len(queries), np.iinfo(np.int64).max)
            np.minimum.at(least, kept[0], kept[1])
            query, column = np.nonzero(scores >= np.where(enough, least, 1)[:, None])
            own = batch.column("members").to_pylist()
            lowest = np.array([np.iinfo(np.int64).min if ids[0] is None else ids[0] for ids in own])
            new = [query, scores[query, column], lowest[column], column + len(members)]
            kept = [np.concatenate(both) for both in zip(kept, new)]
            members += own
            prune()
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept[0], pa.int32()), pa.array(kept[1], pa.int64()), pa.array([members[i] for i in kept[3]], pa.list_(pa.int64()))],
            names=["query", "score", "members"],
        )

    return classes.mapInArrow(run, "query int, score long, members array<long>")


def _search_block(docs: DataFrame, items: list[tuple], best: int) -> DataFrame:
    texts = [words((text or "").encode()) for _, text in items]
    vocabulary = {w: i for i, w in enumerate(sorted({w for text in texts for w in text}))}
    found = [(item_id, text) for (item_id, _), text in zip(items, texts) if text]
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    documents, total_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each word of this block of queries at most.
    holding = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    scored = score_classes(equal_bags(counted, documents, total_words, best), [np.array([vocabulary[w] for w in text]) for _, text in found], weights, best)
    order = W.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = (
        scored.select("query", "score", F.explode("members").alias("doc_id"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    )
    ids = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(found)], "query int, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` rows of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, which grows with the number
    of shared words, their rarity and the shortness of the document, and is above 0.
    Equal scores rank by ascending id, a missing id first.  A null text has no words; such
    an item, and one that no document shares a word with, has no rows.  Items that are
    equal in id and text count once; repeated documents all count.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    results = []
    for i in range(blocks):
        some = [tuple(r) for r in items.where(block == i).collect()]
        if any(words((text or "").encode()) for _, text in some):
            found = _search_block(docs, some, best)
            results.append(found if blocks == 1 else stored(found, "ranked"))
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results, empty) if len(results) != 1 else results[0]


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best ``documents`` in ``folder`` for each item of ``benchmark``."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
