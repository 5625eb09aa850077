"""Grading how toxic a text is, by ordinal regression over its words.

A cumulative-link model has one weight for each term, shared by all grades, and
one threshold between neighbouring grades: the probability that a text's grade
exceeds ``k`` is ``sigmoid(score - threshold[k])``.  Terms are words and the
beginnings of words, so inflected forms of an insult count too.  The expected
grade is the severity; a text whose grade is more likely above 0 than not is toxic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.text import WORD_BYTES, few_rows, read_table, stored

#: Labelled rows that the model is fitted on, at most; which ones depends on a hash of their ids.
TRAINING_ROWS = 20_000
#: Lengths of the beginnings of words that are terms.
STEMS = (4, 5, 6)
#: Times log-likelihood by which a term must tell toxic texts from others.
LEAST_EVIDENCE = 9.0
#: Pull on every weight towards 0, which leaves terms without a weight that others explain.
SPARSITY = 0.5


def text_words(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text; a null text has none."""
    if not text:
        return set()
    return set(text.lower().encode().translate(WORD_BYTES).decode().split(" ")) - {""}


def terms(word: str) -> list[str]:
    """A word and, marked by a star, the beginnings of a longer one."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the terms and rising thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, score: float) -> list[float]:
        """Probability that the grade exceeds 0, 1, ..."""
        return [1 / (1 + float(np.exp(min(50.0, t - score)))) for t in self.thresholds]


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_terms: int, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for texts ``rows`` that have the terms ``columns``, by gradient steps.

    Weights aren't negative: a term can speak for a higher grade or say nothing.
    """
    n, levels = len(grades), int(grades.max(initial=1))
    weights = np.zeros(n_terms)
    exceeds = grades[:, None] > np.arange(levels)
    share = np.clip(exceeds.mean(axis=0) if n else np.full(levels, 0.5), 1e-4, 1 - 1e-4)
    thresholds = np.log((1 - share) / share)
    moments = [np.zeros(n_terms + levels), np.zeros(n_terms + levels)]
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights=weights[columns], minlength=n)
        # Each threshold is a yes-or-no question about the same score; their losses add up.
        wrong = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - exceeds
        slope = np.concatenate(
            [np.bincount(columns, weights=wrong.sum(axis=1)[rows], minlength=n_terms) + SPARSITY, -wrong.sum(axis=0)]
        )
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope**2
        move = 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights = np.maximum(0.0, weights - move[:n_terms])
        thresholds = np.maximum.accumulate(thresholds - move[n_terms:])
    return weights, thresholds


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        found = [sorted(text_words(x)) for x in batch.column("text").to_pylist()]
        hashes = [hashlib.blake2b(" ".join(w).encode(), digest_size=16).digest() for w in found]
        listed = [sorted({t for x in w for t in terms(x)}) for w in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("toxic"), pa.array(hashes, pa.binary()), pa.array(listed, pa.list_(pa.string()))],
            names=["id", "toxic", "words", "terms"],
        )


def _known_terms(places: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text the ``places`` of those of its terms that have one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            known = [[places[t] for t in x if t in places] for x in batch.column("terms").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("words"), batch.column("toxic"), pa.array(known, pa.list_(pa.int32()))],
                names=["id", "words", "toxic", "columns"],
            )

    return run


def fit_severity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit the model on at most ``training_rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The labels say whether a text is toxic, not how much.  Grades for training come from
    the words: terms that stand in toxic texts alone are the evidence, and the half of the
    toxic texts with more distinct pieces of it gets grade 2, the other half grade 1.
    Copies of a text would make all of its words look telling, so of texts with the same
    words and label one is used.
    Without labels of both kinds nothing can be learned, and every text gets severity 0.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(training_rows)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
        .select("id", "toxic", "text").mapInArrow(_word_lists, "id long, toxic int, words binary, terms array<string>")
        .groupBy("words", "toxic").agg(F.min("id").alias("id"), F.first("terms").alias("terms"))
    )
    sample = stored(rows, "labelled")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return SeverityModel({}, (50.0, 50.0))
    prior = toxic / n
    evidence = _log_likelihood(F.col("bad"), F.col("n"), prior)
    telling = (
        sample.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
        .where((evidence >= LEAST_EVIDENCE) & (2 * F.col("bad") > F.col("n")))
        .orderBy(F.desc(evidence), "term")
    )
    # The words of the training rows bound these.
    vocabulary = telling.collect()
    known = _known_terms({r["term"]: i for i, r in enumerate(vocabulary)})
    texts = sample.mapInArrow(known, "id long, words binary, toxic int, columns array<int>").orderBy("id", "words").toArrow()
    found = texts["columns"].combine_chunks()
    rows, columns = np.repeat(np.arange(n), found.value_lengths().to_numpy()), found.flatten().to_numpy()
    piece = np.array([r["bad"] == r["n"] and "*" not in r["term"] for r in vocabulary], dtype=bool)
    bad = texts["toxic"].to_numpy()
    pieces = np.bincount(rows[piece[columns]], minlength=n)
    grades = bad + (bad & (pieces > np.median(pieces[bad == 1])))
    weights, thresholds = fit_cumulative_link(rows, columns, grades, len(vocabulary))
    return SeverityModel({r["term"]: float(w) for r, w in zip(vocabulary, weights) if w > 0}, tuple(map(float, thresholds)))


def _log_likelihood(bad: Column, n: Column, prior: float) -> Column:
    """How much better a term's own share of toxic texts explains its counts than the overall share."""
    share = bad / n
    return 2 * (
        F.when(bad > 0, bad * F.log(share / prior)).otherwise(0.0)
        + F.when(bad < n, (n - bad) * F.log((1 - share) / (1 - prior))).otherwise(0.0)
    )


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of each row of ``docs``.

    Returns ``row`` (a struct of all columns of ``docs``), ``severity`` (the expected grade),
    ``grade`` (how many grades are exceeded more likely than not) and ``toxic``.  Null and
    empty texts have severity 0 and are not toxic.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(1 << 18)
        def weight(word: str) -> float:
            return sum(model.weights.get(t, 0.0) for t in terms(word))

        for batch in few_rows(batches):
            found = [text_words(x) for x in batch.column("text").to_pylist()]
            above = [model.above(sum(map(weight, sorted(w)))) if w else [0.0] for w in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(map(sum, above), pa.float64()), pa.array([sum(p > 0.5 for p in x) for x in above], pa.int32())],
                names=["row", "severity", "grade"],
            )

    rows = docs.select(F.struct("*").alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, severity double, grade int").withColumn("toxic", F.col("grade") > 0)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each of all ``documents`` in ``folder`` is, learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return grade(docs, fit_severity(docs, read_table(spark, folder, "labels"))).select("row.doc_id", "severity", "grade", "toxic")
