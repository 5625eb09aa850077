"""From raw documents to training shards, in five steps.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold much of a benchmark go, the sources are mixed to their target weights,
and what is left is cut into shards.  Every step works on all that the step
before has kept; its result is written before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.balanced_mix import mix, with_sizes
from cinelytics.llm.contiguous_shards import assign_shards
from cinelytics.llm.near_duplicates import near_duplicates
from cinelytics.llm.phrase_index import contamination, find_passages
from cinelytics.llm.severity import fit_severity, grade
from cinelytics.llm.text import read_table, stored, take_copies

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose severity grade is 0, by a model fitted on the ``labels`` in ``folder``."""
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    return grade(docs, model).where(~F.col("toxic")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group, by runs of five words; texts without words all stay."""
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    worded = docs.where(has_words)
    first = near_duplicates(worded).where("first").select("doc_id", "tie").distinct()
    return take_copies(worded, first.withColumn("copies", F.lit(1))).union(docs.where(~has_words))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the ``benchmark`` in ``folder``."""
    found = contamination(find_passages(docs, read_table(spark, folder, "benchmark")))
    return found.where(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    key = ("doc_id", "tie", "source")
    taken = mix(stored(with_sizes(docs), "sizes")).groupBy(*key).agg(F.sum("copies").alias("copies"))
    return take_copies(docs, taken, "source")


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the ``shard`` they belong to and their ``slot`` in it."""
    return assign_shards(docs, SHARDS).select("row.*", "shard", "slot")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("cut_into_shards", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stored(step(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
