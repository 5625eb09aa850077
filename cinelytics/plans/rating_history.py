"""The history of all ratings across daily dumps, from which the ratings of any day can be given back.

A title has one row for each time that its rating and votes stayed the same.  Taking in
a dump ends the rows that it contradicts and begins new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.sources.releases import Release

COLUMNS = ("tconst", "valid_from", "valid_to", "averageRating", "numVotes")
_SCHEMA = "tconst string, valid_from int, valid_to int, averageRating decimal(3,1), numVotes int"


def _stored(spark: SparkSession, store: str) -> DataFrame:
    """The history, with ``newest``: the last refresh that was taken in."""
    release = Release.current(spark, store)
    schema = f"{_SCHEMA}, newest int"
    return release.read("ratings", schema) if release else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the history: valid from one refresh until before another, or until now (null)."""
    return _stored(spark, store).select(*COLUMNS)


def ratings_as_of(spark: SparkSession, store: str, refresh: int) -> DataFrame:
    """``tconst``, ``averageRating`` and ``numVotes`` exactly as they were in ``refresh``."""
    held = (F.col("valid_from") <= refresh) & (F.col("valid_to").isNull() | (F.col("valid_to") > refresh))
    return read_history(spark, store).where(held).select("tconst", "averageRating", "numVotes")


def continue_history(history: DataFrame, ratings: DataFrame, refresh: int) -> DataFrame:
    """``history`` (of earlier refreshes) after the whole dump ``ratings`` of ``refresh``.

    Repeated rows of a title count once; should they differ, the smallest stands for them.
    """
    rating = F.struct("averageRating", "numVotes")
    both = (
        history.where("valid_to is null").select("tconst", "valid_from", rating.alias("old"), F.lit(None).cast("struct<averageRating:decimal(3,1),numVotes:int>").alias("new"))
        .unionByName(ratings.select("tconst", rating.alias("new")), allowMissingColumns=True)
        .groupBy("tconst").agg(F.min("valid_from").alias("since"), F.min("old").alias("old"), F.min("new").alias("new"))
    )
    same = F.col("old").eqNullSafe(F.col("new"))

    def row(since, until, value):
        return F.struct(since.cast("int").alias("valid_from"), until.cast("int").alias("valid_to"), value.alias("rating"))

    earlier = F.when(F.col("old").isNotNull(), row(F.col("since"), F.when(~same, F.lit(refresh)), F.col("old")))
    later = F.when(F.col("new").isNotNull() & ~same, row(F.lit(refresh), F.lit(None), F.col("new")))
    current = both.select("tconst", F.explode(F.array_compact(F.array(earlier, later))).alias("row"))
    return history.where("valid_to is not null").unionByName(
        current.select("tconst", "row.valid_from", "row.valid_to", "row.rating.averageRating", "row.rating.numVotes")
    )


def take_in_ratings(spark: SparkSession, store: str, ratings: DataFrame, refresh: int) -> DataFrame:
    """Continue the history in ``store`` with the dump ``ratings`` (decoded) of ``refresh``; return all of it.

    Refreshes are numbered in the order in which they are taken in.  One that is in the
    history already, or older than its newest, changes nothing, and neither does a run
    that breaks off.
    """
    newest = _stored(spark, store).agg(F.max("newest")).first()[0]
    if newest is None or refresh > newest:
        release = Release(spark, store)
        history = continue_history(read_history(spark, store), ratings, refresh)
        release.write("ratings", history.withColumn("newest", F.lit(refresh)), by="newest")
        release.publish()
    return read_history(spark, store)


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

_DECODED = """
SELECT DISTINCT tconst,
       CASE WHEN regexp_full_match(averageRating, '[0-9]+(\\.[0-9])?') THEN TRY_CAST(averageRating AS DECIMAL(3,1)) END AS averageRating,
       CASE WHEN regexp_full_match(numVotes, '[+-]?[0-9]+') THEN TRY_CAST(numVotes AS INTEGER) END AS numVotes
FROM {}"""

RATINGS_HISTORY_SQL = f"""
WITH a AS ({_DECODED.format("title_ratings")}), b AS ({_DECODED.format("title_ratings_next")}), kept AS (
    SELECT a.* FROM a JOIN b ON a.tconst = b.tconst
    AND a.averageRating IS NOT DISTINCT FROM b.averageRating AND a.numVotes IS NOT DISTINCT FROM b.numVotes
)
SELECT tconst, 1 AS valid_from, CASE WHEN tconst NOT IN (SELECT tconst FROM kept) THEN 2 END AS valid_to, averageRating, numVotes FROM a
UNION ALL
SELECT tconst, 2, NULL, averageRating, numVotes FROM b WHERE tconst NOT IN (SELECT tconst FROM kept)
"""
