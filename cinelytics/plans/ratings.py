"""Rating distribution queries: global ranks, per-title buckets, histogram, quantiles.

Ratings are ``decimal(3,1)`` values from 0.0 to 99.9, so a histogram keyed
by rating has at most 1000 rows.  That bound is what lets the histogram be
numbered in one small window and broadcast back to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators import bucket_of_position, exact_mean, global_positions, rank_from_histogram
from cinelytics.plans.analytics import rated_titles
from cinelytics.sources.schemas import duckdb_decoded_views

#: Distinct values a non-negative ``decimal(3,1)`` can take: a proven histogram bound.
RATING_DOMAIN = 1000

DEFAULT_PROBABILITIES = (0.2, 0.4, 0.5, 0.6, 0.8)


def _rating_order():
    return [F.col("averageRating").desc(), F.col("tconst").asc()]


def vote_bands_by_type(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title type and band of vote counts: rated titles and their mean rating; below 5 votes there is no band."""
    votes = F.col("numVotes")
    band = F.when(votes >= 1000, "1000+").when(votes >= 100, "100-999").when(votes >= 10, "10-99").when(votes >= 5, "5-9")
    banded = rated_titles(ratings).select("tconst", "averageRating", band.alias("band")).where("band is not null")
    return banded.join(basics.select("tconst", "titleType"), "tconst").groupBy("titleType", "band").agg(
        F.count(F.lit(1)).alias("titles"), exact_mean("averageRating").alias("mean_rating")
    )


def rank_all_titles(ratings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rank (ties share, gaps follow) and position (1..n) of every rated title.

    Positions follow rating descending then id; they come from a range
    partitioning of that order with per-partition offsets, so no task holds
    more than its share even when one rating value is very common.  Ranks
    come from the rating histogram.
    """
    rated = rated_titles(ratings).select("tconst", "averageRating")
    positioned = global_positions(rated, _rating_order(), "position", partitions)
    ranked = rank_from_histogram(positioned, [], "averageRating", True, "rank", RATING_DOMAIN, source=rated)
    return ranked.select(
        "tconst",
        "averageRating",
        F.col("rank").cast("int").alias("rank"),
        F.col("position").cast("int").alias("position"),
    )


def rating_bucket_per_title(ratings: DataFrame, buckets: int = 5, partitions: int | None = None) -> DataFrame:
    """Each rated title's equal-count bucket by rating (best first, ties by id)."""
    rated = rated_titles(ratings).select("tconst", "averageRating")
    positioned = global_positions(rated, _rating_order(), "__pos", partitions, total="__n")
    bucket = bucket_of_position(F.col("__pos"), F.col("__n"), buckets)
    return positioned.select("tconst", "averageRating", bucket.alias("bucket"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rated titles and their summed votes (nulls ignored, 0 when none) per rating value."""
    return (
        rated_titles(ratings)
        .groupBy("averageRating")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.coalesce(F.sum(F.col("numVotes").cast("long")), F.lit(0)).cast("long").alias("votes"),
        )
    )


def approx_rating_quantiles(
    ratings: DataFrame,
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate rating quantiles, a rating that occurs in the data per probability.

    Uses Spark's mergeable quantile sketch, whose rank error is at most
    ``1/accuracy`` of the row count (0.01% by default).  No rows when there
    are no ratings.
    """
    probs = [float(p) for p in probabilities]
    q = F.percentile_approx(F.col("averageRating"), F.array(*[F.lit(p) for p in probs]), accuracy)
    sketch = rated_titles(ratings).agg(q.alias("q"))
    pairs = sketch.select(F.posexplode("q").alias("i", "value"))
    lookup = F.array(*[F.lit(p) for p in probs])
    return pairs.where(F.col("value").isNotNull()).select(
        F.element_at(lookup, F.col("i") + 1).alias("probability"),
        F.col("value").cast("double").alias("value"),
    )


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

RANK_ALL_TITLES_SQL = duckdb_decoded_views("title_ratings") + """
SELECT tconst, averageRating,
       CAST(rank() OVER (ORDER BY averageRating DESC) AS INTEGER) AS rank,
       CAST(row_number() OVER (ORDER BY averageRating DESC, tconst) AS INTEGER) AS position
FROM d_title_ratings WHERE averageRating IS NOT NULL
"""

RATING_BUCKET_PER_TITLE_SQL = duckdb_decoded_views("title_ratings") + """
SELECT tconst, averageRating, CAST(ntile(5) OVER (ORDER BY averageRating DESC, tconst) AS INTEGER) AS bucket
FROM d_title_ratings WHERE averageRating IS NOT NULL
"""

RATING_HISTOGRAM_SQL = duckdb_decoded_views("title_ratings") + """
SELECT averageRating, count(*) AS titles, CAST(coalesce(sum(numVotes), 0) AS BIGINT) AS votes
FROM d_title_ratings WHERE averageRating IS NOT NULL GROUP BY averageRating
"""

VOTE_BANDS_BY_TYPE_SQL = duckdb_decoded_views("title_basics", "title_ratings") + """
SELECT titleType, CASE WHEN numVotes < 10 THEN '5-9' WHEN numVotes < 100 THEN '10-99'
                       WHEN numVotes < 1000 THEN '100-999' ELSE '1000+' END AS band,
       count(*) AS titles, CAST(avg(averageRating) AS DOUBLE) AS mean_rating
FROM d_title_ratings JOIN d_title_basics USING (tconst)
WHERE averageRating IS NOT NULL AND numVotes >= 5 GROUP BY ALL
"""
