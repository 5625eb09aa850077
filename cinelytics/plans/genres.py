"""Per-genre views of titles and ratings.

A title belongs to each *distinct* element of its genre list once (unless a
query says otherwise).  Titles are joined to ratings before their lists are
exploded, so joins carry one row per title.  There are few genres and one
(Drama) is far more common than the rest; every per-genre aggregate is
therefore combined map-side before its shuffle, and the per-genre top-n is
limited within each task before rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators import equal_count_buckets, exact_mean, first_n_per_group, histogram_offsets
from cinelytics.plans.analytics import rated_titles
from cinelytics.sources.schemas import duckdb_decoded_views


def rated_genres(basics: DataFrame, ratings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``genre, tconst, averageRating[, extra]`` per distinct genre of each listed, rated title."""
    rated = rated_titles(ratings).select("tconst", "averageRating", *extra)
    joined = basics.select("tconst", "genres").join(rated, "tconst", "inner")
    return joined.select(
        F.explode(F.array_distinct("genres")).alias("genre"), "tconst", "averageRating", *extra
    )


def genre_rating_summary(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated titles, mean, lowest and highest rating, and total votes."""
    g = rated_genres(basics, ratings, ("numVotes",))
    return g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        exact_mean("averageRating").alias("mean_rating"),
        F.min("averageRating").alias("min_rating"),
        F.max("averageRating").alias("max_rating"),
        F.sum(F.col("numVotes").cast("long")).alias("total_votes"),
    )


def weighted_rating_by_genre(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Vote-weighted mean rating per genre over titles with a positive vote count.

    The weighted sum is exact (decimal rating times integer votes) and is
    divided once.
    """
    g = rated_genres(basics, ratings.where(F.col("numVotes") > 0), ("numVotes",))
    weighted = F.col("averageRating") * F.col("numVotes").cast("decimal(18,0)")
    return g.groupBy("genre").agg(
        F.sum(F.col("numVotes").cast("long")).alias("votes"),
        F.sum(weighted).alias("__wsum"),
    ).select("genre", "votes", (F.col("__wsum").cast("double") / F.col("votes")).alias("weighted_rating"))


def rating_buckets_by_genre(basics: DataFrame, ratings: DataFrame, buckets: int = 5) -> DataFrame:
    """Equal-count rating buckets within each genre, best first, with count and mean.

    Computed from the per-genre rating histogram (at most genres x 1000
    rows), never from numbered title rows.
    """
    g = rated_genres(basics, ratings)
    hist = g.groupBy("genre", "averageRating").agg(F.count(F.lit(1)).alias("titles"))
    hist = histogram_offsets(hist, ["genre"], F.col("averageRating").desc(), "titles")
    per_bucket = equal_count_buckets(hist, ["genre"], "titles", {"rating_sum": "averageRating"}, buckets)
    return per_bucket.select(
        "genre",
        F.col("bucket").cast("int").alias("bucket"),
        F.col("rows").alias("TitlesCount"),
        (F.col("rating_sum").cast("double") / F.col("rows")).alias("AvgRating"),
    )


def top_n_every_genre(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated titles of every genre, with position and rank within the genre.

    ``row_number() <= n`` becomes a partial per-task group limit, so the
    common genres send at most ``n`` rows per task to the shuffle.  Every
    title rated strictly higher than a kept one is kept too, so ranking the
    kept rows within the genre is exact.
    """
    rated = rated_titles(ratings).select("tconst", "averageRating")
    joined = basics.select("tconst", "primaryTitle", "genres").join(rated, "tconst", "inner")
    g = joined.select(F.explode(F.array_distinct("genres")).alias("genre"), "tconst", "primaryTitle", "averageRating")
    order = [F.col("averageRating").desc(), F.col("tconst").asc()]
    top = first_n_per_group(g, ["genre"], order, n, "position")
    rank = F.rank().over(Window.partitionBy("genre").orderBy(F.col("averageRating").desc()))
    return top.select(
        "genre",
        F.col("position").cast("int").alias("position"),
        "tconst",
        "primaryTitle",
        "averageRating",
        rank.cast("int").alias("rank"),
    )


def _pairs(arr):
    """Every unordered pair ``(a, b)`` with ``a < b`` of a sorted, distinct array, as structs."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")),
            ),
        )
    )


def genre_cooccurrence(basics: DataFrame) -> DataFrame:
    """How many titles carry each unordered pair of different genres.

    Pairs are formed inside each title's own (sorted, distinct) list, with
    ``genre_a < genre_b`` by code point, and counted with map-side combining.
    """
    lists = basics.select(F.array_sort(F.array_distinct("genres")).alias("g")).where(F.size("g") >= 2)
    pairs = lists.select(F.explode(_pairs(F.col("g"))).alias("p"))
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("titles")
    )


def titles_per_year_and_type(basics: DataFrame) -> DataFrame:
    """Title counts by release year (null its own group) and title type."""
    return basics.groupBy("startYear", "titleType").agg(F.count(F.lit(1)).alias("titles"))


def decade_genre_trend(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per decade and genre: titles made, how many are rated, and their mean rating."""
    dated = basics.where(F.col("startYear").isNotNull()).select(
        "tconst", (F.col("startYear") - F.col("startYear") % 10).cast("int").alias("decade"), "genres"
    )
    rated = rated_titles(ratings).select("tconst", "averageRating")
    joined = dated.join(rated, "tconst", "left")
    g = joined.select("decade", F.explode(F.array_distinct("genres")).alias("genre"), "averageRating")
    return g.groupBy("decade", "genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("averageRating").alias("rated"),
        exact_mean("averageRating").alias("mean_rating"),
    )


def runtime_by_title_type(basics: DataFrame) -> DataFrame:
    """Per title type: titles, titles with a runtime, mean and exact median runtime.

    The exact median aggregates a count per distinct runtime, merged across
    tasks, so memory follows the number of distinct runtimes, not of titles.
    """
    return basics.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("runtimeMinutes").alias("with_runtime"),
        F.avg(F.col("runtimeMinutes").cast("double")).alias("mean_runtime"),
        F.median(F.col("runtimeMinutes")).cast("double").alias("median_runtime"),
    )


def approx_median_runtime_by_genre(basics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact title count and approximate median runtime per genre.

    The quantile sketch's rank error is at most ``1/accuracy`` of the genre's
    titles; the value returned always occurs in the genre.
    """
    g = basics.where(F.col("runtimeMinutes").isNotNull()).select(
        F.explode(F.array_distinct("genres")).alias("genre"), "runtimeMinutes"
    )
    return g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile_approx("runtimeMinutes", 0.5, accuracy).cast("int").alias("median_runtime"),
    )


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

_RATED_GENRES_SQL = duckdb_decoded_views("title_basics", "title_ratings") + """,
g AS (SELECT unnest(list_distinct(b.genres)) AS genre, b.tconst, b.primaryTitle, r.averageRating, r.numVotes
      FROM d_title_basics b JOIN d_title_ratings r ON b.tconst = r.tconst
      WHERE r.averageRating IS NOT NULL)
"""

GENRE_RATING_SUMMARY_SQL = _RATED_GENRES_SQL + """
SELECT genre, count(*) AS titles, CAST(avg(averageRating) AS DOUBLE) AS mean_rating,
       min(averageRating) AS min_rating, max(averageRating) AS max_rating,
       CAST(sum(numVotes) AS BIGINT) AS total_votes
FROM g GROUP BY genre
"""

WEIGHTED_RATING_BY_GENRE_SQL = _RATED_GENRES_SQL + """
SELECT genre, CAST(sum(numVotes) AS BIGINT) AS votes,
       CAST(sum(averageRating * numVotes) AS DOUBLE) / sum(numVotes) AS weighted_rating
FROM g WHERE numVotes > 0 GROUP BY genre
"""

RATING_BUCKETS_BY_GENRE_SQL = _RATED_GENRES_SQL + """
SELECT genre, CAST(bucket AS INTEGER) AS bucket, count(*) AS TitlesCount, CAST(avg(averageRating) AS DOUBLE) AS AvgRating
FROM (SELECT genre, averageRating, ntile(5) OVER (PARTITION BY genre ORDER BY averageRating DESC, tconst) AS bucket FROM g)
GROUP BY genre, bucket
"""

TOP_N_EVERY_GENRE_SQL = _RATED_GENRES_SQL + """
SELECT genre, CAST(position AS INTEGER) AS position, tconst, primaryTitle, averageRating, CAST(rk AS INTEGER) AS rank
FROM (SELECT genre, tconst, primaryTitle, averageRating,
             row_number() OVER (PARTITION BY genre ORDER BY averageRating DESC, tconst) AS position,
             rank() OVER (PARTITION BY genre ORDER BY averageRating DESC) AS rk
      FROM g)
WHERE position <= 10
"""

GENRE_COOCCURRENCE_SQL = duckdb_decoded_views("title_basics") + """,
g AS (SELECT DISTINCT tconst, unnest(genres) AS genre FROM d_title_basics)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""

TITLES_PER_YEAR_AND_TYPE_SQL = duckdb_decoded_views("title_basics") + """
SELECT startYear, titleType, count(*) AS titles FROM d_title_basics GROUP BY startYear, titleType
"""

DECADE_GENRE_TREND_SQL = duckdb_decoded_views("title_basics", "title_ratings") + """,
t AS (SELECT b.startYear - b.startYear % 10 AS decade, b.genres, r.averageRating
      FROM d_title_basics b
      LEFT JOIN (SELECT tconst, averageRating FROM d_title_ratings WHERE averageRating IS NOT NULL) r ON b.tconst = r.tconst
      WHERE b.startYear IS NOT NULL),
g AS (SELECT decade, unnest(list_distinct(genres)) AS genre, averageRating FROM t)
SELECT CAST(decade AS INTEGER) AS decade, genre, count(*) AS titles, count(averageRating) AS rated,
       CAST(avg(averageRating) AS DOUBLE) AS mean_rating
FROM g GROUP BY decade, genre
"""

RUNTIME_BY_TITLE_TYPE_SQL = duckdb_decoded_views("title_basics") + """
SELECT titleType, count(*) AS titles, count(runtimeMinutes) AS with_runtime,
       CAST(avg(runtimeMinutes) AS DOUBLE) AS mean_runtime,
       CAST(quantile_cont(runtimeMinutes, 0.5) AS DOUBLE) AS median_runtime
FROM d_title_basics GROUP BY titleType
"""
