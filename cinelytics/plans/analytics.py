"""The six headline statistics over decoded catalog tables, and their report.

Each query is a function from decoded DataFrames to a DataFrame, so it can
be composed, previewed or written by the caller.  All of them read only the
columns they use and filter rated titles before joining.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinelytics.functions import age_if_living
from cinelytics.sources.schemas import duckdb_decoded_views
from cinelytics.operators import (
    collect_sorted,
    contains_any,
    equal_count_buckets,
    exact_mean,
    filter_array_contains,
    histogram_offsets,
    top_k,
)

log = logging.getLogger(__name__)

#: Credit categories that count as acting by default.  ``actor`` is a
#: substring test, so ``actress`` credits do not match it.
ACTING_SUBSTRINGS = ("actor", "self")


def rated_titles(ratings: DataFrame) -> DataFrame:
    """Ratings rows with a rating: ``tconst, averageRating, numVotes``."""
    return ratings.where(F.col("averageRating").isNotNull())


def top_n_by_genre(basics: DataFrame, ratings: DataFrame, genre: str = "Fantasy", n: int = 114) -> DataFrame:
    """The best-rated titles carrying ``genre``: at most ``n`` rows, ranked with gaps.

    Candidates are titles whose genre list holds exactly ``genre`` and that
    have a rating.  They are ordered by rating (best first) then id, and the
    first ``n`` kept, cutting through a tie by that order.  ``rank`` is one
    more than the number of candidates rated strictly higher; every such
    candidate is itself among the first ``n``, so ranking the kept rows is
    exact.  The cut is a top-k (each task keeps its best ``n``).
    """
    cand = filter_array_contains(basics, "genres", genre).select("tconst", "primaryTitle", "genres", "startYear")
    cand = cand.join(rated_titles(ratings).select("tconst", "averageRating"), "tconst", "inner")
    order = [F.col("averageRating").desc(), F.col("tconst").asc()]
    top = top_k(cand, order, n)
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(F.col("averageRating").desc())).cast("int"))
    return ranked.select("tconst", "primaryTitle", "genres", "averageRating", "rank", "startYear").orderBy(*order)


def avg_rating_by_genre(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Unweighted mean rating per genre; a title counts once per list element.

    Joins titles to ratings first and explodes after, so the join carries
    one row per title rather than one per genre.
    """
    rated = rated_titles(ratings).select("tconst", "averageRating")
    joined = basics.select("tconst", "genres").join(rated, "tconst", "inner")
    per_genre = joined.select(F.explode("genres").alias("genre"), "averageRating")
    return per_genre.groupBy("genre").agg(exact_mean("averageRating").alias("AvgRatingByGenre"))


def avg_rating_by_actor(
    names: DataFrame,
    principals: DataFrame,
    ratings: DataFrame,
    basics: DataFrame,
    categories: Sequence[str] = ACTING_SUBSTRINGS,
) -> DataFrame:
    """Mean rating per performer over acting credits on listed, rated titles.

    A credit counts when its category contains any of ``categories``; every
    credit row counts (three roles in a title count three times).  The mean
    is computed per person before names are attached, so the join to people
    carries one row per person; a repeated people row repeats the output.
    """
    credits = principals.where(contains_any("category", categories)).select("tconst", "nconst")
    rated = rated_titles(ratings).select("tconst", "averageRating")
    scored = credits.join(rated, "tconst", "inner").join(basics.select("tconst"), "tconst", "left_semi")
    per_person = scored.groupBy("nconst").agg(exact_mean("averageRating").alias("AvgRating"))
    return per_person.join(names.select("nconst", "primaryName"), "nconst", "inner").select(
        "nconst", "primaryName", "AvgRating"
    )


def rating_histogram_offsets(ratings: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Rated rows per rating value, with the rows rated higher (``offset``) and the group total."""
    hist = ratings.groupBy(*group, "averageRating").agg(F.count(F.lit(1)).alias("titles"))
    return histogram_offsets(hist, group, F.col("averageRating").desc(), "titles")


def rating_buckets(ratings: DataFrame, buckets: int = 5) -> DataFrame:
    """Equal-count buckets of rated titles, bucket 1 holding the best ratings.

    These are quantiles by position (as ``ntile``), not rating ranges.  They
    are computed from the rating histogram alone: no row is numbered and no
    task sees more than the histogram, whatever the table size.
    """
    hist = rating_histogram_offsets(rated_titles(ratings))
    per_bucket = equal_count_buckets(hist, [], "titles", {"rating_sum": "averageRating"}, buckets)
    return per_bucket.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.col("rows").alias("TitlesCount"),
        (F.col("rating_sum").cast("double") / F.col("rows")).alias("AvgRating"),
    )


def living_persons(names: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """People with a birth year and no death year, with ``im_alive`` = age in years.

    There is no upper age bound.  ``as_of_year`` defaults to the current year.
    """
    living = names.where(F.col("birthYear").isNotNull() & F.col("deathYear").isNull())
    return living.withColumn("im_alive", age_if_living("birthYear", "deathYear", as_of_year))


def series_episode_names(basics: DataFrame, episodes: DataFrame) -> DataFrame:
    """One row per series with the sorted titles of its listed episodes, repeats kept.

    Episode names are attached per link, gathered per series with partial
    aggregation, and only then joined to the series' own title, so the join
    on the (possibly very hot) series id carries one row per series.
    """
    titles = basics.select("tconst", "primaryTitle")
    named = episodes.select("tconst", "parentTconst").join(titles, "tconst", "inner")
    per_series = named.groupBy("parentTconst").agg(collect_sorted("primaryTitle").alias("EpisodeNames"))
    series = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("SeriesName"))
    out = per_series.join(series, "parentTconst", "inner")
    return out.select(F.col("parentTconst").alias("EpisodeParentTconst"), "EpisodeNames", "SeriesName")


#: Reports of :func:`stats_report` with their preview sizes, in run order.
REPORT_PREVIEWS = (
    ("top_n_by_genre", 500),
    ("avg_rating_by_genre", 500),
    ("avg_rating_by_actor", 100),
    ("rating_buckets", 500),
    ("living_persons", 20),
    ("series_episode_names", 100),
)


#: Columns of each decoded table that the six statistics read.
REPORT_COLUMNS = {
    "title_basics": ("tconst", "primaryTitle", "genres", "startYear"),
    "title_ratings": ("tconst", "averageRating"),
    "title_principals": ("tconst", "nconst", "category"),
    "title_episode": ("tconst", "parentTconst"),
    "name_basics": ("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"),
}


def stats_reports(tables: dict[str, DataFrame], genre: str = "Fantasy", n: int = 114, as_of_year: int | None = None) -> dict[str, DataFrame]:
    """The six statistics over decoded tables keyed by dump name, by report name."""
    basics, ratings = tables["title_basics"], tables["title_ratings"]
    principals, episodes, names = tables["title_principals"], tables["title_episode"], tables["name_basics"]
    return {
        "top_n_by_genre": top_n_by_genre(basics, ratings, genre, n),
        "avg_rating_by_genre": avg_rating_by_genre(basics, ratings),
        "avg_rating_by_actor": avg_rating_by_actor(names, principals, ratings, basics),
        "rating_buckets": rating_buckets(ratings),
        "living_persons": living_persons(names, as_of_year),
        "series_episode_names": series_episode_names(basics, episodes),
    }


def short_lists(df: DataFrame, most: int = 10) -> DataFrame:
    """``df`` with the first ``most`` elements of its lists, for display: one series may have very many episodes."""
    return df.select(
        *[F.slice(f.name, 1, most).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name) for f in df.schema]
    )


def stats_report(
    catalog,
    genre: str = "Fantasy",
    n: int = 114,
    as_of_year: int | None = None,
    preview: bool = True,
) -> DataFrame:
    """Run the six statistics on one catalog and return ``report, rows``.

    The five dumps are read and decoded once: only the columns the reports
    use are kept, cached (memory, spilling to disk) and shared by all six
    reports, then released.  With ``preview`` each report's first rows are
    shown (500, 500, 100, 500, 20 and 100), lists by their first elements; the
    report is then kept until it is shown, so that it runs once.
    """
    spark = catalog.spark
    shared = {
        name: catalog.table(name).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
        for name, cols in REPORT_COLUMNS.items()
    }
    counts = []
    try:
        for name, df in stats_reports(shared, genre, n, as_of_year).items():
            if preview:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            rows = df.count()
            if preview:
                short_lists(df).show(dict(REPORT_PREVIEWS)[name], truncate=False)
                df.unpersist()
            log.info("report %s: %d rows", name, rows)
            counts.append((name, rows))
    finally:
        for df in shared.values():
            df.unpersist()
    return spark.createDataFrame(counts, "report string, rows bigint")


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

TOP_N_BY_GENRE_SQL = duckdb_decoded_views("title_basics", "title_ratings") + """,
cand AS (
  SELECT b.tconst, b.primaryTitle, b.genres, r.averageRating, b.startYear
  FROM d_title_basics b JOIN d_title_ratings r ON b.tconst = r.tconst
  WHERE list_contains(b.genres, 'Fantasy') AND r.averageRating IS NOT NULL)
SELECT tconst, primaryTitle, genres, averageRating, CAST(rk AS INTEGER) AS rank, startYear
FROM (SELECT *, rank() OVER (ORDER BY averageRating DESC) AS rk,
             row_number() OVER (ORDER BY averageRating DESC, tconst) AS rn FROM cand)
WHERE rn <= 114
ORDER BY averageRating DESC, tconst
"""

AVG_RATING_BY_GENRE_SQL = duckdb_decoded_views("title_basics", "title_ratings") + """
SELECT genre, CAST(avg(averageRating) AS DOUBLE) AS AvgRatingByGenre
FROM (SELECT unnest(b.genres) AS genre, r.averageRating
      FROM d_title_basics b JOIN d_title_ratings r ON b.tconst = r.tconst
      WHERE r.averageRating IS NOT NULL)
GROUP BY genre
"""

AVG_RATING_BY_ACTOR_SQL = duckdb_decoded_views("title_basics", "title_ratings", "title_principals", "name_basics") + """,
credits AS (
  SELECT p.nconst, r.averageRating
  FROM d_title_principals p JOIN d_title_ratings r ON p.tconst = r.tconst
  WHERE (contains(p.category, 'actor') OR contains(p.category, 'self'))
    AND r.averageRating IS NOT NULL
    AND p.tconst IN (SELECT tconst FROM d_title_basics)),
per AS (SELECT nconst, CAST(avg(averageRating) AS DOUBLE) AS AvgRating FROM credits GROUP BY nconst)
SELECT per.nconst, n.primaryName, per.AvgRating FROM per JOIN d_name_basics n ON per.nconst = n.nconst
"""

RATING_BUCKETS_SQL = duckdb_decoded_views("title_ratings") + """
SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS TitlesCount, CAST(avg(averageRating) AS DOUBLE) AS AvgRating
FROM (SELECT averageRating, ntile(5) OVER (ORDER BY averageRating DESC, tconst) AS bucket
      FROM d_title_ratings WHERE averageRating IS NOT NULL)
GROUP BY bucket
"""

LIVING_PERSONS_SQL = duckdb_decoded_views("name_basics") + """
SELECT nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles,
       CAST(year(current_date) - birthYear AS INTEGER) AS im_alive
FROM d_name_basics WHERE birthYear IS NOT NULL AND deathYear IS NULL
"""

SERIES_EPISODE_NAMES_SQL = duckdb_decoded_views("title_basics", "title_episode") + """,
named AS (SELECT e.parentTconst, b.primaryTitle FROM d_title_episode e JOIN d_title_basics b ON e.tconst = b.tconst)
SELECT n.parentTconst AS EpisodeParentTconst, list_sort(list(n.primaryTitle)) AS EpisodeNames, p.primaryTitle AS SeriesName
FROM named n JOIN d_title_basics p ON n.parentTconst = p.tconst
GROUP BY n.parentTconst, p.primaryTitle
"""
