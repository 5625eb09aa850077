"""Localized-title queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import NULL_MARKER
from cinelytics.operators import hot_keys, salted_lookup, semi_join, spread_by
from cinelytics.operators.skew import SAMPLE_FRACTION
from cinelytics.sources.schemas import duckdb_decoded_views

#: A word: a run of letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def akas_per_region(akas: DataFrame) -> DataFrame:
    """Localized titles and distinct titles per (region, language); nulls form their own groups."""
    return akas.groupBy("region", "language").agg(
        F.count(F.lit(1)).alias("akas"),
        F.count_distinct("titleId").alias("titles"),
    )


def title_region_coverage(akas: DataFrame) -> DataFrame:
    """Per title: localized titles, distinct regions and languages, and whether an original is marked.

    ``has_original`` is true when any row is marked original, false when
    some row is marked not original and none original, null when unmarked.
    """
    return akas.groupBy("titleId").agg(
        F.count(F.lit(1)).alias("akas"),
        F.size(F.collect_set("region")).cast("long").alias("regions"),
        F.size(F.collect_set("language")).cast("long").alias("languages"),
        F.max("isOriginalTitle").alias("has_original"),
    )


def localized_title_differences(basics: DataFrame, akas: DataFrame) -> DataFrame:
    """Per region: localized titles, how many differ from the primary title, and how many only by letter case.

    Texts are compared exactly.  Localized titles of unknown titles don't count.
    """
    titles = basics.select(F.col("tconst").alias("titleId"), "primaryTitle")
    named = akas.select("titleId", "title", "region").join(titles, "titleId")
    different = ~F.col("title").eqNullSafe(F.col("primaryTitle"))
    return named.groupBy("region").agg(
        F.count(F.lit(1)).alias("localized"),
        F.count_if(different).alias("different"),
        F.count_if(different & (F.lower("title") == F.lower("primaryTitle"))).alias("case_only"),
    )


def _with_words(names: DataFrame) -> DataFrame:
    words = F.transform(F.regexp_extract_all("name", F.lit(WORD), F.lit(0)), F.lower)
    return names.select("tconst", F.explode(F.array_distinct(words)).alias("word"))


def title_name_index(basics: DataFrame, akas: DataFrame) -> DataFrame:
    """Every word of every name of a title, in any language, with how common it is.

    A title's names are its distinct primary, original and localized titles.  One row per
    ``word`` (lower case) and ``tconst``: ``names`` of the title that hold the word, and
    ``titles`` that have it anywhere.  A word such as "episode" stands in half of all
    titles, so the rows of the commonest words are spread over tasks.
    """
    own = basics.select("tconst", F.explode(F.array("primaryTitle", "originalTitle")).alias("name"))
    localized = semi_join(akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("name")), basics, "tconst")
    names = own.unionByName(localized).where(F.col("name") != NULL_MARKER)
    # One shuffle by title serves both the distinct names and the words of each title.
    words = _with_words(spread_by(names, "tconst").dropDuplicates())
    index = words.groupBy("tconst", "word").agg(F.count(F.lit(1)).alias("names"))
    titles = index.groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    sample = basics.sample(SAMPLE_FRACTION, 17).select("tconst", F.col("primaryTitle").alias("name"))
    common = hot_keys(_with_words(sample), "word", fraction=1.0)
    return salted_lookup(index, titles, "word", "inner", common).select("word", "tconst", "names", "titles")


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

AKAS_PER_REGION_SQL = duckdb_decoded_views("title_akas") + """
SELECT region, language, count(*) AS akas, count(DISTINCT titleId) AS titles
FROM d_title_akas GROUP BY region, language
"""

TITLE_REGION_COVERAGE_SQL = duckdb_decoded_views("title_akas") + """
SELECT titleId, count(*) AS akas, count(DISTINCT region) AS regions, count(DISTINCT language) AS languages,
       bool_or(isOriginalTitle) AS has_original
FROM d_title_akas GROUP BY titleId
"""

LOCALIZED_TITLE_DIFFERENCES_SQL = duckdb_decoded_views("title_basics", "title_akas") + """,
localized AS (
  SELECT titleId, title, region FROM d_title_akas
  UNION ALL SELECT titleId, title, CASE WHEN region <> '\\N' THEN region END FROM title_akas_added)
SELECT region, count(*) AS localized,
       count(*) FILTER (WHERE title IS DISTINCT FROM primaryTitle) AS different,
       count(*) FILTER (WHERE title <> primaryTitle AND lower(title) = lower(primaryTitle)) AS case_only
FROM localized JOIN d_title_basics ON titleId = tconst GROUP BY region
"""

TITLE_NAME_INDEX_SQL = duckdb_decoded_views("title_basics", "title_akas") + """,
names AS (
  SELECT tconst, primaryTitle AS name FROM d_title_basics
  UNION SELECT tconst, originalTitle FROM d_title_basics
  UNION SELECT titleId, title FROM d_title_akas WHERE titleId IN (SELECT tconst FROM d_title_basics)),
words AS (
  SELECT DISTINCT tconst, name, lower(unnest(regexp_extract_all(name, '[\\p{L}\\p{M}\\p{Nd}]+'))) AS word
  FROM names WHERE name <> '\\N'),
index AS (SELECT word, tconst, count(*) AS names FROM words GROUP BY word, tconst)
SELECT word, tconst, names, count(*) OVER (PARTITION BY word) AS titles FROM index
"""
