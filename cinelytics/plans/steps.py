"""The building blocks of the statistics and samples, each runnable on its own.

Every function here applies one operator to the decoded tables under
``dump_dir`` and returns the resulting DataFrame, so a single step of a
larger job can be inspected, timed or tested in isolation.  They take the
same ``(spark, dump_dir, fmt=...)`` arguments as :mod:`cinelytics.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions import (
    age_if_living,
    boolean_to_flag,
    clean_null_marker,
    flag_to_boolean,
    join_list,
    parse_int,
    register_sql_functions,
    split_list,
)
from cinelytics.operators import (
    collect_per_group as collect_per_group_op,
    collect_sorted,
    count_by_key,
    count_distinct_keys as count_distinct_keys_op,
    explode_list as explode_list_op,
    filter_array_contains as filter_array_contains_op,
    filter_contains_any as filter_contains_any_op,
    filter_not_contains as filter_not_contains_op,
    filter_not_null as filter_not_null_op,
    first_n_per_group as first_n_per_group_op,
    global_positions,
    group_count_mean as group_count_mean_op,
    group_mean as group_mean_op,
    hot_keys,
    join_values,
    project_columns as project_columns_op,
    rank_from_histogram,
    repartition_table as repartition_table_op,
    sample_capped as sample_capped_op,
    sample_seeded as sample_seeded_op,
    salted_lookup,
    sample_threshold,
    semi_join,
    top_k as top_k_op,
    union_all as union_all_op,
)
from cinelytics.plans.analytics import ACTING_SUBSTRINGS, avg_rating_by_actor, rated_titles, top_n_by_genre
from cinelytics.plans.ratings import RATING_DOMAIN
from cinelytics.session import fresh_work_dir
from cinelytics.sources import DUMPS, Catalog, write_delimited
from cinelytics.sources.schemas import duckdb_decoded_views

#: Sample fraction of the stand-alone sampling steps: large enough to select
#: rows from small tables, unlike the sampling job's default of 1e-4.
STEP_FRACTION = 0.05
STEP_SEED = 123


def _catalog(spark: SparkSession, dump_dir: str, fmt: str) -> Catalog:
    return Catalog(spark, dump_dir, fmt=fmt)


# --- sources and sinks ---------------------------------------------------------


def read_dumps_as_text(spark: SparkSession, text_dir: str, fmt: str = "tsv") -> DataFrame:
    """Decoded titles read from a folder of tab- (or comma-) separated dumps."""
    return Catalog(spark, text_dir, fmt=fmt).basics


def write_round_trip(spark: SparkSession, dump_dir: str, text_fmt: str, fmt: str = "parquet") -> DataFrame:
    """Titles encoded and written as a delimited dump folder, then read back and decoded.

    The folder goes under a fresh work folder in the checkpoint location.
    The result equals the decoded titles: the write is lossless.
    """
    spec = DUMPS["title_basics"]
    out = fresh_work_dir(spark, f"{text_fmt}-round-trip")
    titles = spec.encode(_catalog(spark, dump_dir, fmt).basics)
    write_delimited(titles, f"{out}/{spec.stem}.{text_fmt}", text_fmt, files=None, marked=spec.marked_columns)
    return Catalog(spark, out, fmt=text_fmt).basics


def write_tsv(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles through a tab-separated dump folder and back."""
    return write_round_trip(spark, dump_dir, "tsv", fmt)


def write_csv(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles through a quoted comma-separated folder and back."""
    return write_round_trip(spark, dump_dir, "csv", fmt)


# --- projections, filters and predicates ----------------------------------------


def project_columns(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Choose, rename, add and drop title columns in one projection."""
    return project_columns_op(
        _catalog(spark, dump_dir, fmt).basics,
        keep=["tconst", "primaryTitle", "startYear", "runtimeMinutes"],
        rename={"primaryTitle": "title"},
        add={"decade": (F.col("startYear") - F.col("startYear") % 10).cast("int")},
        drop=["runtimeMinutes"],
    )


def filter_array_contains(spark, dump_dir, genre="Fantasy", fmt="parquet") -> DataFrame:
    """Titles whose genre list holds ``genre`` exactly."""
    return filter_array_contains_op(_catalog(spark, dump_dir, fmt).basics, "genres", genre)


def filter_contains_any(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Credits whose category contains ``actor`` or ``self``."""
    return filter_contains_any_op(_catalog(spark, dump_dir, fmt).principals, "category", ACTING_SUBSTRINGS)


def filter_not_contains(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles whose type does not contain ``tvEpisode``."""
    return filter_not_contains_op(_catalog(spark, dump_dir, fmt).basics, "titleType", "tvEpisode")


def filter_not_null(spark, dump_dir, fmt="parquet") -> DataFrame:
    """People with a birth year, the test given as SQL text."""
    return filter_not_null_op(_catalog(spark, dump_dir, fmt).names, "birthYear IS NOT NULL")


def explode_list(spark, dump_dir, fmt="parquet") -> DataFrame:
    """One ``tconst, genre`` row per genre element of each title."""
    return explode_list_op(_catalog(spark, dump_dir, fmt).basics, ["tconst"], "genres", "genre")


# --- joins ---------------------------------------------------------------------------


def join_inner(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles with their ratings."""
    c = _catalog(spark, dump_dir, fmt)
    return c.basics.select("tconst", "primaryTitle").join(c.ratings, "tconst", "inner")


def join_chain(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Credits, titles and ratings on the shared title id, which appears once."""
    c = _catalog(spark, dump_dir, fmt)
    return (
        c.principals.select("tconst", "nconst", "category")
        .join(c.basics.select("tconst", "primaryTitle"), "tconst")
        .join(rated_titles(c.ratings).select("tconst", "averageRating"), "tconst")
    )


def join_after_aggregate(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per-performer mean ratings with names attached after aggregating."""
    c = _catalog(spark, dump_dir, fmt)
    return avg_rating_by_actor(c.names, c.principals, c.ratings, c.basics)


def join_parent_child(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Episode links with the episode's title and the series' title: one table in two roles."""
    c = _catalog(spark, dump_dir, fmt)
    titles = c.basics.select("tconst", "primaryTitle")
    episode = titles.select(F.col("tconst"), F.col("primaryTitle").alias("episodeTitle"))
    parent = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("seriesTitle"))
    named = c.episodes.select("tconst", "parentTconst").join(episode, "tconst")
    # One daily show is the parent of many episodes: salt it for the parent lookup.
    return salted_lookup(named, parent, "parentTconst", "inner", hot_keys(c.episodes, "parentTconst")).select(
        "parentTconst", "tconst", "episodeTitle", "seriesTitle"
    )


def semi_join_broadcast(spark, dump_dir, genre="Fantasy", n=114, fmt="parquet") -> DataFrame:
    """Credits of the ``n`` best-rated titles of a genre; the id set is broadcast (at most ``n``)."""
    c = _catalog(spark, dump_dir, fmt)
    top = top_n_by_genre(c.basics, c.ratings, genre, n)
    return semi_join(c.principals, top, "tconst", right_row_bound=n)


def semi_join_foreign_key(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles that are some episode's parent, across differently named keys."""
    c = _catalog(spark, dump_dir, fmt)
    return semi_join(c.basics, c.episodes, "tconst", "parentTconst")


# --- aggregations ---------------------------------------------------------------


def _rated_types(c: Catalog) -> DataFrame:
    return c.basics.select("tconst", "titleType").join(rated_titles(c.ratings).select("tconst", "averageRating"), "tconst")


def group_mean(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Mean rating per title type."""
    return group_mean_op(_rated_types(_catalog(spark, dump_dir, fmt)), ["titleType"], "averageRating", "mean_rating")


def group_count_mean(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Rated titles and mean rating per title type in one pass."""
    return group_count_mean_op(
        _rated_types(_catalog(spark, dump_dir, fmt)), ["titleType"], "averageRating", "titles", "mean_rating"
    )


def count_distinct_keys(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Number of distinct title ids among the credits (one row)."""
    return count_distinct_keys_op(_catalog(spark, dump_dir, fmt).principals, "tconst", "titles")


# --- windows, top-k and sampling -------------------------------------------------


def _rating_order():
    return [F.col("averageRating").desc(), F.col("tconst").asc()]


def rank_global(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Rank of every rated title by rating, ties sharing a rank, from the rating histogram."""
    rated = rated_titles(_catalog(spark, dump_dir, fmt).ratings).select("tconst", "averageRating")
    ranked = rank_from_histogram(rated, [], "averageRating", True, "rank", RATING_DOMAIN)
    return ranked.select("tconst", "averageRating", "rank")


def row_number_global(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Position 1..n of every rated title by rating then id, without a single-task sort."""
    rated = rated_titles(_catalog(spark, dump_dir, fmt).ratings).select("tconst", "averageRating")
    out = global_positions(rated, _rating_order(), "position")
    return out.select("tconst", "averageRating", F.col("position").cast("int").alias("position"))


def row_number_per_group(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Each title's credits numbered by person id, then billing order."""
    w = Window.partitionBy("tconst").orderBy(F.col("nconst").asc(), F.col("ordering").asc())
    credits = _catalog(spark, dump_dir, fmt).principals.select("tconst", "ordering", "nconst")
    return credits.withColumn("rn", F.row_number().over(w).cast("int"))


def top_k(spark, dump_dir, k=114, fmt="parquet") -> DataFrame:
    """The ``k`` best-rated titles by rating then id."""
    rated = rated_titles(_catalog(spark, dump_dir, fmt).ratings).select("tconst", "averageRating")
    return top_k_op(rated, _rating_order(), k)


def first_n_per_group(spark, dump_dir, n=2, fmt="parquet") -> DataFrame:
    """The first ``n`` credit rows of every title by person id, then billing order."""
    credits = _catalog(spark, dump_dir, fmt).principals.select("tconst", "ordering", "nconst", "category")
    order = [F.col("nconst").asc(), F.col("ordering").asc()]
    return first_n_per_group_op(credits, ["tconst"], order, n, "rn").withColumn("rn", F.col("rn").cast("int"))


def sample_seeded(spark, dump_dir, fraction=STEP_FRACTION, seed=STEP_SEED, fmt="parquet") -> DataFrame:
    """Ratings rows whose seeded key hash falls below ``fraction``."""
    return sample_seeded_op(_catalog(spark, dump_dir, fmt).ratings, "tconst", fraction, seed)


def sample_capped(spark, dump_dir, fraction=STEP_FRACTION, seed=STEP_SEED, cap=20, fmt="parquet") -> DataFrame:
    """The ``cap`` smallest ids of the seeded ratings sample."""
    return sample_capped_op(_catalog(spark, dump_dir, fmt).ratings, "tconst", fraction, seed, cap)


def union_all(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles of all episodes followed by titles of all series, repeats kept."""
    c = _catalog(spark, dump_dir, fmt)
    titles = c.basics.select("tconst", "titleType", "primaryTitle")
    return union_all_op(
        semi_join(titles, c.episodes, "tconst", "tconst"),
        semi_join(titles, c.episodes, "tconst", "parentTconst"),
    )


# --- scalar functions -----------------------------------------------------------------


def clean_null_marker_step(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Localized titles' region and language with the missing marker removed."""
    raw = _catalog(spark, dump_dir, fmt).raw("title_akas")
    return raw.select(
        "titleId", clean_null_marker("region").alias("region"), clean_null_marker("language").alias("language")
    )


def split_list_step(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Genre text split into a list."""
    raw = _catalog(spark, dump_dir, fmt).raw("title_basics")
    return raw.select("tconst", split_list("genres").alias("genres"))


def flag_to_boolean_step(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Adult flag text as a boolean."""
    raw = _catalog(spark, dump_dir, fmt).raw("title_basics")
    return raw.select("tconst", flag_to_boolean("isAdult").alias("isAdult"))


def boolean_to_flag_step(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Decoded adult flag back to 1, 0 or null."""
    return _catalog(spark, dump_dir, fmt).basics.select("tconst", boolean_to_flag("isAdult").alias("isAdult"))


def join_list_step(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Decoded genre lists back to comma-joined text."""
    return _catalog(spark, dump_dir, fmt).basics.select("tconst", join_list("genres").alias("genres"))


def parse_number_step(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Year and runtime text as whole numbers; malformed text gives null."""
    raw = _catalog(spark, dump_dir, fmt).raw("title_basics")
    return raw.select(
        "tconst",
        parse_int("startYear").alias("startYear"),
        parse_int("endYear").alias("endYear"),
        parse_int("runtimeMinutes").alias("runtimeMinutes"),
    )


def age_if_living_step(spark, dump_dir, as_of_year=None, fmt="parquet") -> DataFrame:
    """Every person's age when living by the data (null otherwise)."""
    names = _catalog(spark, dump_dir, fmt).names
    return names.select("nconst", "birthYear", "deathYear", age_if_living("birthYear", "deathYear", as_of_year).alias("age"))


def sql_age_function(spark, dump_dir, as_of_year=None, fmt="parquet") -> DataFrame:
    """The age rule called from SQL text through the registered SQL function."""
    register_sql_functions(spark)
    names = _catalog(spark, dump_dir, fmt).names.select("nconst", "birthYear", "deathYear")
    year = "year(current_date())" if as_of_year is None else str(int(as_of_year))
    return names.selectExpr("nconst", "birthYear", "deathYear", f"age_if_living(birthYear, deathYear, {year}) AS age")


# --- collecting aggregates and layout -------------------------------------------------


def collect_per_group(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per title, its credited person ids as a sorted array, repeats kept."""
    credits = _catalog(spark, dump_dir, fmt).principals
    return collect_per_group_op(credits, ["tconst"], "nconst", "people")


def collect_global(spark, dump_dir, fmt="parquet") -> DataFrame:
    """All distinct genre names in one comma-joined value.

    An ungrouped collection becomes one value, so it is applied to a reduced
    input (the distinct genres), never to whole tables.
    """
    genres = _catalog(spark, dump_dir, fmt).basics.select(F.explode("genres").alias("genre")).distinct()
    return genres.agg(join_values(collect_sorted("genre", keep_nulls=False), ",").alias("genres"))


def _layout_invariants(df: DataFrame, key: str, layout: str) -> DataFrame:
    """``layout, partitions, rows, split_keys`` of one partitioned DataFrame."""
    tagged = df.withColumn("__pid", F.spark_partition_id())
    spread = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).cast("int").alias("partitions"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows")
    )
    split = tagged.groupBy(key).agg(F.count_distinct("__pid").alias("parts")).agg(
        F.count(F.when(F.col("parts") > 1, F.lit(1))).alias("split_keys")
    )
    tag = F.lit(layout).alias("layout")
    return spread.select(tag, "*").join(split.select(tag, "*"), "layout")


def repartition_table(spark, dump_dir, partitions=10, fmt="parquet") -> DataFrame:
    """Layout invariants of repartitioning the per-title credit counts.

    One row per layout: ``by_count`` spreads rows evenly over ``partitions``
    parts (at most that many non-empty); ``by_key`` hashes the title id, so
    every title sits in exactly one partition (``split_keys`` is 0).  Neither
    layout loses or repeats a row.
    """
    counts = count_by_key(_catalog(spark, dump_dir, fmt).principals, "tconst", "count")
    return union_all_op(
        _layout_invariants(repartition_table_op(counts, partitions), "tconst", "by_count"),
        _layout_invariants(repartition_table_op(counts, None, "tconst"), "tconst", "by_key"),
    )


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

_V = duckdb_decoded_views

PROJECT_COLUMNS_SQL = _V("title_basics") + """
SELECT tconst, primaryTitle AS title, startYear, CAST(startYear - startYear % 10 AS INTEGER) AS decade FROM d_title_basics
"""
FILTER_ARRAY_CONTAINS_SQL = _V("title_basics") + "SELECT * FROM d_title_basics WHERE list_contains(genres, 'Fantasy')"
FILTER_CONTAINS_ANY_SQL = _V("title_principals") + (
    "SELECT * FROM d_title_principals WHERE contains(category, 'actor') OR contains(category, 'self')"
)
FILTER_NOT_CONTAINS_SQL = _V("title_basics") + "SELECT * FROM d_title_basics WHERE NOT contains(titleType, 'tvEpisode')"
FILTER_NOT_NULL_SQL = _V("name_basics") + "SELECT * FROM d_name_basics WHERE birthYear IS NOT NULL"
EXPLODE_LIST_SQL = _V("title_basics") + "SELECT tconst, unnest(genres) AS genre FROM d_title_basics"

JOIN_INNER_SQL = _V("title_basics", "title_ratings") + """
SELECT b.tconst, b.primaryTitle, r.averageRating, r.numVotes
FROM d_title_basics b JOIN d_title_ratings r ON b.tconst = r.tconst
"""
JOIN_CHAIN_SQL = _V("title_principals", "title_basics", "title_ratings") + """
SELECT p.tconst, p.nconst, p.category, b.primaryTitle, r.averageRating
FROM d_title_principals p JOIN d_title_basics b ON p.tconst = b.tconst JOIN d_title_ratings r ON p.tconst = r.tconst
WHERE r.averageRating IS NOT NULL
"""
JOIN_PARENT_CHILD_SQL = _V("title_episode", "title_basics") + """
SELECT e.parentTconst, e.tconst, b.primaryTitle AS episodeTitle, p.primaryTitle AS seriesTitle
FROM d_title_episode e JOIN d_title_basics b ON e.tconst = b.tconst JOIN d_title_basics p ON e.parentTconst = p.tconst
"""
SEMI_JOIN_BROADCAST_SQL = _V("title_basics", "title_ratings", "title_principals") + """,
cand AS (SELECT b.tconst, r.averageRating FROM d_title_basics b JOIN d_title_ratings r ON b.tconst = r.tconst
         WHERE list_contains(b.genres, 'Fantasy') AND r.averageRating IS NOT NULL),
top AS (SELECT tconst FROM cand ORDER BY averageRating DESC, tconst LIMIT 114)
SELECT * FROM d_title_principals WHERE tconst IN (SELECT tconst FROM top)
"""
SEMI_JOIN_FOREIGN_KEY_SQL = _V("title_basics", "title_episode") + """
SELECT * FROM d_title_basics WHERE tconst IN (SELECT parentTconst FROM d_title_episode)
"""

_RATED_TYPES_SQL = _V("title_basics", "title_ratings") + """,
t AS (SELECT b.titleType, r.averageRating FROM d_title_basics b JOIN d_title_ratings r ON b.tconst = r.tconst
      WHERE r.averageRating IS NOT NULL)
"""
GROUP_MEAN_SQL = _RATED_TYPES_SQL + "SELECT titleType, CAST(avg(averageRating) AS DOUBLE) AS mean_rating FROM t GROUP BY titleType"
GROUP_COUNT_MEAN_SQL = _RATED_TYPES_SQL + (
    "SELECT titleType, count(averageRating) AS titles, CAST(avg(averageRating) AS DOUBLE) AS mean_rating "
    "FROM t GROUP BY titleType"
)
COUNT_DISTINCT_KEYS_SQL = "SELECT count(*) AS titles FROM (SELECT DISTINCT tconst FROM title_principals)"

RANK_GLOBAL_SQL = _V("title_ratings") + """
SELECT tconst, averageRating, CAST(rank() OVER (ORDER BY averageRating DESC) AS INTEGER) AS rank
FROM d_title_ratings WHERE averageRating IS NOT NULL
"""
ROW_NUMBER_GLOBAL_SQL = _V("title_ratings") + """
SELECT tconst, averageRating, CAST(row_number() OVER (ORDER BY averageRating DESC, tconst) AS INTEGER) AS position
FROM d_title_ratings WHERE averageRating IS NOT NULL
"""
ROW_NUMBER_PER_GROUP_SQL = _V("title_principals") + """
SELECT tconst, ordering, nconst,
       CAST(row_number() OVER (PARTITION BY tconst ORDER BY nconst ASC NULLS FIRST, ordering ASC NULLS FIRST) AS INTEGER) AS rn
FROM d_title_principals
"""
TOP_K_SQL = _V("title_ratings") + """
SELECT tconst, averageRating FROM d_title_ratings WHERE averageRating IS NOT NULL
ORDER BY averageRating DESC, tconst LIMIT 114
"""
FIRST_N_PER_GROUP_SQL = _V("title_principals") + """
SELECT tconst, ordering, nconst, category, rn FROM (
  SELECT tconst, ordering, nconst, category,
         CAST(row_number() OVER (PARTITION BY tconst ORDER BY nconst ASC NULLS FIRST, ordering ASC NULLS FIRST) AS INTEGER) AS rn
  FROM d_title_principals)
WHERE rn <= 2
"""
_STEP_SAMPLE = f"substr(md5('{STEP_SEED}:' || tconst), 1, 8) < '{sample_threshold(STEP_FRACTION)}'"
SAMPLE_SEEDED_SQL = _V("title_ratings") + f"SELECT * FROM d_title_ratings WHERE {_STEP_SAMPLE}"
SAMPLE_CAPPED_SQL = _V("title_ratings") + f"SELECT * FROM d_title_ratings WHERE {_STEP_SAMPLE} ORDER BY tconst LIMIT 20"
UNION_ALL_SQL = _V("title_basics", "title_episode") + """
SELECT tconst, titleType, primaryTitle FROM d_title_basics WHERE tconst IN (SELECT tconst FROM d_title_episode)
UNION ALL
SELECT tconst, titleType, primaryTitle FROM d_title_basics WHERE tconst IN (SELECT parentTconst FROM d_title_episode)
"""

CLEAN_NULL_MARKER_SQL = """
SELECT titleId, nullif(replace(region, '\\N', ''), '') AS region, nullif(replace(language, '\\N', ''), '') AS language
FROM title_akas
"""
SPLIT_LIST_SQL = _V("title_basics") + "SELECT tconst, genres FROM d_title_basics"
FLAG_TO_BOOLEAN_SQL = _V("title_basics") + "SELECT tconst, isAdult FROM d_title_basics"
BOOLEAN_TO_FLAG_SQL = _V("title_basics") + "SELECT tconst, CAST(isAdult AS INTEGER) AS isAdult FROM d_title_basics"
JOIN_LIST_SQL = _V("title_basics") + "SELECT tconst, array_to_string(genres, ',') AS genres FROM d_title_basics"
PARSE_NUMBER_SQL = _V("title_basics") + "SELECT tconst, startYear, endYear, runtimeMinutes FROM d_title_basics"
AGE_IF_LIVING_SQL = _V("name_basics") + """
SELECT nconst, birthYear, deathYear,
       CASE WHEN birthYear IS NOT NULL AND deathYear IS NULL THEN CAST(year(current_date) - birthYear AS INTEGER) END AS age
FROM d_name_basics
"""
COLLECT_PER_GROUP_SQL = _V("title_principals") + (
    "SELECT tconst, list_sort(list(nconst)) AS people FROM d_title_principals GROUP BY tconst"
)
COLLECT_GLOBAL_SQL = _V("title_basics") + """
SELECT coalesce(string_agg(genre, ',' ORDER BY genre), '') AS genres
FROM (SELECT DISTINCT unnest(genres) AS genre FROM d_title_basics)
"""
