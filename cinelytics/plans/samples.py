"""Small, foreign-key-linked samples of the catalog, and their export.

Two samples are cut, each rooted in a seeded key-hash sample capped at the
``cap`` smallest ids:

* films: ratings -> non-episode titles -> up to two credits per title -> people;
* series: episode links -> episode titles followed by their parents' titles.

Every hop is a semi-join against a side whose size the cap bounds, so it is
broadcast and the large table is scanned once without a shuffle.  The
samples do not depend on partitioning, file splits or row order.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators import (
    filter_not_contains,
    first_n_per_group,
    sample_capped,
    sample_threshold,
    semi_join,
    union_all,
)
from cinelytics.sources import DUMPS, write_delimited
from cinelytics.sources.schemas import duckdb_decoded_views

log = logging.getLogger(__name__)

DEFAULT_FRACTION = 1e-4
DEFAULT_SEED = 123
DEFAULT_CAP = 20
#: Credit rows kept per sampled title.
CREDITS_PER_TITLE = 2


def sample_ratings(ratings: DataFrame, fraction=DEFAULT_FRACTION, seed=DEFAULT_SEED, cap=DEFAULT_CAP) -> DataFrame:
    """Root of the film sample: sampled ratings rows with the ``cap`` smallest ids."""
    return sample_capped(ratings, "tconst", fraction, seed, cap)


def sample_rated_titles(basics: DataFrame, sampled_ratings: DataFrame, cap=DEFAULT_CAP) -> DataFrame:
    """Non-episode titles (type not containing ``tvEpisode``) among the sampled ratings."""
    films = filter_not_contains(basics, "titleType", "tvEpisode")
    return semi_join(films, sampled_ratings, "tconst", right_row_bound=cap)


def sample_principals(principals: DataFrame, rated_titles: DataFrame, cap=DEFAULT_CAP, per_title=CREDITS_PER_TITLE) -> DataFrame:
    """Up to ``per_title`` credit rows per sampled title, by person id then billing order."""
    credits = semi_join(principals, rated_titles, "tconst", right_row_bound=cap)
    order = [F.col("nconst").asc(), F.col("ordering").asc()]
    kept = first_n_per_group(credits, ["tconst"], order, per_title, position="__rn")
    return kept.drop("__rn")


def sample_names(names: DataFrame, sampled_principals: DataFrame, cap=DEFAULT_CAP, per_title=CREDITS_PER_TITLE) -> DataFrame:
    """Every people row of the persons credited in the credits sample."""
    return semi_join(names, sampled_principals, "nconst", right_row_bound=cap * per_title)


def sample_episodes(episodes: DataFrame, fraction=DEFAULT_FRACTION, seed=DEFAULT_SEED, cap=DEFAULT_CAP) -> DataFrame:
    """Root of the series sample: sampled episode links with the ``cap`` smallest ids."""
    return sample_capped(episodes, "tconst", fraction, seed, cap)


def sample_series_titles(basics: DataFrame, sampled_episodes: DataFrame, cap=DEFAULT_CAP) -> DataFrame:
    """Titles of the sampled episodes, followed by the titles of their parent series.

    Each half holds a title at most once; a title that is both an episode
    and a parent appears in both halves.
    """
    episode_titles = semi_join(basics, sampled_episodes, "tconst", "tconst", right_row_bound=cap)
    parent_titles = semi_join(basics, sampled_episodes, "tconst", "parentTconst", right_row_bound=cap)
    return union_all(episode_titles, parent_titles)


def film_and_series_samples(catalog, fraction=DEFAULT_FRACTION, seed=DEFAULT_SEED, cap=DEFAULT_CAP) -> dict[str, DataFrame]:
    """All six samples, keyed by their export name, in export order."""
    c = catalog
    ratings = sample_ratings(c.ratings, fraction, seed, cap)
    titles = sample_rated_titles(c.basics, ratings, cap)
    credits = sample_principals(c.principals, titles, cap)
    people = sample_names(c.names, credits, cap)
    episodes = sample_episodes(c.episodes, fraction, seed, cap)
    series_titles = sample_series_titles(c.basics, episodes, cap)
    return {
        "title.ratings": ratings,
        "title.basics": titles,
        "title.principals": credits,
        "name.basics": people,
        "series/title.episode": episodes,
        "series/title.basics": series_titles,
    }


# Which dump spec encodes each exported sample.
_EXPORT_SPECS = {
    "title.ratings": DUMPS["title_ratings"],
    "title.basics": DUMPS["title_basics"],
    "title.principals": DUMPS["title_principals"],
    "name.basics": DUMPS["name_basics"],
    "series/title.episode": DUMPS["title_episode"],
    "series/title.basics": DUMPS["title_basics"],
}

EXPORT_FORMATS = ("tsv", "csv")


def export_samples(catalog, out_dir: str, fraction=DEFAULT_FRACTION, seed=DEFAULT_SEED, cap=DEFAULT_CAP) -> DataFrame:
    """Build both samples and write each as ``{out_dir}/samples/{table}.sample.{tsv,csv}``.

    Each folder is overwritten and holds one part file with a header line.
    Flags are written as 1/0, lists as comma-joined text and nulls as
    ``\\N``, so the dump loaders read the files back into the same rows.
    All samples are kept until the last is written (they are at most a few
    times ``cap`` rows), since each is cut from the ones before it.  Returns
    one ``table, format, rows`` row per written folder.
    """
    spark = catalog.spark
    manifest = []
    samples = film_and_series_samples(catalog, fraction, seed, cap)
    for sample in samples.values():
        sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table, sample in samples.items():
            rows = sample.count()
            spec = _EXPORT_SPECS[table]
            wire = spec.encode(sample)
            for fmt in EXPORT_FORMATS:
                path = f"{out_dir.rstrip('/')}/samples/{table}.sample.{fmt}"
                write_delimited(wire, path, fmt, files=1, marked=spec.marked_columns)
                log.info("wrote %d rows to %s", rows, path)
                manifest.append((table, fmt, rows))
    finally:
        for sample in samples.values():
            sample.unpersist()
    return spark.createDataFrame(manifest, "table string, format string, rows bigint")


# --- reference SQL (DuckDB, over the raw tables), with the default parameters --

_THRESHOLD = sample_threshold(DEFAULT_FRACTION)
_SAMPLE_VIEWS = duckdb_decoded_views("title_ratings", "title_basics", "title_principals", "name_basics", "title_episode") + f""",
s_ratings AS (SELECT * FROM d_title_ratings WHERE substr(md5('{DEFAULT_SEED}:' || tconst), 1, 8) < '{_THRESHOLD}'
              ORDER BY tconst LIMIT {DEFAULT_CAP}),
s_titles AS (SELECT * FROM d_title_basics WHERE NOT contains(titleType, 'tvEpisode')
             AND tconst IN (SELECT tconst FROM s_ratings)),
s_credits AS (SELECT tconst, ordering, nconst, category, job, characters FROM (
                SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY nconst ASC NULLS FIRST, ordering ASC NULLS FIRST) AS rn
                FROM d_title_principals WHERE tconst IN (SELECT tconst FROM s_titles)) WHERE rn <= {CREDITS_PER_TITLE}),
s_episodes AS (SELECT * FROM d_title_episode WHERE substr(md5('{DEFAULT_SEED}:' || tconst), 1, 8) < '{_THRESHOLD}'
               ORDER BY tconst LIMIT {DEFAULT_CAP})
"""

SAMPLE_RATINGS_SQL = _SAMPLE_VIEWS + "SELECT * FROM s_ratings"
SAMPLE_RATED_TITLES_SQL = _SAMPLE_VIEWS + "SELECT * FROM s_titles"
SAMPLE_PRINCIPALS_SQL = _SAMPLE_VIEWS + "SELECT * FROM s_credits"
SAMPLE_NAMES_SQL = _SAMPLE_VIEWS + "SELECT * FROM d_name_basics WHERE nconst IN (SELECT nconst FROM s_credits)"
SAMPLE_EPISODES_SQL = _SAMPLE_VIEWS + "SELECT * FROM s_episodes"
SAMPLE_SERIES_TITLES_SQL = _SAMPLE_VIEWS + """
SELECT * FROM d_title_basics WHERE tconst IN (SELECT tconst FROM s_episodes)
UNION ALL
SELECT * FROM d_title_basics WHERE tconst IN (SELECT parentTconst FROM s_episodes)
"""
