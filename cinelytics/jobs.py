"""Ready-to-run jobs: each opens the dumps under a folder and returns its result.

Every job takes ``(spark, dump_dir)`` plus keyword parameters and returns a
DataFrame; nothing is collected unless the job's purpose is a small report.
``fmt`` says how the dumps are stored: ``parquet`` copies
(``title_basics.parquet``), the original ``tsv`` dumps (``title.basics.tsv``
or ``.tsv.gz``) or ``csv`` exports.

Jobs that write files (exports, quarantines, streaming sinks) put them under
a fresh folder inside ``spark.checkpoint.dir`` unless given a folder.

Run one from the command line::

    python -m cinelytics.jobs top_n_by_genre /data/catalog --fmt tsv --set genre=Drama --show 20
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from cinelytics.plans import akas as akas_plans
from cinelytics.plans import (
    analytics,
    credit_refresh,
    credits,
    genres,
    graphs,
    people,
    predictor,
    publishing,
    quality,
    rating_history,
    ratings,
    samples,
    series,
    sketches,
    snapshots,
    titles,
)
from cinelytics import streaming
from cinelytics.session import fresh_work_dir
from cinelytics.sources import DUMPS, Catalog
from cinelytics.sources.releases import Release


def open_catalog(spark: SparkSession, dump_dir: str, fmt: str = "parquet", persist: bool = False) -> Catalog:
    """The seven dumps under ``dump_dir``."""
    return Catalog(spark, dump_dir, fmt=fmt, persist=persist)


def later_dump(spark: SparkSession, dump_dir: str, fmt: str = "parquet") -> Catalog:
    """The dumps of a later day under ``dump_dir``, whose names end in ``_next``."""
    return Catalog(spark, dump_dir, fmt=fmt, suffix="_next")


# --- loaders -----------------------------------------------------------------


def load_title_basics(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles with flags, numbers and genre lists decoded."""
    return open_catalog(spark, dump_dir, fmt).basics


def load_title_ratings(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Ratings as ``decimal(3,1)`` with vote counts."""
    return open_catalog(spark, dump_dir, fmt).ratings


def load_title_principals(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Credits with optional job and characters cleaned."""
    return open_catalog(spark, dump_dir, fmt).principals


def load_title_episode(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Episode-to-series links with season and episode numbers."""
    return open_catalog(spark, dump_dir, fmt).episodes


def load_name_basics(spark, dump_dir, fmt="parquet") -> DataFrame:
    """People with years and profession / known-for lists decoded."""
    return open_catalog(spark, dump_dir, fmt).names


def load_title_akas(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Localized titles with region, language, types, attributes and flag decoded."""
    return open_catalog(spark, dump_dir, fmt).akas


def load_title_crew(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Crew with director and writer id lists split."""
    return open_catalog(spark, dump_dir, fmt).crew


def encode_title_basics(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Decoded titles back in wire form: flag as 1/0, genres as comma-joined text."""
    return DUMPS["title_basics"].encode(open_catalog(spark, dump_dir, fmt).basics)


def encode_name_basics(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Decoded people back in wire form: lists as comma-joined text."""
    return DUMPS["name_basics"].encode(open_catalog(spark, dump_dir, fmt).names)


# --- the six statistics and their report -------------------------------------


def top_n_by_genre(spark, dump_dir, genre="Fantasy", n=114, fmt="parquet") -> DataFrame:
    """Best-rated titles of one genre, at most ``n``, ranked with gaps."""
    c = open_catalog(spark, dump_dir, fmt)
    return analytics.top_n_by_genre(c.basics, c.ratings, genre, n)


def avg_rating_by_genre(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Unweighted mean rating per genre."""
    c = open_catalog(spark, dump_dir, fmt)
    return analytics.avg_rating_by_genre(c.basics, c.ratings)


def avg_rating_by_actor(spark, dump_dir, categories=analytics.ACTING_SUBSTRINGS, fmt="parquet") -> DataFrame:
    """Mean rating per performer over acting or self credits."""
    c = open_catalog(spark, dump_dir, fmt)
    return analytics.avg_rating_by_actor(c.names, c.principals, c.ratings, c.basics, categories)


def rating_buckets(spark, dump_dir, buckets=5, fmt="parquet") -> DataFrame:
    """Five equal-count rating buckets, best first."""
    return analytics.rating_buckets(open_catalog(spark, dump_dir, fmt).ratings, buckets)


def living_persons(spark, dump_dir, as_of_year=None, fmt="parquet") -> DataFrame:
    """People with a birth year and no death year, with their age."""
    return analytics.living_persons(open_catalog(spark, dump_dir, fmt).names, as_of_year)


def series_episode_names(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per series, the sorted names of its listed episodes."""
    c = open_catalog(spark, dump_dir, fmt)
    return analytics.series_episode_names(c.basics, c.episodes)


def stats_report(spark, dump_dir, genre="Fantasy", n=114, as_of_year=None, preview=True, fmt="parquet") -> DataFrame:
    """Run the six statistics on one shared, cached read of the dumps; return each result's size."""
    return analytics.stats_report(open_catalog(spark, dump_dir, fmt), genre, n, as_of_year, preview)


# --- credits and layout ------------------------------------------------------


def credits_per_title(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Credit rows per title."""
    return credits.credits_per_title(open_catalog(spark, dump_dir, fmt).principals)


def partition_profile(spark, dump_dir, partitions=credits.PROFILE_PARTITIONS, fmt="parquet") -> DataFrame:
    """How credit rows and per-title counts spread over partitions."""
    return credits.partition_profile(open_catalog(spark, dump_dir, fmt).principals, partitions)


def cast_list_bracketed(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per title, credited people's names as ``[a,b,...]``."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.cast_list_bracketed(c.principals, c.names)


def top_billed_cast(spark, dump_dir, n=3, fmt="parquet") -> DataFrame:
    """Each title's first three acting credits, with names."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.top_billed_cast(c.principals, c.names, n)


def credits_per_person(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Credit rows and distinct titles per person and category."""
    return people.credits_per_person(open_catalog(spark, dump_dir, fmt).principals)


def top_credited_people(spark, dump_dir, k=100, fmt="parquet") -> DataFrame:
    """The ``k`` people credited on the most distinct titles."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.top_credited_people(c.principals, c.names, k)


def person_genre_counts(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per performer and genre, distinct titles acted on."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.person_genre_counts(c.principals, c.basics)


def avg_rating_by_director(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Rated titles and mean rating per director."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.avg_rating_by_director(c.crew, c.ratings, c.names)


def avg_rating_by_writer(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Rated titles and mean rating per writer."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.avg_rating_by_writer(c.crew, c.ratings, c.names)


# --- people ------------------------------------------------------------------


def career_span(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per person: credited titles and the first and last release year among them."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.career_span(c.principals, c.basics)


def credits_by_decade(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Credit rows and distinct people per release decade and category."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.credits_by_decade(c.principals, c.basics)


def crew_size_by_title_type(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Mean and largest director and writer list sizes per title type."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.crew_size_by_title_type(c.crew, c.basics)


def profession_counts(spark, dump_dir, fmt="parquet") -> DataFrame:
    """People and living people per profession."""
    return people.profession_counts(open_catalog(spark, dump_dir, fmt).names)


def lifespan_by_birth_decade(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Mean and longest lifespan per birth decade."""
    return people.lifespan_by_birth_decade(open_catalog(spark, dump_dir, fmt).names)


def people_without_credits(spark, dump_dir, fmt="parquet") -> DataFrame:
    """People in no credit row and no crew list."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.people_without_credits(c.names, c.principals, c.crew)


def known_for_titles_resolved(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Known-for title ids resolved to titles."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.known_for_titles_resolved(c.names, c.basics)


# --- ratings and genres ------------------------------------------------------


def rank_all_titles(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Global rank and position of every rated title."""
    return ratings.rank_all_titles(open_catalog(spark, dump_dir, fmt).ratings)


def rating_bucket_per_title(spark, dump_dir, buckets=5, fmt="parquet") -> DataFrame:
    """Each rated title's quintile bucket."""
    return ratings.rating_bucket_per_title(open_catalog(spark, dump_dir, fmt).ratings, buckets)


def rating_histogram(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles and votes per rating value."""
    return ratings.rating_histogram(open_catalog(spark, dump_dir, fmt).ratings)


def approx_rating_quantiles(spark, dump_dir, probabilities=ratings.DEFAULT_PROBABILITIES, fmt="parquet") -> DataFrame:
    """Approximate rating quantiles."""
    return ratings.approx_rating_quantiles(open_catalog(spark, dump_dir, fmt).ratings, probabilities)


def genre_rating_summary(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per genre: count, mean, extremes and votes of rated titles."""
    c = open_catalog(spark, dump_dir, fmt)
    return genres.genre_rating_summary(c.basics, c.ratings)


def weighted_rating_by_genre(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Vote-weighted mean rating per genre."""
    c = open_catalog(spark, dump_dir, fmt)
    return genres.weighted_rating_by_genre(c.basics, c.ratings)


def rating_buckets_by_genre(spark, dump_dir, buckets=5, fmt="parquet") -> DataFrame:
    """Equal-count rating buckets within each genre."""
    c = open_catalog(spark, dump_dir, fmt)
    return genres.rating_buckets_by_genre(c.basics, c.ratings, buckets)


def top_n_every_genre(spark, dump_dir, n=10, fmt="parquet") -> DataFrame:
    """Best-rated titles of every genre."""
    c = open_catalog(spark, dump_dir, fmt)
    return genres.top_n_every_genre(c.basics, c.ratings, n)


def genre_cooccurrence(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles per pair of genres carried together."""
    return genres.genre_cooccurrence(open_catalog(spark, dump_dir, fmt).basics)


def titles_per_year_and_type(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Title counts by year and type."""
    return genres.titles_per_year_and_type(open_catalog(spark, dump_dir, fmt).basics)


def decade_genre_trend(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Titles made and rated, and mean rating, per decade and genre."""
    c = open_catalog(spark, dump_dir, fmt)
    return genres.decade_genre_trend(c.basics, c.ratings)


def runtime_by_title_type(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Runtime counts, mean and exact median per title type."""
    return genres.runtime_by_title_type(open_catalog(spark, dump_dir, fmt).basics)


def approx_median_runtime_by_genre(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Approximate median runtime per genre."""
    return genres.approx_median_runtime_by_genre(open_catalog(spark, dump_dir, fmt).basics)


# --- series and localized titles ---------------------------------------------


def series_season_summary(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Links, numbered links and episode range per series and season."""
    return series.series_season_summary(open_catalog(spark, dump_dir, fmt).episodes)


def series_rating_summary(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Episode counts and ratings per series, with the series' own title and rating."""
    c = open_catalog(spark, dump_dir, fmt)
    return series.series_rating_summary(c.episodes, c.ratings, c.basics)


def episode_number_conflicts(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Season and episode numbers claimed by several episodes of one series."""
    return series.episode_number_conflicts(open_catalog(spark, dump_dir, fmt).episodes)


def episode_numbering_gaps(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Unused episode numbers per series and season."""
    return series.episode_numbering_gaps(open_catalog(spark, dump_dir, fmt).episodes)


def series_episode_guide(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Episodes in viewing order with their neighbours and the mean rating so far."""
    c = open_catalog(spark, dump_dir, fmt)
    return series.series_episode_guide(c.episodes, c.basics, c.ratings)


def series_titles_joined(spark, dump_dir, series_id=None, fmt="parquet") -> DataFrame:
    """One series' episode titles as one comma-joined text."""
    c = open_catalog(spark, dump_dir, fmt)
    return series.series_titles_joined(c.basics, c.episodes, series_id)


def akas_per_region(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Localized titles per region and language."""
    return akas_plans.akas_per_region(open_catalog(spark, dump_dir, fmt).akas)


def title_region_coverage(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per title: localized titles, regions, languages and original marker."""
    return akas_plans.title_region_coverage(open_catalog(spark, dump_dir, fmt).akas)


# --- approximate counts and the co-acting graph -------------------------------


def approx_distinct_people_per_category(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Estimated distinct people per credit category (small ones exact)."""
    return sketches.approx_distinct_people_per_category(open_catalog(spark, dump_dir, fmt).principals)


def approx_top_credited_people(spark, dump_dir, support=0.001, fmt="parquet") -> DataFrame:
    """People holding more than a tenth of a percent of all credit rows."""
    return sketches.approx_top_credited_people(open_catalog(spark, dump_dir, fmt).principals, support)


def degrees_of_separation(spark, dump_dir, source=None, fmt="parquet") -> DataFrame:
    """Co-acting distance from one performer to everyone reachable."""
    return graphs.degrees_of_separation(open_catalog(spark, dump_dir, fmt).principals, source)


def collaboration_components(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Connected groups of performers and their sizes."""
    return graphs.collaboration_components(open_catalog(spark, dump_dir, fmt).principals)


def person_rank(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Stationary importance score of each linked performer."""
    return graphs.person_rank(open_catalog(spark, dump_dir, fmt).principals)


# --- names, filmographies and votes -------------------------------------------


def localized_title_differences(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Per region, localized titles that differ from the primary title, those added later included."""
    c = open_catalog(spark, dump_dir, fmt)
    added = Catalog(spark, dump_dir, fmt=fmt, suffix="_added").akas
    return akas_plans.localized_title_differences(c.basics, c.akas.unionByName(added))


def title_pages(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Every title with all that the dumps say about it."""
    c = open_catalog(spark, dump_dir, fmt)
    return titles.title_pages(c.basics, c.ratings, c.episodes, c.principals, c.akas, c.crew, c.names)


def title_name_index(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Word index over all names of all titles."""
    c = open_catalog(spark, dump_dir, fmt)
    return akas_plans.title_name_index(c.basics, c.akas)


def person_filmography(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Every person's titles with their jobs and roles there."""
    c = open_catalog(spark, dump_dir, fmt)
    return people.person_filmography(c.principals, c.crew, c.names, c.basics, c.ratings)


def vote_bands_by_type(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Rated titles and mean rating per title type and band of vote counts."""
    c = open_catalog(spark, dump_dir, fmt)
    return ratings.vote_bands_by_type(c.basics, c.ratings)


# --- data quality ------------------------------------------------------------


def _raw_tables(catalog: Catalog, names=None) -> dict[str, DataFrame]:
    return {name: catalog.raw(name) for name in (names or DUMPS)}


def null_marker_profile(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Nulls, markers and empty strings per column of every dump."""
    return quality.null_marker_profile(_raw_tables(open_catalog(spark, dump_dir, fmt)))


def duplicate_key_report(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Rows, keys, repeated keys and exact repeats per dump."""
    return quality.duplicate_key_report(_raw_tables(open_catalog(spark, dump_dir, fmt)))


def referential_integrity_report(spark, dump_dir, fmt="parquet") -> DataFrame:
    """References and dangling references between dumps."""
    return quality.referential_integrity_report(open_catalog(spark, dump_dir, fmt))


def quarantine_malformed_values(spark, dump_dir, quarantine_dir=None, fmt="parquet") -> DataFrame:
    """Malformed numeric and flag values, with offending rows written aside."""
    if quarantine_dir is None:
        quarantine_dir = fresh_work_dir(spark, "quarantine")
    return quality.quarantine_malformed_values(_raw_tables(open_catalog(spark, dump_dir, fmt)), quarantine_dir)


def series_on_air(spark, dump_dir, as_of_year=None, fmt="parquet") -> DataFrame:
    """Number of series on air in each year, by genre."""
    return series.series_on_air(open_catalog(spark, dump_dir, fmt).basics, as_of_year)


# --- samples -----------------------------------------------------------------


def sample_ratings(spark, dump_dir, fraction=samples.DEFAULT_FRACTION, seed=samples.DEFAULT_SEED, cap=samples.DEFAULT_CAP, fmt="parquet") -> DataFrame:
    """Root of the film sample."""
    return samples.sample_ratings(open_catalog(spark, dump_dir, fmt).ratings, fraction, seed, cap)


def sample_rated_titles(spark, dump_dir, fraction=samples.DEFAULT_FRACTION, seed=samples.DEFAULT_SEED, cap=samples.DEFAULT_CAP, fmt="parquet") -> DataFrame:
    """Non-episode titles of the ratings sample."""
    return samples.film_and_series_samples(open_catalog(spark, dump_dir, fmt), fraction, seed, cap)["title.basics"]


def sample_principals(spark, dump_dir, fraction=samples.DEFAULT_FRACTION, seed=samples.DEFAULT_SEED, cap=samples.DEFAULT_CAP, fmt="parquet") -> DataFrame:
    """Up to two credits per sampled title."""
    return samples.film_and_series_samples(open_catalog(spark, dump_dir, fmt), fraction, seed, cap)["title.principals"]


def sample_names(spark, dump_dir, fraction=samples.DEFAULT_FRACTION, seed=samples.DEFAULT_SEED, cap=samples.DEFAULT_CAP, fmt="parquet") -> DataFrame:
    """People credited in the credits sample."""
    return samples.film_and_series_samples(open_catalog(spark, dump_dir, fmt), fraction, seed, cap)["name.basics"]


def sample_episodes(spark, dump_dir, fraction=samples.DEFAULT_FRACTION, seed=samples.DEFAULT_SEED, cap=samples.DEFAULT_CAP, fmt="parquet") -> DataFrame:
    """Root of the series sample."""
    return samples.sample_episodes(open_catalog(spark, dump_dir, fmt).episodes, fraction, seed, cap)


def sample_series_titles(spark, dump_dir, fraction=samples.DEFAULT_FRACTION, seed=samples.DEFAULT_SEED, cap=samples.DEFAULT_CAP, fmt="parquet") -> DataFrame:
    """Titles of sampled episodes followed by their parents' titles."""
    return samples.film_and_series_samples(open_catalog(spark, dump_dir, fmt), fraction, seed, cap)["series/title.basics"]


def export_samples(spark, dump_dir, out_dir=None, fraction=samples.DEFAULT_FRACTION, seed=samples.DEFAULT_SEED, cap=samples.DEFAULT_CAP, fmt="parquet") -> DataFrame:
    """Build both samples and export them as TSV and CSV under ``{out_dir}/samples``."""
    if out_dir is None:
        out_dir = fresh_work_dir(spark, "export")
    return samples.export_samples(open_catalog(spark, dump_dir, fmt), out_dir, fraction, seed, cap)


# --- model and snapshots -----------------------------------------------------


def rating_predictor(spark, dump_dir, fmt="parquet") -> DataFrame:
    """Predicted ratings of unrated and held-out titles, learned from the other ratings of the later dump."""
    c = open_catalog(spark, dump_dir, fmt)
    return predictor.rating_predictor(c.basics, later_dump(spark, dump_dir, fmt).ratings, c.principals)


def upsert_ratings_snapshot(spark, dump_dir, store_dir, fmt="parquet") -> DataFrame:
    """Merge the ratings dump under ``dump_dir`` into the versioned store ``store_dir``."""
    return snapshots.upsert_ratings_snapshot(spark, store_dir, open_catalog(spark, dump_dir, fmt).ratings)


# --- publishing and refreshing -------------------------------------------------


def publish_catalog(spark, dump_dir, store_dir=None, fmt="parquet") -> DataFrame:
    """Publish the seven dumps in ``store_dir`` as clean, linked tables; a report with one row for each."""
    return publishing.publish_catalog(open_catalog(spark, dump_dir, fmt), store_dir or fresh_work_dir(spark, "catalog"))


def credits_refresh(spark, dump_dir, store_dir=None, fmt="parquet") -> DataFrame:
    """Bring the credits stored in ``store_dir`` up to the later dump; a log of what changed.

    A new store takes in the earlier dump first.
    """
    store_dir = store_dir or fresh_work_dir(spark, "credits")
    if Release.current(spark, store_dir) is None:
        credit_refresh.refresh_credits(spark, store_dir, open_catalog(spark, dump_dir, fmt).raw("title_principals"))
    return credit_refresh.refresh_credits(spark, store_dir, later_dump(spark, dump_dir, fmt).raw("title_principals"))


def ratings_as_of(spark, dump_dir, store_dir=None, fmt="parquet") -> DataFrame:
    """Take the earlier and the later ratings dump into the history in ``store_dir``; all of the history."""
    store_dir = store_dir or fresh_work_dir(spark, "ratings-history")
    rating_history.take_in_ratings(spark, store_dir, open_catalog(spark, dump_dir, fmt).ratings, 1)
    return rating_history.take_in_ratings(spark, store_dir, later_dump(spark, dump_dir, fmt).ratings, 2)


# --- streaming ---------------------------------------------------------------


def stream_source(dump_dir: str, table: str, fmt: str = "parquet") -> str:
    """Glob matching a dump's files under ``dump_dir``, for a file stream source.

    A name may go on after a dot or a hyphen (``title_ratings-2.parquet``), which
    leaves out other tables whose names begin in the same way.
    """
    spec = DUMPS[table]
    root = dump_dir.rstrip("/")
    if fmt == "parquet":
        return f"{root}/{spec.name}{{,[.-]*}}.parquet"
    return f"{root}/{spec.stem}{{,[.-]*}}.{fmt}{{,.gz}}"


def streaming_load_principals(spark, dump_dir, out_dir=None, fmt="parquet") -> DataFrame:
    """Stream the credits dump files into a decoded table, restartable from its checkpoint."""
    out_dir = out_dir or fresh_work_dir(spark, "principals-stream")
    return streaming.run_load_principals(
        spark, stream_source(dump_dir, "title_principals", fmt), f"{out_dir}/table", f"{out_dir}/checkpoint", fmt
    )


def streaming_credit_counts(spark, dump_dir, out_dir=None, fmt="parquet") -> DataFrame:
    """Stream credit rows into running per-person counts, restartable from its checkpoint."""
    out_dir = out_dir or fresh_work_dir(spark, "credit-counts-stream")
    return streaming.run_credit_counts(
        spark, stream_source(dump_dir, "title_principals", fmt), f"{out_dir}/table", f"{out_dir}/checkpoint", fmt
    )


def streaming_genre_ratings(spark, dump_dir, out_dir=None, fmt="parquet") -> DataFrame:
    """Stream ratings rows into running per-genre means, restartable from its checkpoint."""
    out_dir = out_dir or fresh_work_dir(spark, "genre-ratings-stream")
    basics = open_catalog(spark, dump_dir, fmt).basics
    return streaming.run_genre_ratings(
        spark, stream_source(dump_dir, "title_ratings", fmt), basics, f"{out_dir}/table", f"{out_dir}/checkpoint", fmt
    )


# --- command line ------------------------------------------------------------


def available_jobs() -> dict[str, object]:
    """Every public job of this module by name."""
    skip = {"open_catalog", "later_dump", "available_jobs", "main", "stream_source"}
    return {
        name: fn
        for name, fn in globals().items()
        if inspect.isfunction(fn) and fn.__module__ == __name__ and not name.startswith("_") and name not in skip
    }


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(argv: list[str] | None = None) -> int:
    """``python -m cinelytics.jobs NAME DUMP_DIR [--fmt tsv] [--set k=v ...] [--show N | --out PATH]``."""
    jobs = available_jobs()
    p = argparse.ArgumentParser(prog="cinelytics.jobs", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(jobs))
    p.add_argument("dump_dir")
    p.add_argument("--fmt", default="parquet", choices=("parquet", "tsv", "csv"))
    p.add_argument(
        "--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE",
        help="job parameter, e.g. --set genre=Drama --set n=50 (values parsed as Python literals when possible)",
    )
    p.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    p.add_argument("--out", help="write the result as parquet to this folder instead of printing")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"cinelytics-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.dump_dir, fmt=args.fmt, **dict(args.set))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
