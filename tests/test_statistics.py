"""The headline statistics on small invented catalogs with known answers."""

from __future__ import annotations

import pytest

from cinelytics.plans import analytics
from tests.fixtures import write_tables

M = "\\N"


def _title(i, genres, ttype="movie"):
    return (f"tt{i:07d}", ttype, f"Title {i}", f"Title {i}", "0", "2000", M, "90", genres)


@pytest.fixture
def catalog(spark, scratch):
    # Made-up titles and ratings with a tie inside the top 3 and one across the cut.
    basics = [
        _title(1, "Comedy"),
        _title(2, "Comedy,Drama"),
        _title(3, "Comedy"),
        _title(4, "Comedy"),
        _title(5, "Comedy"),
        _title(6, "Drama"),
        _title(7, "News,Film-Noir"),
        _title(8, "Comedy"),
    ]
    ratings = [
        ("tt0000001", "9.0", "10"),
        ("tt0000002", "8.0", "10"),
        ("tt0000003", "8.0", "10"),
        ("tt0000004", "7.0", "10"),
        ("tt0000005", "7.0", "10"),
        ("tt0000006", "6.0", "10"),
        ("tt0000007", "5.0", "10"),
        ("tt0000008", M, "10"),
        ("tt0000099", "1.0", "10"),
    ]
    principals = [
        ("tt0000001", "1", "nm0000001", "actor", M, M),
        ("tt0000001", "2", "nm0000001", "self", M, M),
        ("tt0000006", "1", "nm0000001", "actor", M, M),
        ("tt0000001", "3", "nm0000002", "actress", M, M),
        ("tt0000099", "1", "nm0000003", "actor", M, M),
        ("tt0000002", "1", "nm0000004", "actor", M, M),
    ]
    names = [
        ("nm0000001", "Alpha", "1950", M, "actor", M),
        ("nm0000002", "Beta", "1960", M, "actress", M),
        ("nm0000003", "Gamma", M, "2000", "actor", M),
        ("nm0000004", "Delta", M, M, "actor", M),
        ("nm0000004", "Delta", M, M, "actor", M),
    ]
    return write_tables(spark, scratch, {"title_basics": basics, "title_ratings": ratings, "title_principals": principals, "name_basics": names})


def test_top_n_cuts_through_ties(catalog):
    rows = analytics.top_n_by_genre(catalog.basics, catalog.ratings, "Comedy", 4).collect()
    assert [(r["tconst"], r["rank"]) for r in rows] == [("tt0000001", 1), ("tt0000002", 2), ("tt0000003", 2), ("tt0000004", 4)]
    assert analytics.top_n_by_genre(catalog.basics, catalog.ratings, "Comedy", 0).count() == 0
    assert analytics.top_n_by_genre(catalog.basics, catalog.ratings, "Unknown", 5).count() == 0
    assert analytics.top_n_by_genre(catalog.basics, catalog.ratings, "Comedy", 100).count() == 5
    assert analytics.top_n_by_genre(catalog.basics, catalog.ratings, "News", 5).count() == 1


def test_mean_per_genre(catalog):
    got = {r["genre"]: r["AvgRatingByGenre"] for r in analytics.avg_rating_by_genre(catalog.basics, catalog.ratings).collect()}
    assert got == {"Comedy": 7.8, "Drama": 7.0, "News": 5.0, "Film-Noir": 5.0}


def test_mean_per_performer(catalog):
    rows = analytics.avg_rating_by_actor(catalog.names, catalog.principals, catalog.ratings, catalog.basics).collect()
    got = sorted((r["nconst"], r["AvgRating"]) for r in rows)
    # Two roles on a 9.0 title and one on a 6.0 title give 8.0; actress credits do not count;
    # a credit on an unlisted title drops out; a repeated people row repeats the result.
    assert got == [("nm0000001", 8.0), ("nm0000004", 8.0), ("nm0000004", 8.0)]


def test_buckets_and_living(catalog):
    buckets = {r["bucket"]: (r["TitlesCount"], r["AvgRating"]) for r in analytics.rating_buckets(catalog.ratings).collect()}
    # Eight rated rows: 2, 2, 2, 1, 1.
    assert buckets == {1: (2, 8.5), 2: (2, 7.5), 3: (2, 6.5), 4: (1, 5.0), 5: (1, 1.0)}
    living = {r["nconst"]: r["im_alive"] for r in analytics.living_persons(catalog.names, 2024).collect()}
    assert living == {"nm0000001": 74, "nm0000002": 64}


def test_series_episode_names(spark, scratch):
    # Made-up series: a repeated episode name, a parent missing from the titles, and a series whose only episode is missing.
    basics = [
        _title(10, "", "tvSeries"),
        _title(11, "", "tvSeries"),
        ("tt0000020", "tvEpisode", "Pilot", "Pilot", "0", M, M, M, M),
        ("tt0000021", "tvEpisode", "Pilot", "Pilot", "0", M, M, M, M),
        ("tt0000022", "tvEpisode", "Finale", "Finale", "0", M, M, M, M),
        ("tt0000023", "tvEpisode", "Orphan", "Orphan", "0", M, M, M, M),
    ]
    basics[1] = ("tt0000011", "tvSeries", "Title 10", "Title 10", "0", M, M, M, M)
    episodes = [
        ("tt0000020", "tt0000010", "1", "1"),
        ("tt0000021", "tt0000010", "1", "2"),
        ("tt0000022", "tt0000010", "1", "3"),
        ("tt0000023", "tt0000099", "1", "1"),
        ("tt0000024", "tt0000011", "1", "1"),
    ]
    cat = write_tables(spark, scratch, {"title_basics": basics, "title_episode": episodes})
    rows = {r["EpisodeParentTconst"]: (r["EpisodeNames"], r["SeriesName"]) for r in analytics.series_episode_names(cat.basics, cat.episodes).collect()}
    assert rows == {"tt0000010": (["Finale", "Pilot", "Pilot"], "Title 10")}


def test_report_counts_equal_each_query(spark, data_root):
    from cinelytics import jobs

    tables = f"{data_root}/sf0.01"
    got = {r["report"]: r["rows"] for r in jobs.stats_report(spark, tables, as_of_year=2024, preview=False).collect()}
    assert list(got) == [name for name, _ in analytics.REPORT_PREVIEWS]
    assert got == {
        "top_n_by_genre": jobs.top_n_by_genre(spark, tables).count(),
        "avg_rating_by_genre": jobs.avg_rating_by_genre(spark, tables).count(),
        "avg_rating_by_actor": jobs.avg_rating_by_actor(spark, tables).count(),
        "rating_buckets": jobs.rating_buckets(spark, tables).count(),
        "living_persons": jobs.living_persons(spark, tables, as_of_year=2024).count(),
        "series_episode_names": jobs.series_episode_names(spark, tables).count(),
    }


def test_preview_shortens_lists(spark):
    df = spark.createDataFrame([("s", list(range(50))), ("t", None)], "name string, items array<int>")
    assert [r["items"] for r in analytics.short_lists(df, 3).collect()] == [[0, 1, 2], None]
