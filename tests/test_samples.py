"""Seeded samples, the linked film and series samples, and their export."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from cinelytics.operators import sample_seeded, sample_threshold
from cinelytics.plans import samples
from cinelytics.sources import Catalog
from tests.fixtures import write_tables


def test_threshold_and_python_md5_agree(spark):
    assert sample_threshold(0.05) == "0ccccccc"
    assert sample_threshold(1.0) is None
    ids = [f"tt{i:07d}" for i in range(400)]
    df = spark.createDataFrame([(i,) for i in ids], "tconst string")
    got = {r[0] for r in sample_seeded(df, "tconst", 0.05, 123).collect()}
    cut = format(math.floor(0.05 * 2**32), "08x")
    want = {i for i in ids if hashlib.md5(f"123:{i}".encode()).hexdigest()[:8] < cut}
    assert got == want and 0 < len(got) < 400
    assert sample_seeded(df, "tconst", 1.0, 123).count() == 400


def test_sample_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.format_string("tt%07d", "id").alias("tconst"))
    a = {r[0] for r in sample_seeded(df.repartition(9), "tconst", 0.1, 7).collect()}
    b = {r[0] for r in sample_seeded(df.coalesce(1), "tconst", 0.1, 7).collect()}
    assert a == b


def _catalog(spark, root):
    # Made-up titles, ratings, credits, people and episodes.
    basics = [
        ("tt0000001", "movie", "Film A", "Film A", "0", "2001", "\\N", "90", "Drama"),
        ("tt0000002", "tvEpisode", "Ep 1", "Ep 1", "0", "2002", "\\N", "30", ""),
        ("tt0000003", "tvSeries", "Show", "Show", "0", "2000", "\\N", "30", "Comedy,News"),
        ("tt0000004", "short", "Short B", "Short B", "1", "\\N", "\\N", "\\N", "\\N"),
    ]
    ratings = [("tt0000001", "7.5", "10"), ("tt0000002", "6.0", "5"), ("tt0000003", "8.0", "\\N"), ("tt0000009", "5.0", "3")]
    principals = [
        ("tt0000001", "1", "nm0000002", "actor", "\\N", '["A"]'),
        ("tt0000001", "2", "nm0000001", "actress", "\\N", '["B"]'),
        ("tt0000001", "3", "nm0000001", "self", "\\N", "\\N"),
        ("tt0000003", "1", "nm0000003", "self", "\\N", '["Host"]'),
        ("tt0000003", "1", "nm0000003", "self", "\\N", '["Host"]'),
    ]
    names = [
        ("nm0000001", "Person One", "1970", "\\N", "actress", "tt0000001"),
        ("nm0000001", "Person One", "1970", "\\N", "actress", "tt0000001"),
        ("nm0000003", "Host", "1960", "\\N", "", "\\N"),
    ]
    episodes = [("tt0000002", "tt0000003", "1", "1"), ("tt0000003", "tt0000003", "1", "2")]
    return write_tables(
        spark,
        root,
        {
            "title_basics": basics,
            "title_ratings": ratings,
            "title_principals": principals,
            "name_basics": names,
            "title_episode": episodes,
        },
    )


def test_linked_samples(spark, scratch):
    cat = _catalog(spark, f"{scratch}/tables")
    s = samples.film_and_series_samples(cat, fraction=1.0, cap=20)
    assert sorted(r[0] for r in s["title.ratings"].collect()) == ["tt0000001", "tt0000002", "tt0000003", "tt0000009"]
    assert sorted(r[0] for r in s["title.basics"].collect()) == ["tt0000001", "tt0000003"]
    credits = sorted((r["tconst"], r["nconst"], r["ordering"]) for r in s["title.principals"].collect())
    # Two rows per title by person id, then billing order; repeated rows both kept.
    assert credits == [("tt0000001", "nm0000001", 2), ("tt0000001", "nm0000001", 3), ("tt0000003", "nm0000003", 1), ("tt0000003", "nm0000003", 1)]
    assert sorted(r[0] for r in s["name.basics"].collect()) == ["nm0000001", "nm0000001", "nm0000003"]
    # Episode tt0000003 is also a parent: it appears in both halves.
    assert sorted(r[0] for r in s["series/title.basics"].collect()) == ["tt0000002", "tt0000003", "tt0000003"]
    assert "rn" not in s["title.principals"].columns and "__rn" not in s["title.principals"].columns


def test_cap_keeps_smallest_ids(spark, scratch):
    cat = _catalog(spark, f"{scratch}/tables")
    got = [r[0] for r in samples.sample_ratings(cat.ratings, 1.0, 123, 2).orderBy("tconst").collect()]
    assert got == ["tt0000001", "tt0000002"]


def test_export_reads_back(spark, scratch):
    cat = _catalog(spark, f"{scratch}/tables")
    out = f"{scratch}/export"
    for _ in range(2):  # the second export overwrites the first
        manifest = samples.export_samples(cat, out, fraction=1.0, cap=20)
    m = {(r["table"], r["format"]): r["rows"] for r in manifest.collect()}
    assert len(m) == 12
    expected = samples.film_and_series_samples(cat, fraction=1.0, cap=20)
    for fmt in ("tsv", "csv"):
        back = Catalog(spark, f"{out}/samples", fmt=fmt, suffix=".sample")
        series = Catalog(spark, f"{out}/samples/series", fmt=fmt, suffix=".sample")
        pairs = [
            (back.ratings, "title.ratings"),
            (back.basics, "title.basics"),
            (back.principals, "title.principals"),
            (back.names, "name.basics"),
            (series.episodes, "series/title.episode"),
            (series.basics, "series/title.basics"),
        ]
        for df, table in pairs:
            assert sorted(map(tuple, df.collect())) == sorted(map(tuple, expected[table].collect())), (fmt, table)
            assert m[(table, fmt)] == df.count()
