"""Streaming loads and running totals survive a stop and restart without loss or repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinelytics.plans.analytics import avg_rating_by_genre
from cinelytics.sources import DUMPS, Catalog
from cinelytics.streaming import jobs, run_credit_counts, run_genre_ratings, run_load_principals


def _write_part(df, folder, stem, i, parts):
    """Write the ``i``-th of ``parts`` disjoint slices of ``df`` as one arriving dump file."""
    piece = df.where(F.abs(F.hash(*df.columns)) % parts == i)
    piece.coalesce(1).write.parquet(f"{folder}/{stem}-part{i}.parquet")


def _split_into_files(spark, df, folder, stem, parts):
    for i in range(parts):
        _write_part(df, folder, stem, i, parts)


def test_principals_stream_restart(spark, data_root, scratch):
    cat = Catalog(spark, f"{data_root}/sf0.01")
    raw = cat.raw("title_principals")
    src = os.path.join(scratch, "in")
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    counts_table, counts_ck = os.path.join(scratch, "counts"), os.path.join(scratch, "counts_ck")
    for i in range(3):
        # Each run sees one more file arriving, then stops; the next run resumes.
        _write_part(raw, src, "title_principals", i, 3)
        loaded = run_load_principals(spark, f"{src}/*.parquet", table, ck, fmt="parquet", max_files_per_trigger=1)
        counts = run_credit_counts(spark, f"{src}/*.parquet", counts_table, counts_ck, fmt="parquet")
    want = DUMPS["title_principals"].decode(raw)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, want.collect()))
    want_counts = {r[0]: r[1] for r in raw.groupBy("nconst").count().collect()}
    assert {r[0]: r[1] for r in counts.collect()} == want_counts


def test_genre_ratings_stream(spark, data_root, scratch):
    cat = Catalog(spark, f"{data_root}/sf0.01")
    src = os.path.join(scratch, "ratings")
    _split_into_files(spark, cat.raw("title_ratings"), src, "title_ratings", 2)
    got = run_genre_ratings(spark, f"{src}/*.parquet", cat.basics, f"{scratch}/t", f"{scratch}/ck", fmt="parquet", max_files_per_trigger=1)
    want = {r[0]: r[1] for r in avg_rating_by_genre(cat.basics, cat.ratings).collect()}
    got = {r[0]: r[1] for r in got.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_batch_written_but_not_committed_counts_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "BATCHES_PER_TOTAL", 2)
    # Made-up credits, one file a micro-batch; totals are written with the second and fourth.
    schema = DUMPS["title_principals"].wire_schema
    source, table, progress = (os.path.join(scratch, x) for x in ("in", "table", "progress"))

    def arrive(i):
        rows = [(f"tt{i}", "1", person, "actor", "\\N", "\\N") for person in ("nm1", f"nm{i}")]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/part{i}.parquet")
        return run_credit_counts(spark, f"{source}/*.parquet", table, progress, fmt="parquet")

    for i in range(1, 5):
        counts = arrive(i)
    want = {"nm1": 5, "nm2": 1, "nm3": 1, "nm4": 1}
    assert {r["nconst"]: r["credits"] for r in counts.collect()} == want
    # As if the stream had stopped between writing the fourth batch and noting that it is done.
    for name in ("3", ".3.crc"):
        os.remove(f"{progress}/commits/{name}")
    counts = run_credit_counts(spark, f"{source}/*.parquet", table, progress, fmt="parquet")
    assert {r["nconst"]: r["credits"] for r in counts.collect()} == want
    assert {r["nconst"]: r["credits"] for r in arrive(5).collect()} == want | {"nm1": 6, "nm5": 1}


def test_totals_before_anything_arrived(spark, scratch):
    assert jobs.read_credit_counts(spark, f"{scratch}/none").count() == 0
