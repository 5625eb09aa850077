"""Positions, dumps and the ratings store hold up when layouts change or an earlier run broke off."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from cinelytics.functions.cleaning import parse_int
from cinelytics.operators import global_positions
from cinelytics.plans import snapshots
from cinelytics.sources import DUMPS, read_raw


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_a_permutation_with_and_without_shuffle_reuse(spark, data_root, reuse):
    ratings = spark.read.parquet(f"{data_root}/sf0.1/title_ratings.parquet")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        order = [F.col("averageRating").desc(), F.col("tconst").asc()]
        rows = global_positions(ratings, order, "position").select("position", "averageRating", "tconst", "numVotes").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    rows.sort()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    ratings_in_order = [r["averageRating"] for r in rows if r["averageRating"] is not None]
    assert ratings_in_order == sorted(ratings_in_order, reverse=True)


def test_a_dump_stored_twice_is_refused(spark, scratch):
    path = os.path.join(scratch, "title.ratings.tsv")
    text = "tconst\taverageRating\tnumVotes\ntt0000001\t5.7\t2000\n"
    with gzip.open(f"{path}.gz", "wt") as f:
        f.write(text)
    assert read_raw(spark, path, DUMPS["title_ratings"], "tsv").count() == 1
    with open(path, "w") as f:
        f.write(text)
    with pytest.raises(ValueError, match="both exist"):
        read_raw(spark, path, DUMPS["title_ratings"], "tsv")


def test_a_merge_succeeds_after_one_that_broke_off(spark, scratch):
    refresh = spark.createDataFrame([("tt1", 5.0, 10)], "tconst string, averageRating double, numVotes int")
    refresh = refresh.withColumn("averageRating", F.col("averageRating").cast("decimal(3,1)"))
    snapshots.upsert_ratings_snapshot(spark, scratch, refresh)
    # What a merge leaves that ended between writing its rows and its manifest entry.
    refresh.write.parquet(f"{scratch}/data/version=2")
    merged = snapshots.upsert_ratings_snapshot(spark, scratch, refresh)
    assert [r["change"] for r in merged.collect()] == ["unchanged"]
    assert snapshots.latest_version(spark, scratch) == 2
    assert snapshots.read_snapshot(spark, scratch).count() == 1


def test_numbers_followed_by_a_line_break_are_malformed(spark):
    found = spark.createDataFrame([("2001\n",), ("2001",)], "text string").select(parse_int("text").alias("n")).collect()
    assert [r["n"] for r in found] == [None, 2001]
