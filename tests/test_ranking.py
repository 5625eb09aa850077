"""Histogram ranks, global positions and equal-count buckets equal Spark's own windows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinelytics.operators import (
    bucket_of_position,
    equal_count_buckets,
    global_positions,
    histogram_offsets,
    rank_from_histogram,
)
from cinelytics.plans.analytics import rating_buckets


def _ratings(spark, n, distinct=5, hot_share=0.0, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if rnd.random() < hot_share:
            v = Decimal("7.0")
        else:
            v = Decimal(rnd.randint(10, 10 + distinct - 1)) / 10 * 5
            v = v.quantize(Decimal("0.1"))
        rows.append((f"tt{i:07d}", v))
    return spark.createDataFrame(rows, "tconst string, averageRating decimal(3,1)")


def _native(df):
    order = Window.orderBy(F.col("averageRating").desc(), F.col("tconst"))
    return df.select(
        "tconst",
        F.row_number().over(order).alias("position"),
        F.rank().over(Window.orderBy(F.col("averageRating").desc())).alias("rank"),
        F.ntile(5).over(order).alias("bucket"),
    )


@pytest.mark.parametrize("n,hot,parts", [(0, 0.0, 4), (3, 0.0, 4), (13, 0.0, 3), (500, 0.0, 8), (500, 0.6, 8), (200, 1.0, 5)])
def test_positions_ranks_buckets_match_windows(spark, n, hot, parts):
    df = _ratings(spark, n, hot_share=hot)
    want = {r["tconst"]: (r["position"], r["rank"], r["bucket"]) for r in _native(df).collect()}
    pos = global_positions(df, [F.col("averageRating").desc(), F.col("tconst").asc()], "position", parts, total="n")
    ranked = rank_from_histogram(pos, [], "averageRating", True, "rank", 1000)
    got = {
        r["tconst"]: (r["position"], r["rank"], r["bucket"])
        for r in ranked.withColumn("bucket", bucket_of_position(F.col("position"), F.col("n"), 5)).collect()
    }
    assert got == want


@pytest.mark.parametrize("n,hot", [(0, 0.0), (3, 0.0), (13, 0.0), (20, 1.0), (1001, 0.4)])
def test_bucket_sums_match_ntile(spark, n, hot):
    df = _ratings(spark, n, hot_share=hot)
    native = (
        df.withColumn("bucket", F.ntile(5).over(Window.orderBy(F.col("averageRating").desc(), "tconst")))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("TitlesCount"),
            # Spark's decimal avg rounds to 5 places; the exact mean is sum over count.
            (F.sum("averageRating").cast("double") / F.count("averageRating")).alias("AvgRating"),
        )
    )
    want = {r["bucket"]: (r["TitlesCount"], round(r["AvgRating"], 9)) for r in native.collect()}
    ratings = df.withColumn("numVotes", F.lit(1))
    got = {r["bucket"]: (r["TitlesCount"], round(r["AvgRating"], 9)) for r in rating_buckets(ratings).collect()}
    assert got == want


def test_grouped_buckets(spark):
    rows = [("g1", Decimal("5.0"), 3), ("g1", Decimal("4.0"), 4), ("g2", Decimal("9.9"), 2)]
    hist = spark.createDataFrame(rows, "g string, v decimal(3,1), c long")
    hist = histogram_offsets(hist, ["g"], F.col("v").desc(), "c")
    out = equal_count_buckets(hist, ["g"], "c", {"s": "v"}, 5)
    got = {(r["g"], r["bucket"]): (r["rows"], float(r["s"])) for r in out.collect()}
    # g1 has 7 rows: buckets of 2,2,1,1,1; the 5.0s fill positions 1-3.
    assert got == {
        ("g1", 1): (2, 10.0),
        ("g1", 2): (2, 9.0),
        ("g1", 3): (1, 4.0),
        ("g1", 4): (1, 4.0),
        ("g1", 5): (1, 4.0),
        ("g2", 1): (1, 9.9),
        ("g2", 2): (1, 9.9),
    }


def test_positions_do_not_depend_on_input_partitioning(spark):
    df = _ratings(spark, 300, hot_share=0.5)
    order = [F.col("averageRating").desc(), F.col("tconst").asc()]
    a = {tuple(r) for r in global_positions(df.repartition(7), order, "p", 4).collect()}
    b = {tuple(r) for r in global_positions(df.coalesce(1), order, "p", 6).collect()}
    assert a == b
