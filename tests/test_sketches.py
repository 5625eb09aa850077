"""Approximate answers stay within their stated bounds of brute-force exact answers."""

from __future__ import annotations

import pytest

from cinelytics import jobs
from cinelytics.plans import steps
from cinelytics.sources.schemas import duckdb_decoded_views
from tests.compare import duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_rating_quantiles_rank_error(spark, tables):
    _, values = duckdb_rows(
        duckdb_decoded_views("title_ratings") + "SELECT CAST(averageRating AS DOUBLE) FROM d_title_ratings WHERE averageRating IS NOT NULL",
        tables,
    )
    values = sorted(v for (v,) in values)
    n = len(values)
    got = {r["probability"]: r["value"] for r in jobs.approx_rating_quantiles(spark, tables).collect()}
    assert set(got) == {0.2, 0.4, 0.5, 0.6, 0.8}
    for p, v in got.items():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_median_runtime_rank_error(spark, tables):
    _, rows = duckdb_rows(
        duckdb_decoded_views("title_basics")
        + "SELECT g, list(runtimeMinutes) FROM (SELECT DISTINCT tconst, unnest(genres) AS g, runtimeMinutes "
        "FROM d_title_basics WHERE runtimeMinutes IS NOT NULL) GROUP BY g",
        tables,
    )
    exact = {g: sorted(v) for g, v in rows}
    got = {r["genre"]: (r["titles"], r["median_runtime"]) for r in jobs.approx_median_runtime_by_genre(spark, tables).collect()}
    assert set(got) == set(exact)
    for g, (m, v) in got.items():
        vals = exact[g]
        assert m == len(vals) and v in vals
        assert sum(1 for x in vals if x < v) <= m / 2 + 0.01 * m
        assert sum(1 for x in vals if x <= v) >= m / 2 - 0.01 * m


def test_distinct_people_per_category(spark, tables):
    _, rows = duckdb_rows("SELECT category, count(DISTINCT nconst) FROM title_principals GROUP BY category", tables)
    exact = dict(rows)
    got = {r["category"]: r["people"] for r in jobs.approx_distinct_people_per_category(spark, tables).collect()}
    assert set(got) == set(exact)
    for c, e in exact.items():
        if e < 100:
            assert got[c] == e
        else:
            assert abs(got[c] - e) <= round(0.05 * e)


def test_heavy_credit_holders(spark, tables):
    _, rows = duckdb_rows("SELECT nconst, count(*) FROM title_principals GROUP BY nconst", tables)
    exact = dict(rows)
    n = sum(exact.values())
    got = {r["nconst"]: r["credits"] for r in jobs.approx_top_credited_people(spark, tables).collect()}
    assert {p for p, c in exact.items() if c > 0.001 * n} <= set(got)
    for p, c in got.items():
        assert exact[p] > 0.0005 * n
        assert exact[p] - 0.0005 * n <= c <= exact[p]


def test_partition_profile_invariants(spark, tables):
    rows = {r["stage"]: (r["partitions"], r["rows"]) for r in jobs.partition_profile(spark, tables).collect()}
    _, total = duckdb_rows("SELECT count(*) FROM title_principals", tables)
    _, titles = duckdb_rows("SELECT count(DISTINCT tconst) FROM title_principals", tables)
    assert rows["scan"][1] == total[0][0]
    assert rows["count_by_key"][1] == rows["repartitioned"][1] == titles[0][0]
    assert rows["repartitioned"][0] == min(10, titles[0][0])


def test_repartition_layouts(spark, tables):
    rows = {r["layout"]: r for r in steps.repartition_table(spark, tables).collect()}
    assert rows["by_key"]["split_keys"] == 0
    assert rows["by_count"]["partitions"] <= 10
    assert rows["by_key"]["rows"] == rows["by_count"]["rows"]

