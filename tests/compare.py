"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from cinelytics.sources import DUMPS

TABLES = (*DUMPS, "title_akas_added", "title_principals_next", "title_ratings_next")


# Spark result types and the DuckDB types the reference SQL must produce for them.
SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "decimal(3,1)": "DECIMAL(3,1)",
    "array<string>": "VARCHAR[]",
    "struct<nconst:string,category:string,job:string,characters:string>": "STRUCT(nconst VARCHAR, category VARCHAR, job VARCHAR, characters VARCHAR)",
}


def _run(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    rel = _run(sql, tables_dir)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> int:
    """Same column names and types and the same multiset of rows (floats to 9 places); returns the row count."""
    rel = _run(sql, tables_dir)
    cols = [d[0] for d in rel.description]
    duck_types = [str(d[1]) for d in rel.description]
    expected = rel.fetchall()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    spark_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert spark_types == duck_types, list(zip(cols, spark_types, duck_types))
    got = normalise(spark_df.collect())
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatches = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not mismatches, mismatches[:5]
    return len(got)
