"""Filters, list explosion, semi-joins and unions as DataFrame compositions.

Every predicate here is a native column expression, so Catalyst can push it
towards the scan and keep it inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest row count a join side may have, by a bound known before running,
#: for it to be broadcast to every task.  Beyond it the join shuffles.
BROADCAST_ROW_BOUND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: dict[str, str] | None = None,
    add: dict[str, Column] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Choose, rename, add and remove columns in one projection."""
    out = df.select(*keep) if keep is not None else df
    if rename:
        out = out.withColumnsRenamed(rename)
    if add:
        out = out.withColumns(add)
    if drop:
        out = out.drop(*drop)
    return out


def filter_array_contains(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose list column holds an element exactly equal to ``value``."""
    return df.where(F.array_contains(F.col(column), F.lit(value)))


def contains_any(column: Column | str, substrings: Iterable[str]) -> Column:
    """True when the text contains any of ``substrings`` (case-sensitive)."""
    c = _col(column)
    cond = F.lit(False)
    for s in substrings:
        cond = cond | c.contains(F.lit(s))
    return cond


def filter_contains_any(df: DataFrame, column: str, substrings: Iterable[str]) -> DataFrame:
    """Rows whose text column contains any of the substrings."""
    return df.where(F.coalesce(contains_any(column, substrings), F.lit(False)))


def filter_not_contains(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Rows whose text column does not contain ``substring``; null text is dropped."""
    return df.where(~F.col(column).contains(F.lit(substring)))


def filter_not_null(df: DataFrame, condition: str | Column) -> DataFrame:
    """Filter by a SQL expression text or a column; e.g. ``"birthYear IS NOT NULL"``."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def explode_list(
    df: DataFrame,
    keys: Sequence[str],
    list_column: str,
    alias: str,
    distinct: bool = False,
) -> DataFrame:
    """One ``(keys..., alias)`` row per list element; an empty list gives no row.

    With ``distinct=True`` each distinct element counts once per row.
    """
    items = F.array_distinct(F.col(list_column)) if distinct else F.col(list_column)
    return df.select(*keys, F.explode(items).alias(alias))


def bounded_broadcast(df: DataFrame, row_bound: int | None) -> DataFrame:
    """Hint a broadcast only when ``row_bound`` proves the side is small.

    ``row_bound`` must come from the query's own parameters or types (a cap,
    a limit, a finite domain), never from guessing.  Without such a bound the
    join is left to the planner, which with adaptive execution still
    broadcasts a side that turns out small at run time.
    """
    if row_bound is not None and row_bound <= BROADCAST_ROW_BOUND:
        return F.broadcast(df)
    return df


def semi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    right_row_bound: int | None = None,
) -> DataFrame:
    """Left rows whose key occurs on the right; right duplicates never multiply rows."""
    right_key = right_key or left_key
    keys = right.select(F.col(right_key).alias("__semi_key"))
    # A key with very many rows on the right reaches the join as one row.
    keys = keys.distinct() if right_row_bound is None else bounded_broadcast(keys, right_row_bound)
    return left.join(keys, F.col(left_key) == F.col("__semi_key"), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Left rows whose key occurs nowhere on the right (null keys never match)."""
    right_key = right_key or left_key
    keys = right.select(F.col(right_key).alias("__anti_key")).where(F.col("__anti_key").isNotNull()).distinct()
    return left.join(keys, F.col(left_key) == F.col("__anti_key"), "left_anti")


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose repeated keys are exact copies."""
    return df.dropDuplicates(list(keys))


def union_all(*frames: DataFrame) -> DataFrame:
    """Rows of all frames by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
