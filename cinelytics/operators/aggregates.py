"""Grouped aggregates built on Spark's partial (map-side) aggregation.

All of these aggregate in two phases: each task combines its own rows per
key before the shuffle, so a key that holds a third of the table sends one
partial row per task across the network, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: Column | str) -> Column:
    """Mean of a decimal column: exact decimal sum divided once, as double.

    Summing ``decimal(3,1)`` ratings is exact, so the mean carries no float
    accumulation noise and does not depend on how rows are partitioned.
    """
    c = _col(c)
    # The wider type leaves room for the sum of more rows than any table has, within a long.
    return F.sum(c.cast("decimal(8,1)")).cast("double") / F.count(c)


def group_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per key; rows with a null value are ignored."""
    return df.groupBy(*keys).agg(exact_mean(value).alias(alias))


def group_count_mean(df: DataFrame, keys: Sequence[str], value: str, count_alias: str, mean_alias: str) -> DataFrame:
    """Non-null count and mean of ``value`` per key in one pass."""
    return df.groupBy(*keys).agg(F.count(value).alias(count_alias), exact_mean(value).alias(mean_alias))


def count_by_key(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """Rows per key; a null key is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def count_distinct_keys(df: DataFrame, key: str, alias: str = "keys") -> DataFrame:
    """Number of distinct key values, a null key counting as one value."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias(alias))


def collect_sorted(c: Column | str, keep_nulls: bool = True) -> Column:
    """Aggregate: a group's values as an ascending array, duplicates kept.

    Plain ``collect_list`` drops nulls; wrapping each value in a struct keeps
    them (they sort first).  Strings sort by code point.
    """
    c = _col(c)
    if not keep_nulls:
        return F.sort_array(F.collect_list(c))
    return F.transform(F.sort_array(F.collect_list(F.struct(c.alias("v")))), lambda s: s["v"])


def collect_ordered(value: Column | str, *order: Column | str) -> Column:
    """Aggregate: a group's values ordered by ``order`` columns, nulls in value kept."""
    fields = [_col(o).alias(f"k{i}") for i, o in enumerate(order)] + [_col(value).alias("v")]
    return F.transform(F.sort_array(F.collect_list(F.struct(*fields))), lambda s: s["v"])


def join_values(arr: Column, sep: str = ",", null_text: str | None = "null") -> Column:
    """Array to one text value; nulls rendered as ``null_text`` or skipped when None."""
    if null_text is None:
        return F.array_join(arr, sep)
    return F.array_join(arr, sep, null_text)


def bracketed(arr: Column, sep: str = ",") -> Column:
    """``[a,b,c]`` from an array; an empty array gives ``[]``; null elements skipped."""
    return F.concat(F.lit("["), F.coalesce(F.array_join(arr, sep), F.lit("")), F.lit("]"))


def collect_per_group(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Each group's values as a sorted array, duplicates and nulls kept."""
    return df.groupBy(*keys).agg(collect_sorted(value).alias(alias))


def collect_global(df: DataFrame, value: str, alias: str, sep: str = ",", keys: Sequence[str] = ()) -> DataFrame:
    """All values of each group (or of the whole input) joined into one text value.

    Without keys the result is one row holding every value, so it is meant
    for reduced inputs such as one series' episodes or a sample.
    """
    agg = join_values(collect_sorted(value), sep).alias(alias)
    return df.groupBy(*keys).agg(agg)


def concat_bracketed(df: DataFrame, value: str, alias: str = "names", keys: Sequence[str] = ()) -> DataFrame:
    """Values of each group as ``[a,b,c]`` text; an empty input gives ``[]``."""
    agg = bracketed(collect_sorted(value, keep_nulls=False)).alias(alias)
    return df.groupBy(*keys).agg(agg)
