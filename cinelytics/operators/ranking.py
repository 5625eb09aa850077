"""Ranks, positions, equal-count buckets and top-k without single-task sorts.

A window with no ``PARTITION BY`` moves every row into one task.  These
operators avoid that:

* **Top-k** plans as ``TakeOrderedAndProject``: each task keeps its own best
  k rows and only those are merged.
* **First n per group** filters ``row_number() <= n``, which Spark turns into a
  partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at
  most n rows per task.
* **Ranks and buckets** come from a value histogram: group by the sort value
  (a small table when the value has a small domain, like a one-decimal
  rating), number the histogram, and join the offsets back.
* **Global positions** (a row number over the whole table) use a range
  partitioning of the sort key, a local sort and per-partition counts, so
  the work is spread over all tasks even when one value holds a third of
  the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.iterative import materialize
from cinelytics.operators.relational import bounded_broadcast

# Partition id sits in the upper bits of monotonically_increasing_id and the
# record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order, cutting through ties by that order."""
    return df.orderBy(*order).limit(max(int(k), 0))


def first_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    position: str = "position",
) -> DataFrame:
    """First ``n`` rows of each group with their 1-based ``position``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= F.lit(int(n)))


def histogram_offsets(
    hist: DataFrame,
    group: Sequence[str],
    value_order: Column,
    count: str,
    offset: str = "offset",
    total: str = "total",
) -> DataFrame:
    """Add to a value histogram how many rows of the group sort before each value.

    ``hist`` has one row per ``(group..., value)`` and a row count; the result
    adds ``offset`` (rows strictly before) and ``total`` (rows in the group).
    The window runs over the histogram, not over the table.
    """
    ordered = Window.partitionBy(*group).orderBy(value_order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    return hist.withColumns(
        {
            offset: F.coalesce(F.sum(count).over(ordered), F.lit(0)).cast("long"),
            total: F.sum(count).over(whole).cast("long"),
        }
    )


def rank_from_histogram(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    descending: bool = True,
    rank: str = "rank",
    histogram_bound: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """``rank`` = 1 + rows of the group with a strictly better value (ties share, gaps follow).

    ``histogram_bound`` is a proven bound on the number of distinct
    ``(group, value)`` pairs; when given and small, the histogram is broadcast.
    ``source`` holds the rows to rank among when ``df`` carries more work
    than needed for counting (for example ``df`` = ``source`` plus positions).
    """
    hist = (df if source is None else source).groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    hist = histogram_offsets(hist, group, order, "__c", "__off", "__n")
    hist = hist.select(*group, value, (F.col("__off") + 1).cast("int").alias(rank))
    return df.join(bounded_broadcast(hist, histogram_bound), [*group, value], "inner")


def bucket_of_position(position: Column, n: Column, k: int) -> Column:
    """Equal-count bucket (1..k) of a 1-based position among ``n`` rows.

    With ``q = n div k`` and ``r = n mod k`` the first ``r`` buckets take
    ``q + 1`` rows and the rest ``q``, exactly as SQL's ``ntile(k)``.
    """
    k = int(k)
    q = F.floor(n / F.lit(k)).cast("long")
    r = (n % F.lit(k)).cast("long")
    big = r * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    rest = r + F.floor((position - 1 - big) / F.when(q > 0, q)) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def bucket_end(b: Column, n: Column, k: int) -> Column:
    """Last position of bucket ``b``: ``b*q + min(b, r)``; 0 for ``b = 0``."""
    k = int(k)
    q = F.floor(n / F.lit(k)).cast("long")
    r = (n % F.lit(k)).cast("long")
    return b * q + F.least(b.cast("long"), r)


def equal_count_buckets(
    hist: DataFrame,
    group: Sequence[str],
    count: str,
    values: dict[str, str],
    k: int,
    offset: str = "offset",
    total: str = "total",
) -> DataFrame:
    """Rows and value sums per equal-count bucket, straight from an offset histogram.

    ``hist`` is the output of :func:`histogram_offsets`: one row per sort
    value with its row ``count``.  ``values`` maps each output sum to the
    histogram column holding the per-row value (the sort value itself, for
    example).  A value whose rows fill positions ``offset+1 .. offset+count``
    contributes ``min(offset+count, end(b)) - max(offset, end(b-1))`` rows to
    bucket ``b``; each histogram row is expanded only over the buckets it
    touches, so the work is bounded by histogram size plus ``k``.
    """
    n = F.col(total)
    off = F.col(offset)
    c = F.col(count)
    first_b = bucket_of_position(off + 1, n, k)
    last_b = bucket_of_position(off + c, n, k)
    spread = hist.withColumn("bucket", F.explode(F.sequence(first_b, last_b)))
    b = F.col("bucket")
    share = F.least(off + c, bucket_end(b, n, k)) - F.greatest(off, bucket_end(b - 1, n, k))
    spread = spread.withColumn("__rows", share)
    aggs = [F.sum("__rows").cast("long").alias("rows")]
    aggs += [F.sum(F.col(src) * F.col("__rows")).alias(name) for name, src in values.items()]
    return spread.where(F.col("__rows") > 0).groupBy(*group, "bucket").agg(*aggs)


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` over a total order of the whole table.

    The table is range-partitioned on the sort key, sorted within each
    partition and numbered locally.  That layout is written once, because
    Spark draws new range bounds whenever it partitions again; the written
    rows then give both the positions and, as one small row per partition,
    each partition's offset.
    Ties of a hot value are split over partitions by the rest of the key, so
    no task receives more than its share of rows.  With ``total`` set, the
    table's row count is added as that column, from the same small table.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(int(partitions), *order).sortWithinPartitions(*order)
    local = ranged.withColumns(
        {
            "__pid": F.spark_partition_id(),
            "__local": F.monotonically_increasing_id(),
        }
    ).withColumn(
        "__local",
        F.col("__local") - F.shiftleft(F.col("__pid").cast("long"), _RECORD_BITS),
    )
    local = materialize(local)
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__rows"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("__rows").over(w), F.lit(0)).alias("__base"),
        F.sum("__rows").over(Window.partitionBy()).alias("__total"),
    )
    out = local.join(bounded_broadcast(offsets, int(partitions)), "__pid", "inner")
    out = out.withColumn(position, (F.col("__base") + F.col("__local") + 1).cast("long"))
    if total:
        out = out.withColumn(total, F.col("__total").cast("long"))
    return out.drop("__pid", "__local", "__base", "__total")
