"""Partition layout: redistributing rows and reporting how they are spread."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def repartition_table(df: DataFrame, partitions: int | None = None, *keys: str) -> DataFrame:
    """Redistribute rows by key, into ``partitions`` even parts, or both; rows are unchanged."""
    if partitions is None:
        return df.repartition(*keys)
    return df.repartition(int(partitions), *keys)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Redistribute rows by key over all of the session's shuffle partitions.

    Without a number, Spark merges partitions by their compressed size until about one
    per core is left, and a task that then groups whole rows needs many times that size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def partition_spread(df: DataFrame, stage: str) -> DataFrame:
    """One row ``(stage, partitions, rows)``: non-empty partitions and total rows.

    Computed as a distributed count per ``spark_partition_id()``; the
    per-partition table has one row per partition, never per data row.
    """
    per_part = df.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n"))
    return per_part.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
    )


def log_partitions(df: DataFrame, label: str) -> int:
    """Log and return the number of partitions Spark plans for ``df``."""
    n = df.rdd.getNumPartitions()
    log.info("%s: %d partitions", label, n)
    return n
