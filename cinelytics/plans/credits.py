"""Credit counts per title and the partition-layout profile of that count."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cinelytics.operators import count_by_key, log_partitions, partition_spread, repartition_table

log = logging.getLogger(__name__)

#: Partitions the profile repartitions the per-title counts into.
PROFILE_PARTITIONS = 10


def credits_per_title(principals: DataFrame) -> DataFrame:
    """Credit rows per title id of the credits dump, repeats counted."""
    return count_by_key(principals, "tconst", "count")


def partition_profile(principals: DataFrame, partitions: int = PROFILE_PARTITIONS) -> DataFrame:
    """How rows spread over partitions after the scan, after counting per title, and after repartitioning.

    Three rows ``(stage, partitions, rows)``; ``partitions`` counts the
    partitions holding at least one row, so it depends on the cluster except
    that ``repartitioned`` has at most ``partitions``.  The planned partition
    counts and the number of distinct titles are logged.  Credits are counted
    once, and the counts kept until all three stages are profiled.
    """
    counts = credits_per_title(principals).persist(StorageLevel.MEMORY_AND_DISK)
    spread = repartition_table(counts, partitions)
    log_partitions(principals, "after scan")
    log_partitions(counts, "after count by title")
    log_partitions(spread, f"after repartition({partitions})")
    profile = (
        partition_spread(principals, "scan")
        .unionByName(partition_spread(counts, "count_by_key"))
        .unionByName(partition_spread(spread, "repartitioned"))
    )
    rows = profile.collect()
    counts.unpersist()
    for r in rows:
        log.info("stage %s: %d rows over %d partitions", r["stage"], r["rows"], r["partitions"])
    titles = next(r["rows"] for r in rows if r["stage"] == "count_by_key")
    log.info("distinct titles: %d", titles)
    return principals.sparkSession.createDataFrame(
        [(r["stage"], r["partitions"], r["rows"]) for r in rows], "stage string, partitions int, rows bigint"
    )


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

CREDITS_PER_TITLE_SQL = """
SELECT tconst, count(*) AS count FROM title_principals GROUP BY tconst
"""
