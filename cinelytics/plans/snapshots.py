"""Merging daily refreshes of the ratings dump into a stored, versioned ratings table.

The store keeps every merged snapshot as its own immutable folder
under ``{store}/data`` plus a one-row manifest entry that names it.  A
merge reads the latest snapshot, full-outer-joins it with the refresh on the
title id (one shuffle of each side), and writes a new version; readers only
ever see complete versions.  Each attempt writes a folder of its own, so a merge
that failed at any point leaves the store as it was and the next one succeeds.
Titles missing from a refresh are kept, new titles are inserted and titles
whose rating or votes changed are updated.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.session import path_exists

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = ("tconst", "averageRating", "numVotes")
_MANIFEST_SCHEMA = "version int, rows bigint, inserted bigint, updated bigint, unchanged bigint, retained bigint, folder string"


def _manifest(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, f"{store}/manifest"):
        return spark.createDataFrame([], _MANIFEST_SCHEMA)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store}/manifest")


def latest_version(spark: SparkSession, store: str) -> int | None:
    """The newest complete version in the store, or None for an empty store."""
    return _manifest(spark, store).agg(F.max("version")).first()[0]


def read_snapshot(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The stored ratings of ``version`` (default: the latest)."""
    version = latest_version(spark, store) if version is None else version
    if version is None:
        return spark.createDataFrame([], "tconst string, averageRating decimal(3,1), numVotes int")
    entry = _manifest(spark, store).where(F.col("version") == version).first()
    if entry is None:
        raise ValueError(f"{store} has no version {version}")
    return spark.read.parquet(f"{store}/data/{entry['folder'] or f'version={version}'}")


def merge_ratings(current: DataFrame, refresh: DataFrame) -> DataFrame:
    """Current ratings updated by a refresh, with a ``change`` label per title.

    ``change`` is ``inserted`` (new title), ``updated`` (rating or votes
    differ), ``unchanged`` or ``retained`` (absent from the refresh, kept).
    Null-safe comparison means a rating going to or from null is a change.
    """
    cur = current.select(*[F.col(c).alias(f"cur_{c}") for c in SNAPSHOT_COLUMNS])
    new = refresh.select(*[F.col(c).alias(f"new_{c}") for c in SNAPSHOT_COLUMNS])
    joined = cur.join(new, F.col("cur_tconst") == F.col("new_tconst"), "full_outer")
    in_new = F.col("new_tconst").isNotNull()
    in_cur = F.col("cur_tconst").isNotNull()
    same = F.col("cur_averageRating").eqNullSafe(F.col("new_averageRating")) & F.col("cur_numVotes").eqNullSafe(
        F.col("new_numVotes")
    )
    change = (
        F.when(in_new & ~in_cur, "inserted")
        .when(in_new & in_cur & ~same, "updated")
        .when(in_new & in_cur, "unchanged")
        .otherwise("retained")
    )
    pick = {c: F.when(in_new, F.col(f"new_{c}")).otherwise(F.col(f"cur_{c}")).alias(c) for c in SNAPSHOT_COLUMNS}
    return joined.select(*pick.values(), change.alias("change"))


def upsert_ratings_snapshot(spark: SparkSession, store: str, refresh: DataFrame) -> DataFrame:
    """Merge one refresh into the store as a new version; return that version with change labels.

    ``refresh`` holds decoded ratings rows (one per title).  The merged rows
    are written once; the change counts recorded in the manifest come from
    that written copy.
    """
    store = store.rstrip("/")
    previous = latest_version(spark, store)
    version = 1 if previous is None else previous + 1
    merged = merge_ratings(read_snapshot(spark, store, previous), refresh.select(*SNAPSHOT_COLUMNS))
    folder = f"version={version}-{uuid.uuid4().hex}"
    path = f"{store}/data/{folder}"
    merged.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    counts = written.groupBy("change").count().collect()
    by = {r["change"]: r["count"] for r in counts}
    entry = [(version, sum(by.values()), by.get("inserted", 0), by.get("updated", 0), by.get("unchanged", 0), by.get("retained", 0), folder)]
    spark.createDataFrame(entry, _MANIFEST_SCHEMA).write.mode("append").parquet(f"{store}/manifest")
    log.info("ratings snapshot version %d: %s", version, by)
    return written
