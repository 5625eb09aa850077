"""Helpers for iterative jobs: cutting lineage between rounds.

Graph algorithms run one Spark job per round.  Without a cut, each round's
plan would contain every earlier round and grow without bound; a lost
executor would also force recomputing from the first round.  Each round's
result is therefore checkpointed to the session's reliable checkpoint
folder (``spark.checkpoint.dir`` on shared storage), which both truncates
the plan and makes the round survive executor loss.  Spark deletes the files
of rounds that are no longer used if the session is created with
``spark.cleaner.referenceTracking.cleanCheckpoints=true``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cinelytics.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the written copy.

    The rows are cached while they are checkpointed: writing checkpoint files
    is a second pass over the data, which then reads the cache instead of
    computing the round again.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
