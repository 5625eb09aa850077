"""Seeded samples that depend only on each row's key.

Spark's ``DataFrame.sample`` draws per partition, so the same seed picks
different rows when files are split or partitioned differently.  A key hash
does not: a row is kept when the first eight hex digits of
``md5(seed || ':' || key)`` sort below ``floor(fraction * 2^32)`` written as
eight hex digits.  The test is a per-row filter, so sampling costs one scan
with no shuffle, and any engine with md5 can reproduce it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.ranking import top_k


def sample_threshold(fraction: float) -> str | None:
    """Eight lowercase hex digits of ``floor(fraction * 2^32)``; None keeps every row."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction >= 1.0:
        return None
    return format(math.floor(fraction * 2**32), "08x")


def sample_condition(key: Column | str, fraction: float, seed: int) -> Column:
    """True for rows that the seeded key-hash sample keeps."""
    key = F.col(key) if isinstance(key, str) else key
    threshold = sample_threshold(fraction)
    if threshold is None:
        return F.lit(True)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.substring(digest, 1, 8) < F.lit(threshold)


def sample_seeded(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key hash falls below the fraction; repeatable across layouts."""
    return df.where(sample_condition(key, fraction, seed))


def sample_capped(df: DataFrame, key: str, fraction: float, seed: int, cap: int) -> DataFrame:
    """The ``cap`` smallest keys (as text) of the seeded sample."""
    return top_k(sample_seeded(df, key, fraction, seed), [F.col(key).asc()], cap)
