"""Bringing stored credits up to a new dump, with a log of what changed.

Every dump holds all credits.  One grouping of the stored credits and the dump finds
what was added, removed or changed; its result is written once, with a folder for
each kind of change.  The stored credits and the log are both read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions import clean_null_marker
from cinelytics.sources.releases import Release

KEY = ("tconst", "ordering")
_CREDIT = "struct<nconst:string,category:string,job:string,characters:string>"
_SCHEMA = f"tconst string, ordering string, before {_CREDIT}, after {_CREDIT}, change string"


def decode_credits(raw: DataFrame) -> DataFrame:
    """``tconst``, ``ordering`` as written, and the ``credit`` with its job and characters cleaned."""
    credit = F.struct("nconst", "category", clean_null_marker("job").alias("job"), clean_null_marker("characters").alias("characters"))
    return raw.select(*KEY, credit.alias("credit"))


def compare_credits(stored: DataFrame, dump: DataFrame) -> DataFrame:
    """All credits of both, one row each: ``before``, ``after`` (null where absent) and ``change``.

    A credit is known by its title and position.  Repeats count once; should rows with the
    same key differ, the smallest stands for them, so that every run picks the same.
    """
    both = stored.withColumn("new", F.lit(False)).unionByName(dump.withColumn("new", F.lit(True)))
    sides = both.groupBy(*KEY).agg(
        F.min(F.when(~F.col("new"), F.col("credit"))).alias("before"),
        F.min(F.when(F.col("new"), F.col("credit"))).alias("after"),
    )
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(F.col("before").eqNullSafe(F.col("after")), "unchanged")
        .otherwise("changed")
    )
    return sides.withColumn("change", change)


def read_credits(spark: SparkSession, store: str) -> DataFrame:
    """The stored credits, as :func:`decode_credits` gives them; none in a new store."""
    release = Release.current(spark, store)
    rows = release.read("credits", _SCHEMA) if release else spark.createDataFrame([], _SCHEMA)
    return rows.where("change <> 'removed'").select(*KEY, F.col("after").alias("credit"))


def refresh_credits(spark: SparkSession, store: str, dump: DataFrame) -> DataFrame:
    """Make the credits in ``store`` equal to ``dump`` (raw rows) and return what changed.

    Returns ``tconst``, ``ordering``, ``change`` (``added``, ``removed`` or ``changed``),
    ``before`` and ``after``.  A run that breaks off changes nothing; nor does a dump that
    equals what is stored.
    """
    release = Release(spark, store)
    compared = compare_credits(read_credits(spark, store), decode_credits(dump))
    log = release.write("credits", compared.select("tconst", "ordering", "before", "after", "change"), by="change").where("change <> 'unchanged'")
    if not log.isEmpty():
        release.publish()
    return log.select(*KEY, "change", "before", "after")


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

CREDITS_REFRESH_SQL = r"""
WITH stored AS (
    SELECT DISTINCT tconst, ordering, nconst, category,
           nullif(replace(job, '\N', ''), '') AS job, nullif(replace(characters, '\N', ''), '') AS characters
    FROM title_principals
), dump AS (
    SELECT DISTINCT tconst, ordering, nconst, category,
           nullif(replace(job, '\N', ''), '') AS job, nullif(replace(characters, '\N', ''), '') AS characters
    FROM title_principals_next
), compared AS (
    SELECT coalesce(s.tconst, d.tconst) AS tconst, coalesce(s.ordering, d.ordering) AS ordering,
           CASE WHEN s.tconst IS NULL THEN 'added' WHEN d.tconst IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN s.tconst IS NOT NULL THEN struct_pack(nconst := s.nconst, category := s.category, job := s.job, characters := s.characters) END AS before,
           CASE WHEN d.tconst IS NOT NULL THEN struct_pack(nconst := d.nconst, category := d.category, job := d.job, characters := d.characters) END AS after
    FROM stored s FULL JOIN dump d ON s.tconst = d.tconst AND s.ordering = d.ordering
)
SELECT * FROM compared WHERE before IS DISTINCT FROM after
"""
