"""Structured Streaming jobs that keep decoded tables and running totals current.

Dump files arriving in a folder are read as a stream with the dump's fixed
wire schema.  Every job keeps its progress in a checkpoint folder, so a
stopped or failed job restarts exactly where it stopped:

* ``load_principals`` appends decoded credit rows to a parquet table through
  Spark's file sink, which commits each micro-batch atomically and exactly
  once.
* ``credit_counts`` and ``genre_ratings`` keep running totals as one small
  aggregate per micro-batch, written to ``{table}/kind=batch/batch=<id>``.  A
  replayed batch has the same id and the same input, and overwrites its own
  folder, so restarts neither lose nor double-count rows.  Now and then all
  batches so far are added up in ``{table}/kind=total/batch=<id>``; reading the
  table sums the newest total and the batches after it.  No state store has to
  hold every key in memory.  Folders up to the newest total's id, older totals
  included, are no longer read and can be removed.

Each ``run_*`` function processes everything available and returns when
done (``availableNow``); ``start_*`` functions return the running query for
continuous use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.session import path_exists
from cinelytics.sources import DUMPS, TEXT_DIALECTS
from cinelytics.sources.schemas import duckdb_decoded_views


#: Micro-batches after which running totals are added up anew.
BATCHES_PER_TOTAL = 100
#: Columns of the running totals.
CREDITS_SCHEMA = "nconst string, credits bigint"
RATINGS_SCHEMA = "genre string, rating_sum decimal(18,1), ratings bigint"


def dump_stream(
    spark: SparkSession,
    table: str,
    source: str,
    fmt: str = "tsv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Wire rows of one dump's files arriving under ``source`` (a folder or a glob)."""
    spec = DUMPS[table]
    reader = spark.readStream.schema(spec.wire_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "parquet":
        return reader.parquet(source)
    return reader.options(**TEXT_DIALECTS[fmt]).csv(source)


def _trigger(writer, continuous: bool, interval: str):
    return writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)


# --- decoded credits table ---------------------------------------------------


def start_load_principals(
    spark, source, table_dir, checkpoint_dir, fmt="tsv", max_files_per_trigger=None, continuous=False, interval="1 minute"
) -> StreamingQuery:
    """Start appending decoded credit rows from files under ``source`` to ``table_dir``."""
    raw = dump_stream(spark, "title_principals", source, fmt, max_files_per_trigger)
    decoded = DUMPS["title_principals"].decode(raw)
    writer = decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, continuous, interval).start(table_dir)


def run_load_principals(spark, source, table_dir, checkpoint_dir, fmt="tsv", max_files_per_trigger=None) -> DataFrame:
    """Load everything available under ``source``, then return the decoded credits table."""
    start_load_principals(spark, source, table_dir, checkpoint_dir, fmt, max_files_per_trigger).awaitTermination()
    return spark.read.parquet(table_dir)


# --- running credit counts ---------------------------------------------------


def _write_totals(part: DataFrame, schema: str, add_up: Callable[[DataFrame], DataFrame], table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's aggregate and, when it is due, the total of all batches up to it."""
    part.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/kind=batch/batch={batch_id}")
    if (batch_id + 1) % BATCHES_PER_TOTAL == 0:
        # A replayed batch leaves out the total that its first attempt may have written.
        stored = _read_parts(part.sparkSession, table_dir, schema, total_before=batch_id)
        add_up(stored).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/kind=total/batch={batch_id}")


def _read_parts(spark: SparkSession, table_dir: str, schema: str, total_before: int | None = None) -> DataFrame:
    """Rows of the newest total (of those before batch ``total_before``, if given) and of the batches after it."""
    if not path_exists(spark, table_dir):
        # No micro-batch has run yet: nothing has arrived.
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(f"{schema}, kind string, batch long").parquet(table_dir)
    is_total, batch = F.col("kind") == "total", F.col("batch")
    totals = parts.where(is_total if total_before is None else is_total & (batch < total_before))
    newest = totals.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    return parts.where(F.when(is_total, batch == newest).otherwise(batch > newest)).drop("kind", "batch")


def start_credit_counts(
    spark, source, table_dir, checkpoint_dir, fmt="tsv", max_files_per_trigger=None, continuous=False, interval="1 minute"
) -> StreamingQuery:
    """Start keeping per-person credit counts of credit rows arriving under ``source``."""
    raw = dump_stream(spark, "title_principals", source, fmt, max_files_per_trigger).select("nconst")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits"))
        _write_totals(counts, CREDITS_SCHEMA, _sum_credits, table_dir, batch_id)

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, continuous, interval).start()


def _sum_credits(parts: DataFrame) -> DataFrame:
    return parts.groupBy("nconst").agg(F.sum("credits").cast("long").alias("credits"))


def read_credit_counts(spark, table_dir) -> DataFrame:
    """Current credit count per person: the per-batch counts summed."""
    return _sum_credits(_read_parts(spark, table_dir, CREDITS_SCHEMA))


def run_credit_counts(spark, source, table_dir, checkpoint_dir, fmt="tsv", max_files_per_trigger=None) -> DataFrame:
    """Count everything available under ``source``, then return the current counts."""
    start_credit_counts(spark, source, table_dir, checkpoint_dir, fmt, max_files_per_trigger).awaitTermination()
    return read_credit_counts(spark, table_dir)


# --- running mean rating per genre -------------------------------------------


def _titles_by_id(basics: DataFrame) -> DataFrame:
    return basics.select("tconst", "genres").repartition("tconst")


def _sum_ratings(parts: DataFrame) -> DataFrame:
    return parts.groupBy("genre").agg(
        F.sum("rating_sum").cast("decimal(18,1)").alias("rating_sum"), F.sum("ratings").alias("ratings")
    )


def start_genre_ratings(
    spark,
    source,
    basics: DataFrame,
    table_dir,
    checkpoint_dir,
    fmt="tsv",
    max_files_per_trigger=None,
    continuous=False,
    interval="1 minute",
) -> StreamingQuery:
    """Start keeping rating totals per genre for ratings rows arriving under ``source``.

    ``basics`` is the decoded titles table, read as a fixed table: its ids and
    genres are read once and kept, partitioned by id, while the session lasts.
    Each micro-batch of ratings is joined to them and reduced to an exact decimal
    rating sum and a count per genre, one entry per genre element as in the
    batch statistic.
    """
    raw = dump_stream(spark, "title_ratings", source, fmt, max_files_per_trigger)
    ratings = DUMPS["title_ratings"].decode(raw).where(F.col("averageRating").isNotNull())
    titles = _titles_by_id(basics).persist(StorageLevel.MEMORY_AND_DISK)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        joined = batch.select("tconst", "averageRating").join(titles, "tconst", "inner")
        per_genre = joined.select(F.explode("genres").alias("genre"), "averageRating")
        totals = per_genre.groupBy("genre").agg(
            F.sum(F.col("averageRating").cast("decimal(8,1)")).alias("rating_sum"), F.count(F.lit(1)).alias("ratings")
        )
        _write_totals(totals, RATINGS_SCHEMA, _sum_ratings, table_dir, batch_id)

    writer = ratings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, continuous, interval).start()


def read_genre_ratings(spark, table_dir) -> DataFrame:
    """Current mean rating per genre from the per-batch exact totals."""
    totals = _sum_ratings(_read_parts(spark, table_dir, RATINGS_SCHEMA))
    return totals.select("genre", (F.col("rating_sum").cast("double") / F.col("ratings")).alias("AvgRatingByGenre"))


def run_genre_ratings(spark, source, basics, table_dir, checkpoint_dir, fmt="tsv", max_files_per_trigger=None) -> DataFrame:
    """Fold everything available under ``source`` into the totals, then return the means."""
    try:
        start_genre_ratings(spark, source, basics, table_dir, checkpoint_dir, fmt, max_files_per_trigger).awaitTermination()
    finally:
        # Spark finds the kept titles by their plan.
        _titles_by_id(basics).unpersist()
    return read_genre_ratings(spark, table_dir)


# --- reference SQL (DuckDB, over the raw tables): the final results once all input arrived --

STREAMING_LOAD_PRINCIPALS_SQL = duckdb_decoded_views("title_principals") + "SELECT * FROM d_title_principals"

STREAMING_CREDIT_COUNTS_SQL = """
SELECT nconst, count(*) AS credits FROM title_principals GROUP BY nconst
"""

STREAMING_GENRE_RATINGS_SQL = duckdb_decoded_views("title_basics", "title_ratings") + """
SELECT genre, CAST(avg(averageRating) AS DOUBLE) AS AvgRatingByGenre
FROM (SELECT unnest(b.genres) AS genre, r.averageRating
      FROM d_title_basics b JOIN d_title_ratings r ON b.tconst = r.tconst
      WHERE r.averageRating IS NOT NULL)
GROUP BY genre
"""
