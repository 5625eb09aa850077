"""What the text operators share: reading tables, the word rule and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelytics.session import fresh_work_dir

#: Maps A-Z to a-z and every ASCII character that is neither a letter nor a digit to a space;
#: bytes from 0x80 on belong to non-ASCII letters and stay.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(utf8: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return utf8.translate(WORD_BYTES).split()


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows`` at most, so that what is derived from their texts stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the cluster's shared storage and continue from the written copy.

    This cuts the lineage: later steps read the files, whichever executors are lost.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def take_copies(docs: DataFrame, copies: DataFrame, *also: str) -> DataFrame:
    """Rows of ``docs`` as often as ``copies`` says for their ``doc_id`` and ``tie`` (``xxhash64`` of the text).

    ``copies`` has one row for each pair it takes, with the number for all equal rows
    together.  ``also`` names further text columns of both by which rows are told apart.
    """
    # A missing text differs from an empty one.
    further = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(f"key_{i}") for i, c in enumerate(also)]
    key = (F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.col("tie"), *further)
    names = ["id", "tie", *(f"key_{i}" for i in range(len(also)))]
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("tie"), *also).select("row", *key)
    equal = W.partitionBy(*names).orderBy(F.lit(0))
    one_each = rows.withColumn("nth", F.row_number().over(equal)).where("nth = 1")
    return (
        one_each.join(copies.where("copies > 0").select(*key, "copies"), names)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )
