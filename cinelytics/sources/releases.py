"""Tables that change together: each run writes a release of its own, and the last finished one counts.

A release is a folder of tables under ``{store}/releases``.  Nobody reads it until
:meth:`Release.publish` adds it to the store's list, in one small write at the end.
A run that breaks off before leaves the earlier release as it was, and the next run
starts anew.  Earlier releases stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelytics.session import path_exists

_LIST_SCHEMA = "number int, folder string"


def _published(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, f"{store}/published"):
        return spark.createDataFrame([], _LIST_SCHEMA)
    return spark.read.schema(_LIST_SCHEMA).parquet(f"{store}/published")


class Release:
    """One set of tables in a store."""

    def __init__(self, spark: SparkSession, store: str, folder: str | None = None) -> None:
        self.spark = spark
        self.store = store.rstrip("/")
        self.folder = folder or f"{self.store}/releases/{uuid.uuid4().hex}"

    @classmethod
    def current(cls, spark: SparkSession, store: str) -> Release | None:
        """The last release that was published in ``store``, if any."""
        store = store.rstrip("/")
        last = _published(spark, store).orderBy(F.desc("number"), "folder").first()
        return cls(spark, store, last["folder"]) if last else None

    def write(self, table: str, rows: DataFrame, by: str) -> DataFrame:
        """Write ``rows`` with one sub-folder for each value of the column ``by``; return the written copy."""
        rows.write.partitionBy(by).parquet(f"{self.folder}/{table}")
        return self.read(table, rows.schema)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")

    def publish(self) -> None:
        """Make this the current release."""
        last = _published(self.spark, self.store).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
        self.spark.createDataFrame([(last + 1, self.folder)], _LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.store}/published")
