"""Building small catalogs of invented wire rows for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cinelytics.sources import DUMPS, Catalog


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> Catalog:
    """Write each table's wire rows (text or None) as ``{root}/{name}.parquet``; empty tables for the rest."""
    for name, spec in DUMPS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, spec.wire_schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return Catalog(spark, root)
