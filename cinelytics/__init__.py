"""Batch analytics over film and television catalog dumps, built on Spark DataFrames."""

__version__ = "0.1.0"
