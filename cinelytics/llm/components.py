"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``): equal roots mean connected nodes.

    Each round replaces every node by the smallest of itself and its neighbours and drops
    the edges that thereby join a node to itself, until none are left.  The rounds are
    written to shared storage.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    roots = nodes.select("node", F.col("node").alias("root"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smaller = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "from"), "roots")
        for end in ("a", "b"):
            edges = edges.join(smaller, F.col(end) == F.col("from")).withColumn(end, F.col("to")).select("a", "b")
        edges = stored(edges.where("a <> b").distinct(), "edges")
        roots = roots.join(smaller, F.col("root") == F.col("from"), "left").select(
            "node", F.coalesce("to", "root").alias("root")
        )
    return roots
