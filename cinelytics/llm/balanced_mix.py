"""Mixing sources to target weights with a balanced sample, by the cube method.

A document of a source that should give ``r`` times its words is taken
``floor(r)`` times, and once more with probability ``r - floor(r)``.  These
extra copies are drawn so that each source's number of words and number of
documents both come out as expected: the probabilities of three documents at a
time move along the one direction that changes neither total, until one of
them is 0 or 1 and the next document takes its place.  Two documents of a group
stay open at the end; those of all groups of a source are balanced in the same
way, and its last dozen are decided by what comes nearest to the target.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelytics.llm.text import read_table, stored

#: Relative weights of the sources in the order of their names, repeating; a null name comes last.
WEIGHTS = (5, 2, 1)
#: How often a source may be repeated.
MOST_REPEATS = 3
#: Groups in which a source is balanced first, so that a very large source spreads over many tasks.
GROUPS = 64
#: Rows of a source that are left for the end, where every way to take them is tried.
LANDING = 12
#: Closer to 0 or 1 than this, a probability is settled.
EPSILON = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  The targets add up to all words and follow the
    weights, but none exceeds ``most`` times its source; what such a source can't give
    goes to the others by weight.  There is one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    # Sources reach their caps in the order of cap / weight; the level is what a weight of 1 gets beyond those that did.
    order = W.orderBy("full_at", F.col("source").asc_nulls_last())
    upto = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    )
    return (
        totals.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target"))
    )


class _Cube:
    """Settles probabilities one after another while the number and the size of what is taken stay balanced."""

    def __init__(self, seed: str, leave: int = 2) -> None:
        self.open: list[list] = []  # rows as [probability, size, payload]
        self.seed, self.leave, self.steps = seed, leave, 0

    def add(self, probability: float, size: float, payload: object) -> list[tuple[object, int]]:
        """Take one more row in; gives the rows that are settled now, with 0 or 1."""
        self.open.append([probability, size, payload])
        settled = self._settled()
        while len(self.open) > self.leave:
            self._step()
            settled += self._settled()
        return settled

    def _settled(self) -> list[tuple[object, int]]:
        done = [(x[2], round(x[0])) for x in self.open if x[0] < EPSILON or x[0] > 1 - EPSILON]
        self.open = [x for x in self.open if EPSILON <= x[0] <= 1 - EPSILON]
        return done

    def _step(self) -> None:
        """Move along the direction that keeps the sums of the probabilities and of the expected sizes."""
        moved = self.open[:3]
        a, b, c = (x[1] for x in moved)
        u = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        far, back = (
            min((1 - x[0]) / s if s > 0 else x[0] / -s for x, s in zip(moved, v) if s) for v in (u, [-s for s in u])
        )
        self.steps += 1
        drawn = int.from_bytes(hashlib.blake2b(f"{self.seed}:{self.steps}".encode(), digest_size=7).digest()) / 2**56
        move = far if drawn * (far + back) < back else -back
        for x, s in zip(moved, u):
            x[0] += move * s

    def land(self) -> list[tuple[object, int]]:
        """Decide the rows still open by what comes nearest to their expected size."""
        rows = self.open
        expected = sum(x[0] * x[1] for x in rows)
        ways = [[i >> k & 1 for k in range(len(rows))] for i in range(1 << len(rows))]
        best = min(ways, key=lambda way: abs(sum(t * x[1] for t, x in zip(way, rows)) - expected))
        return [(x[2], t) for x, t in zip(rows, best)]


def _balance(last: bool):
    """A mapInArrow function: rows sorted by ``source`` and ``part`` get ``extra``; null: still open, with a new probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, cube = None, _Cube("")

        def closed() -> list[tuple[object, int | None, float]]:
            if last:
                return [(row, taken, 0.0) for row, taken in cube.land()]
            return [(row, None, p) for p, _, row in cube.open]

        def table(rows: list, schema: pa.Schema) -> pa.RecordBatch:
            columns = {name: [r[0][i] for r in rows] for i, name in enumerate(schema.names)}
            columns |= {"extra": [r[1] for r in rows]}
            columns["chance"] = [r[2] if r[1] is None else r[0][schema.get_field_index("chance")] for r in rows]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) for f in schema] + [pa.array(columns["extra"], pa.int32())],
                names=[*schema.names, "extra"],
            )

        schema = None
        for batch in batches:
            schema, out = batch.schema, []
            chance, size, source, part = (schema.get_field_index(c) for c in ("chance", "size", "source", "part"))
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if (row[source], row[part]) != group:
                    out += closed()
                    group = (row[source], row[part])
                    cube = _Cube(f"{group}", LANDING if last else 2)
                out += [(r, taken, 0.0) for r, taken in cube.add(row[chance], row[size], row)]
            if out:
                yield table(out, schema)
        if schema is not None and (rest := closed()):
            yield table(rest, schema)

    return run


def _pass(rows: DataFrame, last: bool) -> DataFrame:
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "extra")
    return (
        rows.drop("extra")
        .repartition("source", "part")
        .sortWithinPartitions("source", "part", "id", "size")
        .mapInArrow(_balance(last), f"{kinds}, extra int")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How many copies of each row to take so that the sources' words follow ``weights``.

    ``docs`` has ``doc_id``, ``tie`` (a hash of the text), ``source`` and ``size`` (words).  Returns these with
    ``source_size``, ``target`` (both of the row's source) and ``copies``.  Rows without a
    ``source`` are a source of their own; equal rows are separate documents; a document
    without words is taken no more often than ``most`` times like any other.  The same
    input always gives the same mix.
    """
    targets = source_targets(docs, weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    ratio = F.when(F.abs(ratio - F.round(ratio)) < EPSILON, F.round(ratio)).otherwise(ratio)
    targets = targets.withColumn("ratio", ratio).withColumnRenamed("source", "of")
    rows = docs.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.struct("doc_id", "tie").alias("id"),
        "source",
        "size",
        "source_size",
        "target",
        F.floor("ratio").cast("int").alias("whole"),
        (F.col("ratio") - F.floor("ratio")).alias("chance"),
        F.pmod(F.xxhash64("doc_id", "tie"), F.lit(GROUPS)).cast("int").alias("part"),
    )
    first = stored(_pass(rows, last=False), "mix")
    left = _pass(first.where("extra is null").withColumn("part", F.lit(0)), last=True)
    return first.where("extra is not null").unionByName(left).select(
        "id.doc_id", "id.tie", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(x.split()) if x else 0 for x in batch.column("text").to_pylist()]
        yield batch.drop_columns(["text"]).append_column("size", pa.array(sizes, pa.int64()))


def with_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tie``, ``source`` and ``size``: words between ASCII spaces, tabs and line breaks; a null text has none."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("tie"), "source", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_count_words, "doc_id long, tie long, source string, size long")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents`` in ``folder``: ``taken`` is how many words each gives, repeats counted."""
    sizes = stored(with_sizes(read_table(spark, folder, "documents")), "sizes")
    return mix(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
