"""Cutting a corpus into shards of near-equal size, keeping equal texts together.

The texts' digests put all rows in an order, and equal digests form a group
that stays whole.  The largest shard is made as small as it can be: a binary
search over capacities checks greedily whether the ordered groups fit, and the
cuts are those of the smallest capacity that works.  Groups are summed over
fixed ranges of the digest first, so what the search reads has the same small
size for any corpus; it grows with the number of shards alone.  Everything that touches rows is DataFrame functions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelytics.llm.text import read_table

#: Digest ranges that the cuts may fall between, at least, and for each shard.
RANGES = 1 << 16
SHARD_RANGES = 64
#: Bytes that storing a row takes besides its text.
ROW_BYTES = 16
#: Parts in which the rows of one range are numbered, for ranges that hold a very common text.
LANES = 64


def _cuts(sizes: list[int], capacity: int) -> list[int]:
    """Where a new shard begins when each is filled up to ``capacity``."""
    cuts, filled = [], 0
    for i, size in enumerate(sizes):
        if filled + size > capacity:
            cuts.append(i)
            filled = 0
        filled += size
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First positions of the second and later shards, for the smallest possible largest shard."""
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        capacity = (low + high) // 2
        if len(_cuts(sizes, capacity)) < shards:
            high = capacity
        else:
            low = capacity + 1
    # Filling up to the capacity leaves the last shards short: end each where an equal share of the rest is reached.
    starts, at, rest = [], 0, sum(sizes)
    ends = list(accumulate(sizes, initial=0))
    needed = _needed(ends, low)
    for left in range(shards, 1, -1):
        begin, share = at, rest / left
        while at < len(sizes) and ends[at + 1] - ends[begin] <= low and (
            needed[at] >= left or ends[at + 1] - ends[begin] - share <= share - (ends[at] - ends[begin])
        ):
            at += 1
        starts.append(at)
        rest = ends[-1] - ends[at]
    return starts


def _needed(ends: list[int], capacity: int) -> list[int]:
    """How many shards of ``capacity`` the sizes from each position on need."""
    n = len(ends) - 1
    needed, stop = [0] * (n + 1), n
    for i in range(n - 1, -1, -1):
        while ends[stop] - ends[i] > capacity:
            stop -= 1
        needed[i] = 1 + needed[stop]
    return needed


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards with near-equal sums of sizes.

    A row's size is the number of UTF-8 bytes of its ``text`` plus 16; a null text has
    none and falls in a group with the empty texts.  Returns ``row`` (a struct of all
    columns of ``docs``), ``size``, ``text_crc32``, ``shard`` and ``slot``, which counts a
    shard's rows from 0 without gaps.  A text so common that its copies exceed an equal
    share gets a shard that is larger.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    ranges = max(RANGES, SHARD_RANGES * shards)
    # The digest's first 32 bits, spread over the ranges in order.
    place = F.shiftright(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") * ranges, 32).cast("int")
    rows = docs.select(
        F.struct("*").alias("row"),
        (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        place.alias("place"),
        F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).alias("lane"),
    )
    counts = rows.groupBy("place", "lane").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sizes = [0] * ranges
    for r in counts.groupBy("place").agg(F.sum("size").alias("size")).collect():
        sizes[r["place"]] = r["size"]
    starts = minimax_cuts(sizes, shards) if shards > 1 else []
    ends = [*starts, ranges]
    cuts = docs.sparkSession.createDataFrame(list(zip(range(shards), [0, *starts], ends)), "shard int, start int, end int")
    # One row a range, as many as the driver has summed.
    shard_of = F.broadcast(cuts.select("shard", F.explode(F.expr("if(start < end, sequence(start, end - 1), array())")).alias("place")))

    before = W.partitionBy("shard").orderBy("place", "lane").rowsBetween(W.unboundedPreceding, -1)
    lanes = counts.join(shard_of, "place").select(
        "place", "lane", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    number = F.row_number().over(W.partitionBy("place", "lane").orderBy("row.doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("number", number)
        .join(lanes, ["place", "lane"])
        .select("row", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` of ``folder`` in 40 shards of near-equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs, 40).select(
        "row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
