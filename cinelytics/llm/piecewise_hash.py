"""Context-triggered piecewise hashing: fingerprints of texts that can be compared with each other.

A hash rolls over the last eight bytes of a text.  Wherever its lowest ``s``
bits are zero, a chunk ends; the block size is ``2 ** s``.  Bytes that ended a
chunk before don't end another one, so repeated lines weigh little.  Each chunk gives
one of 64 characters, so the fingerprint is a short string that changes only
near an edit.  It holds two such strings, for the block size and for its
double, because an edited text may fall into the neighbouring block size.
Two fingerprints are compared by the edit distance of the strings that share
a block size.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.text import read_table

#: Chunks that a text gets at most on average; the block size is the power of two that fits.
CHUNKS = 64
#: Characters in a row that two strings must share to count as alike.
COMMON_RUN = 4

_ALPHABET = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), dtype=np.uint8)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _signature(sums: np.ndarray, ends: np.ndarray) -> str:
    """One character for each chunk; ``ends`` are the chunks' last positions."""
    if not len(ends) or ends[-1] != len(sums) - 1:
        ends = np.append(ends, len(sums) - 1)
    chunk = np.diff(sums[ends], prepend=np.uint64(0))
    return _ALPHABET[((chunk * _MIX) >> np.uint64(58)).astype(np.intp)].tobytes().decode()


def rolling_hash(raw: bytes) -> np.ndarray:
    """A 40-bit hash of the eight bytes that end at each position."""
    padded = np.frombuffer(bytes(7) + raw, dtype=np.uint8)
    last_eight = np.ndarray((len(raw),), dtype="<u8", buffer=padded, strides=(1,))
    return (last_eight * _MIX) >> np.uint64(24)


def fingerprint(text: str) -> str:
    """``block size:characters:characters for the double size``; an empty text gives ``1::``."""
    raw = text.encode()
    if not raw:
        return "1::"
    rolled = rolling_hash(raw)
    sums = np.cumsum(rolled, dtype=np.uint64)
    bits = (len(raw) // CHUNKS).bit_length()
    ends = np.flatnonzero((rolled & np.uint64((1 << bits) - 1)) == 0)
    ends = ends[np.sort(np.unique(rolled[ends], return_index=True)[1])]
    double = ends[(rolled[ends] & np.uint64((2 << bits) - 1)) == 0]
    return f"{1 << bits}:{_signature(sums, ends)}:{_signature(sums, double)}"


def _alike(a: str, b: str) -> float:
    """1 less the share of characters to delete and insert to turn ``a`` into ``b``; 0 without a common run."""
    run = max(1, min(COMMON_RUN, len(a) // 2, len(b) // 2))
    if {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    # The bits of ``row`` are a row of the longest-common-subsequence table, all columns at once.
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for c in b:
        met = row & places.get(c, 0)
        row = ((row + met) | (row - met)) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; equal ones give 1, those of distant block sizes 0."""
    if a == b:
        return 1.0
    (size_a, one_a, two_a), (size_b, one_b, two_b) = (x.split(":") for x in (a, b))
    if not one_a or not one_b:
        return 0.0
    if size_a == size_b:
        return max(_alike(one_a, one_b), _alike(two_a, two_b))
    if int(size_a) == 2 * int(size_b):
        return _alike(one_a, two_b)
    if int(size_b) == 2 * int(size_a):
        return _alike(two_a, one_b)
    return 0.0


def spliced(text: str, other: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal ``docs`` out by descending ``doc_id``, each range followed by the row that comes after it.

    Returns columns ``doc_id``, ``text``, ``part`` and ``guest``: sorted by descending
    ``doc_id`` (null last; equal ids by a hash of the text), a part holds neighbouring
    rows, then as a guest the first row of the next part (after the last part, of the first).
    Only the parts' first ids, ``ranges`` at most, pass through the driver.
    """
    spark = docs.sparkSession
    splits = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    edges = F.array(*(F.lit(int(x)) for x in splits)) if splits else F.array().cast("array<bigint>")
    rank = F.struct("doc_id", F.xxhash64("text").alias("tie"))
    rows = docs.withColumn("rank", rank).withColumn("part", F.size(F.filter(edges, lambda x: x <= F.col("doc_id"))))
    heads = [
        (r["part"], r["head"]["doc_id"], r["head"]["tie"])
        for r in rows.groupBy("part").agg(F.max("rank").alias("head")).orderBy(F.desc("part")).collect()
    ]
    hosts = [(doc_id, tie, heads[i - 1][0]) for i, (_, doc_id, tie) in enumerate(heads)]
    guests = spark.createDataFrame(hosts, "head_id long, head_tie long, host int")
    is_head = F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("rank.tie") == F.col("head_tie"))
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    places = F.when(F.col("host").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))
    )
    return (
        rows.join(F.broadcast(guests), is_head, "left")
        .select("doc_id", "text", "rank", F.explode(places).alias("place"))
        .select("doc_id", "text", "rank", "place.part", "place.guest")
        .repartition(ranges, "part")
        .sortWithinPartitions("part", "guest", F.desc("rank.doc_id"), F.desc("rank.tie"))
        .drop("rank")
    )


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RESULT.split(", ")]
    before = None
    for batch in batches:
        rows = []
        for doc_id, text, part, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "guest"))):
            current_print = fingerprint(text)
            if before is not None and before[2] == part:
                last_id, last, _, last_print = before
                edited = spliced(last, text)
                edited_print = fingerprint(edited)
                rows.append(
                    (
                        last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(), last_print, edited_print,
                        likeness(last_print, edited_print), likeness(last_print, current_print),
                    )
                )
            before = None if guest else (doc_id, text, part, current_print)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2))],
                names=names,
            )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and say how alike it is to an edited copy and to the next document.

    The next document is the one with the next smaller ``doc_id``, after the last one
    the first; the edited copy has its second half replaced by that document's start.
    A null text counts as empty.  Repeated rows each give a row.  Other columns are ignored.
    """
    ranges = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return in_ranges(rows, ranges).mapInArrow(_compare_neighbours, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` in ``folder``."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
