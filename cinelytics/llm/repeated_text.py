"""Removing passages that stand anywhere else in a corpus, to the byte.

A window is a string of 200 bytes; every byte of a window that also starts
somewhere else goes.  Equal windows are brought together by an anchor: of all
32-byte strings in a window, the one with the smallest hash.  Neighbouring
windows with the same anchor form a fragment of text.

1. Fragments whose anchor stands nowhere else are unique.
2. Fragments that stand elsewhere as a whole are repeated.
3. The others share only a part with another fragment.  Those of the same anchor
   meet in one task, which sorts all suffixes of their texts (``suffix_order``);
   equal windows are neighbours in that order.

The texts are written once, compressed, with a number for each row, which keeps
repeated rows apart and lets every later step read the same input again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelytics.llm.suffix_order import suffix_order
from cinelytics.llm.text import read_table, stored

#: Length of a string that counts as repeated if it starts anywhere else.
WINDOW_BYTES = 200
ANCHOR_BYTES = 32
#: Windows of a long text that are looked at together.
BLOCK = 1 << 22
#: Fragments that a task holds to bring equal ones together before they are shuffled.
HELD_FRAGMENTS = 1 << 17
#: Text whose suffixes a task sorts at a time.
SORTED_BYTES = 1 << 21
#: An anchor with more different fragments has its windows dealt out one by one.
MOST_FRAGMENTS = 1 << 13

_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F], dtype=np.uint64)
_POSITION = np.uint64((1 << 24) - 1)


def _words_at(raw: bytes, count: int) -> np.ndarray:
    """The eight bytes from each of the first ``count`` positions as a number."""
    return np.ndarray((count,), dtype="<u8", buffer=raw, strides=(1,))


def anchored_runs(raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows that have the same anchor: its hash and position, the first window and how many there are."""
    windows = len(raw) - WINDOW_BYTES + 1
    choices = WINDOW_BYTES - ANCHOR_BYTES + 1
    for base in range(0, windows, BLOCK):
        part = raw[base : base + BLOCK + WINDOW_BYTES - 1]
        count = len(part) - ANCHOR_BYTES + 1
        eights = _words_at(part, len(part) - 7)
        mixed = sum(eights[8 * i : 8 * i + count] * _MIX[i] for i in range(ANCHOR_BYTES // 8))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[0]
        mixed ^= mixed >> np.uint64(29)
        # Equal hashes are told apart by position: the leftmost is the anchor.
        smallest, width = (mixed & ~_POSITION) | np.arange(count, dtype=np.uint64), 1
        while width < choices:
            step = min(width, choices - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        anchor = (smallest & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        yield mixed[anchor[first]].view(np.int64), anchor[first] + base, first + base, np.diff(first, append=len(anchor))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [pack(t or b"") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(texts, pa.binary())], names=["row", "doc_id", "packed"])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of the texts; equal ones that a task meets together are one row with all their places."""
    unpack, digest = zstandard.ZstdDecompressor().decompress, xxhash.xxh3_64_intdigest
    held: list[np.ndarray] = []
    size = 0

    def grouped() -> pa.RecordBatch:
        anchor, fragment, lead, windows, row, first = np.concatenate(held, axis=1)
        order = np.lexsort((fragment, anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(fragment[order]) != 0)
        starts = np.flatnonzero(new)
        places = pa.StructArray.from_arrays([pa.array(row[order]), pa.array(first[order])], names=["row", "first"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), places)
        one = order[starts]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c[one]) for c in (anchor, fragment, lead, windows)), lists],
            names=["anchor", "fragment", "lead", "windows", "places"],
        )

    for batch in batches:
        for row, packed in zip(batch.column("row").to_pylist(), batch.column("packed").to_pylist()):
            raw = unpack(packed)
            for anchor, position, first, n in anchored_runs(raw):
                digests = [digest(raw[a:b]) for a, b in zip(first.tolist(), (first + n + WINDOW_BYTES - 1).tolist())]
                fragment = np.array(digests, dtype=np.uint64).view(np.int64)
                held.append(np.stack([anchor, fragment, position - first, n, np.full(len(n), row), first]))
                size += len(n)
            if size > HELD_FRAGMENTS:
                yield grouped()
                held.clear()
                size = 0
    if held:
        yield grouped()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the fragments to compare; those of a crowded anchor window by window, each under its own hash."""
    unpack = zstandard.ZstdDecompressor().decompress
    schema = pa.schema([("anchor", pa.int64()), *((c, pa.int64()) for c in ("row", "first", "lead")), ("text", pa.binary())])
    for batch in batches:
        out, size = [], 0
        for row, packed, wanted in zip(*(batch.column(c).to_pylist() for c in ("row", "packed", "wanted"))):
            raw = unpack(packed)
            for f in wanted:
                first, n = f["first"], f["windows"]
                if f["crowded"]:
                    each = [(i, raw[i : i + WINDOW_BYTES]) for i in range(first, first + n)]
                    out += [(xxhash.xxh3_64_intdigest(t) - (1 << 63), row, i, 0, t) for i, t in each]
                else:
                    out.append((f["anchor"], row, first, f["lead"], raw[first : first + n + WINDOW_BYTES - 1]))
                size += len(out[-1][4]) * (n if f["crowded"] else 1)
                if size > SORTED_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), schema.types)], schema=schema)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), schema.types)], schema=schema)


def repeated_windows(texts: list[bytes], leads: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Windows that stand in ``texts`` more than once at the same distance from the anchor: text and position.

    ``leads`` are the anchors' positions.  The texts are read in steps of eight bytes,
    counted from the anchor, so equal windows are cut in the same way: 24 whole steps in
    the middle and eight bytes at both ends together.  Suffix sorting the steps finds
    equal middles.
    """
    pads = [-x % 8 for x in leads]
    raw = b"".join(bytes(pad) + t + bytes(-(pad + len(t)) % 8) for t, pad in zip(texts, pads)) + bytes(8)
    ends = np.cumsum([(pad + len(t) + 7) // 8 * 8 for t, pad in zip(texts, pads)])
    begins = np.concatenate([[0], ends[:-1]]) + pads
    counts = np.array([len(t) - WINDOW_BYTES + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    window = begins[owner] + at

    middle = (window + 7) // 8
    steps = np.frombuffer(raw, dtype="<u8")
    place = np.empty(len(steps) + 1, dtype=np.int64)
    place[suffix_order(steps)] = np.arange(len(steps))
    starts = np.unique(middle)
    starts = starts[np.argsort(place[starts])]
    new = np.zeros(len(starts), dtype=bool)
    for i in range(WINDOW_BYTES // 8 - 1):
        step = steps[starts + i]
        new[1:] |= step[1:] != step[:-1]
    same_middle = np.empty(len(steps), dtype=np.int64)
    same_middle[starts] = np.cumsum(new)

    eights = _words_at(raw, len(raw) - 7)
    head = middle * 8 - window
    of_head = (np.uint64(1) << (8 * head).astype(np.uint64)) - np.uint64(1)
    rims = (eights[window] & of_head) | (eights[window + WINDOW_BYTES - 8] & ~of_head)
    key = same_middle[middle] * 8 + head
    order = np.lexsort((rims, key))
    twin = (np.diff(key[order]) == 0) & (np.diff(rims[order]) == 0)
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order[1:][twin]] = repeated[order[:-1][twin]] = True
    return owner[repeated], at[repeated]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows in fragments that come sorted by anchor."""
    held, size, key = [], 0, None

    def spans() -> pa.RecordBatch:
        rows, firsts, leads, texts = zip(*held)
        owner, at = repeated_windows(texts, leads)
        begin = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
        end = np.append(begin[1:], len(at)) - 1 if len(at) else begin
        first = np.array(firsts)[owner[begin]]
        columns = np.array(rows)[owner[begin]], first + at[begin], first + at[end] + WINDOW_BYTES
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "end"])

    for batch in batches:
        for anchor, *rest in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row", "first", "lead", "text"))):
            if anchor != key and size > SORTED_BYTES:
                yield spans()
                held, size = [], 0
            key = anchor
            held.append(rest)
            size += len(rest[3])
    if held:
        yield spans()


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:bigint,end:bigint>>"


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span))
    for batch in batches:
        rows = []
        for doc_id, packed, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "spans"))):
            raw, merged = unpack(packed), []
            for s in sorted(spans or (), key=lambda x: x["start"]):
                if merged and s["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                else:
                    merged.append(s)
            kept, at = hashlib.sha256(), 0
            for s in merged:
                kept.update(raw[at : s["start"]])
                at = s["end"]
            kept.update(raw[at:])
            removed = sum(s["end"] - s["start"] for s in merged)
            rows.append((doc_id, len(raw), removed, len(merged), kept.hexdigest(), merged))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[x.split()[0] for x in RESULT.split(", ")])


def find_repeated_text(docs: DataFrame) -> DataFrame:
    """Where each text of ``docs`` (``doc_id``, ``text``) repeats 200 bytes or more that start anywhere else.

    Texts are compared as UTF-8 bytes; a null text is empty.  Returns for each row ``doc_id``,
    ``n_bytes``, ``n_removed`` and ``n_spans`` (repeated bytes and runs of them), ``kept_sha256``
    (digest of the other bytes) and ``spans`` (the runs).  A repeated row repeats all of its
    text.  Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    texts = stored(rows.mapInArrow(_packed, "row long, doc_id long, packed binary"), "texts")
    kind = "anchor long, fragment long, lead long, windows long, places array<struct<row:bigint,first:bigint>>"
    found = texts.select("row", "packed").mapInArrow(_fragments, kind)

    equal = W.partitionBy("anchor", "fragment")
    shared = stored(
        found.withColumn("equal", F.sum(F.size("places")).over(equal))
        .withColumn("nth", F.row_number().over(equal.orderBy(F.col("places")[0])))
        .withColumn("all", F.sum(F.size("places")).over(W.partitionBy("anchor")))
        .where("all > 1"),
        "fragments",
    )
    whole = shared.where("equal > 1").select("windows", F.explode("places").alias("place")).select(
        "place.row", F.col("place.first").alias("start"), (F.col("place.first") + F.col("windows") + WINDOW_BYTES - 1).alias("end")
    )

    # Of equal fragments, one stands for all.
    partly = shared.where("equal < all and nth = 1").select("anchor", "lead", "windows", F.col("places")[0].alias("place"))
    crowded = F.count("*").over(W.partitionBy("anchor")) > MOST_FRAGMENTS
    wanted = partly.withColumn("crowded", crowded).groupBy("place.row").agg(
        F.collect_list(F.struct("anchor", "place.first", "lead", "windows", "crowded")).alias("wanted")
    )
    compared = (
        texts.select("row", "packed").join(wanted, "row")
        .mapInArrow(_cut_out, "anchor long, row long, first long, lead long, text binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare, "row long, start long, end long")
    )
    spans = whole.union(compared).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "row", "left").select("doc_id", "packed", "spans").mapInArrow(_without, RESULT)


def repeated_text_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated text in all ``documents`` of ``folder``."""
    return find_repeated_text(read_table(spark, folder, "documents")).drop("spans")
