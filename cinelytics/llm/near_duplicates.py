"""Near-duplicate documents by similarity sketches, banding and exact comparison.

A document is the set of its word shingles.  Sets that are equal fall together
at once.  For the others, a fast similarity sketch has ``BANDS * BAND_ROWS``
places: in each round every shingle is thrown into one place by a fresh hash,
and a place keeps the smallest hash of the first round that reached it; rounds
go on until all places are filled.  Two sets agree in a place with a probability
equal to their similarity.  Documents that agree in all places of a band are
candidates, and candidates are compared by their full sets.

Candidates are compared within the connected groups that the bands give, if a task
can hold the group.  Larger groups are first split over tasks, with a few members in
every part that tie the parts together.  Then the documents that share a band value
are compared with each other, unless links found so far connect them all, so no
link between candidates is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.components import connected_components
from cinelytics.llm.text import few_rows, read_table, stored

#: Pairs with a similarity of 0.8 miss every band with a probability of about 1e-7.
BANDS = 40
BAND_ROWS = 5
#: Texts, and shingles of theirs, that are sketched together.
SKETCHED_SETS = 64
SKETCHED_SHINGLES = 1 << 16
#: Shingles that a task compares at a time; a larger group is split.
PART_SHINGLES = 1 << 21
#: Members of a split group that go to every part, on average.
PIVOTS = 32

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_UNFILLED = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FOLD
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 18:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(utf8: bytes | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run, one without words none."""
    found = (utf8 or b"").translate(_LOWER).split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    words = np.fromiter(map(hashes.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = _mixed(runs + words[i : len(words) - size + 1 + i])
    return np.unique(runs)


def sketches(sets: list[np.ndarray], places: int) -> np.ndarray:
    """Fast similarity sketches of sets that aren't empty: a row for each, with one hash for each place.

    All sets take a round together, and those whose places are filled leave.
    """
    smallest = np.full(len(sets) * places, _UNFILLED)
    shingles = np.concatenate(sets)
    first = np.repeat(np.arange(len(sets)) * places, [len(s) for s in sets])
    for turn in range(2 * places):
        drawn = _mixed(shingles ^ _mixed(np.array([turn + 1], dtype=np.uint64)))
        if turn < places:
            place = first + ((drawn >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.intp)
        else:
            # In the later rounds all shingles of a set aim at one place, which therefore can't stay empty.
            place = first + (turn - places)
        aimed = smallest[place] == _UNFILLED
        np.minimum.at(smallest, place[aimed], drawn[aimed])
        waiting = (smallest.reshape(-1, places) == _UNFILLED).any(axis=1)[first // places]
        shingles, first = shingles[waiting], first[waiting]
        if not len(shingles):
            break
    return smallest.reshape(-1, places)


def band_values(sets: list[np.ndarray]) -> list[np.ndarray | None]:
    """The values of all bands for each set; an empty set has none."""
    values: list[np.ndarray | None] = [None] * len(sets)
    filled = [i for i, s in enumerate(sets) if len(s)]
    while filled:
        # A few sets at a time, so that what is derived from them stays small.
        ends = np.cumsum([len(sets[i]) for i in filled])
        some = filled[: max(1, np.searchsorted(ends, SKETCHED_SHINGLES, side="right"))]
        filled = filled[len(some) :]
        keys = np.arange(BANDS, dtype=np.uint64)
        rows = sketches([sets[i] for i in some], BANDS * BAND_ROWS).reshape(len(some), BANDS, BAND_ROWS)
        for k in range(BAND_ROWS):
            keys = _mixed(keys + rows[:, :, k])
        for i, key in zip(some, keys.view(np.int64)):
            values[i] = key
    return values


def _sketches(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in few_rows(batches, SKETCHED_SETS):
            sets = [shingle_set(text, size, hashes) for text in batch.column("text").to_pylist()]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("tie"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()), pa.array(band_values(sets), pa.list_(pa.int64())),
                ],
                names=["doc_id", "tie", "n_shingles", "shingles", "bands"],
            )

    return run


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one range after the other."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def group_labels(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Connected components of the sets that are similar by ``percent`` or more; equal ``labels`` are known to be connected.

    One set at a time is compared with others, first those of the smallest components.
    A component all of whose members were compared has no further links, so nothing is left
    to find once a single component is not done.  A similar set lacks so few of a set's
    shingles that it has one of the rarest of them; only sets that do are compared in full.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, element = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(element, kind="stable")]
    ends = np.cumsum(np.bincount(element, minlength=len(values)))
    starts = np.concatenate([[0], ends[:-1]])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    labels = np.unique(labels, return_inverse=True)[1]
    done = np.zeros(len(sets), dtype=bool)
    in_x = np.zeros(len(values), dtype=bool)
    while True:
        waiting = np.flatnonzero(~done)
        if not len(waiting) or (labels[waiting] == labels[waiting[0]]).all():
            return labels
        x = waiting[np.argmin(np.bincount(labels)[labels[waiting]])]
        done[x] = True
        own = element[bounds[x] : bounds[x + 1]]
        lacking = len(own) * (100 - percent) // 100
        rare = own[np.argsort(ends[own] - starts[own], kind="stable")[: lacking + 1]]
        others = np.unique(holders[_ranges(starts[rare], ends[rare])])
        others = others[labels[others] != labels[x]]
        if not len(others):
            continue
        in_x[own] = True
        first = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(in_x[element[_ranges(bounds[others], bounds[others + 1])]], first, dtype=np.int64)
        in_x[own] = False
        linked = others[100 * shared >= percent * (sizes[others] + sizes[x] - shared)]
        labels[np.isin(labels, labels[linked])] = labels[x]


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``node`` the task hasn't passed on before: copies of a row don't travel further."""
    seen: set[int] = set()
    for batch in batches:
        fresh = []
        for node in batch.column("node").to_pylist():
            fresh.append(node not in seen)
            seen.add(node)
        yield batch.filter(pa.array(fresh, pa.bool_()))


def _compare(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the rows of each ``part`` of each ``group``, as one link from each row to the first of its component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        key, nodes, known, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            labels = group_labels(sets, np.array(known), percent)
            first = np.unique(labels, return_index=True)[1]
            ids = np.array(nodes)
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[first[np.unique(labels, return_inverse=True)[1]]])], names=["a", "b"])

        for batch in batches:
            for group, part, node, root, text in zip(*(batch.column(c).to_pylist() for c in ("group", "part", "node", "root", "text"))):
                if (group, part) != key:
                    if nodes:
                        yield links()
                    key, nodes, known, sets = (group, part), [], [], []
                if nodes and nodes[-1] == node:
                    continue
                nodes.append(node)
                known.append(root)
                sets.append(shingle_set(text, size, hashes))
        if nodes:
            yield links()

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets are similar, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; shingles are runs of ``size`` words, lower-cased in
    A-Z, and sets are linked if their intersection is at least ``percent`` of their union.
    Returns for each row ``doc_id``, ``tie`` (a hash of the text), ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` of the group), and ``first``: whether the row is the
    group's first by ``doc_id`` and ``tie``.  Repeated rows each give a row.  Texts without
    words, null ones included, are linked with nothing.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("tie"), F.col("text").cast("binary").alias("text"))
    rows = stored(
        texts.mapInArrow(_sketches(size), "doc_id long, tie long, n_shingles long, shingles binary, bands array<long>"), "sketches"
    )
    # A null id comes after all others, so that a group is named by an id if it has one.
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "tie")
    classes = rows.where("n_shingles > 0").groupBy("shingles", "n_shingles").agg(F.min(place).alias("head"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    buckets = _buckets(rows, classes)
    links = _verified_links(texts, classes, buckets, size, percent)
    roots = connected_components(links)
    heads = roots.join(classes, "node").groupBy("root").agg(F.min("head").alias("top"))
    tops = roots.join(heads, "root").select("node", "top")
    named = classes.join(tops, "node", "left").select("shingles", F.coalesce("top", "head").alias("top"))
    own = F.coalesce("top", place)
    return (
        rows.select("doc_id", "tie", "n_shingles", "shingles")
        .join(named, "shingles", "left")
        .select("doc_id", "tie", "n_shingles", own["doc_id"].alias("component_id"), (own == place).alias("first"))
    )


def _buckets(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Sets that agree in a band with others: ``band``, ``node`` and ``first``, the smallest node of that band value."""
    heads = classes.select("node", "head.doc_id", "head.tie")
    sketched = rows.where("n_shingles > 0").dropDuplicates(["doc_id", "tie"]).alias("r").join(
        heads.alias("h"), F.col("r.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("r.tie") == F.col("h.tie"))
    )
    members = stored(sketched.select("node", F.explode("bands").alias("band")), "bands")
    shared = members.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return stored(members.join(shared.drop("last"), "band"), "buckets")


def _verified_links(texts: DataFrame, classes: DataFrame, buckets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between sets that share a band value and whose full sets are similar enough."""
    groups = connected_components(buckets.select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("root", "group")
    known = groups.join(classes, "node")
    parts = F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts")
    split = known.groupBy("group").agg(parts, F.count("*").alias("members"))
    heads = known.join(split, "group").select("group", "parts", "members", "node", "n_shingles", "head.doc_id", "head.tie")
    found = texts.alias("t").join(
        heads.alias("h"), F.col("t.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("t.tie") == F.col("h.tie"))
    )
    found = found.select("group", "parts", "members", "node", "n_shingles", "text")
    # Repeated rows all match the head of their set; one of them is enough.
    members = stored(found.mapInArrow(_once, found.schema), "candidates")

    def compared(rows: DataFrame) -> DataFrame:
        return (
            rows.select("group", "part", "node", "root", "text")
            .repartition("group", "part")
            .sortWithinPartitions("group", "part", "node")
            .mapInArrow(_compare(size, percent), "a long, b long")
        )

    pivot = F.expr(f"parts > 1 and pmod(xxhash64(node, 1), greatest(1, members div {PIVOTS})) = 0")
    own = F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = members.withColumn("root", F.col("node")).withColumn("part", F.explode(F.when(pivot, everywhere).otherwise(own)))
    links = stored(compared(dealt), "links")
    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    roots = connected_components(links)
    tied = large.select("node", "n_shingles").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return links.union(compared(_unsettled(buckets, tied).join(large.select("node", "text"), "node")))


def _unsettled(buckets: DataFrame, tied: DataFrame) -> DataFrame:
    """Members of the band values that hold sets of several components: ``group`` (the band value), ``part``, ``node``, ``root``.

    A large one is cut into blocks, and each two blocks are a part, so that any two members meet.
    """
    members = stored(buckets.select("band", "node").join(tied, "node"), "tied")
    blocks = F.ceil(2 * F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("blocks")
    several = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), blocks).where("low < high")
    block = F.pmod(F.xxhash64("node", "band"), F.col("blocks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    pairs = F.transform(others, lambda x: F.least(x, "block").cast("long") * F.col("blocks") + F.greatest(x, "block"))
    return (
        members.join(several, "band").withColumn("block", block)
        .withColumn("part", F.explode(F.when(F.col("blocks") > 2, pairs).otherwise(F.array(F.lit(0).cast("long")))))
        .select(F.col("band").alias("group"), "part", "node", "root")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` in ``folder``, by runs of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), size=2).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )
