"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit set where over half of its word shingles' hashes have
it, so texts that share most shingles differ in few bits. Fingerprints at most
``max_distance`` bits apart are linked, exactly, in three steps:

1. equal fingerprints collapse to one row, so copies cost nothing further;
2. a vantage-point tree, fitted on a bounded sample, deals all fingerprints to shards by
   their Hamming distance to its vantage points. One within ``max_distance`` of a border
   goes to both sides, so by the triangle inequality each linked pair meets in a shard;
3. each shard is searched through a vantage-point tree of its own.

The sample decides only how evenly shards fill, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.batches import by_size, free_name, stored
from tableworks.llm.components import components
from tableworks.tables import read_table

HASH_SEED = 42
#: Most fingerprints that the driver samples to place the shards' borders (8 bytes each).
SAMPLE_ROWS = 1 << 17
#: Fingerprints that a shard should hold, before those its borders add.
SHARD_ROWS = 1 << 18
#: Fingerprints compared directly with each other at the end of a branch.
LEAF_ROWS = 192


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's ``shingle``-word runs, A-Z lower-cased; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _border(distances: np.ndarray, reach: int) -> int | None:
    """The radius that splits best when both sides keep what lies within ``reach`` of it."""
    upto = np.cumsum(np.bincount(distances, minlength=65 + reach))
    inner, outer = upto[reach:reach + 65], len(distances) - upto[:65]
    larger = np.maximum(inner, outer)
    best = int(larger.argmin())
    return best if larger[best] < 0.9 * len(distances) else None


def _vantage_split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius for a node, the best of a few of its own points."""
    tried = []
    for v in points[np.linspace(0, len(points) - 1, 4).astype(int)]:
        distances = np.bitwise_count(points ^ v).astype(np.int64)
        radius = _border(distances, reach)
        if radius is not None:
            tried.append((max(np.sum(distances <= radius + reach), np.sum(distances > radius)), v, radius))
    return min(tried, key=lambda x: x[0])[1:] if tried else None


def _sides(points: np.ndarray, rows: np.ndarray, v: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points[rows] ^ v)
    return rows[distances <= radius + reach], rows[distances > radius]


def shard_tree(sample: np.ndarray, shards: int, reach: int) -> list[tuple]:
    """Nodes ``(vantage point, radius, inner, outer)`` of a tree; a leaf is ``(shard,)``."""
    nodes: list[tuple] = [()]
    todo = [(0, np.arange(len(sample)))]
    leaf = max(2, len(sample) // max(1, shards))
    while todo:
        at, rows = todo.pop()
        split = _vantage_split(sample[rows], reach) if len(rows) > leaf else None
        if split is None:
            nodes[at] = (at,)
            continue
        inner, outer = _sides(sample, rows, *split, reach)
        nodes[at] = (*split, len(nodes), len(nodes) + 1)
        todo += [(len(nodes), inner), (len(nodes) + 1, outer)]
        nodes += [(), ()]
    return nodes


def _deal(points: np.ndarray, nodes: list[tuple], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``points`` and the shards that they go to."""
    todo, rows, shards = [(0, np.arange(len(points)))], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    while todo:
        at, here = todo.pop()
        if len(nodes[at]) == 1:
            rows.append(here)
            shards.append(np.full(len(here), at, np.int32))
        elif len(here):
            v, radius, inner, outer = nodes[at]
            near, far = _sides(points, here, v, radius, reach)
            todo += [(inner, near), (outer, far)]
    return np.concatenate(rows), np.concatenate(shards)


def _close_labels(points: np.ndarray, reach: int) -> np.ndarray:
    """For each point the first one that it reaches in steps of at most ``reach`` bits."""
    labels = np.arange(len(points))
    block = max(1, (1 << 22) // len(points))
    while True:
        new = labels.copy()
        for k in range(0, len(points), block):
            near = np.bitwise_count(points[k:k + block, None] ^ points) <= reach
            if near.sum() > len(near):
                new[k:k + block] = np.where(near, labels, len(points)).min(axis=1)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def close_links(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect just the points connected by steps of at most ``reach`` bits."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        split = _vantage_split(points[rows], reach) if len(rows) > LEAF_ROWS else None
        if split is not None:
            todo += _sides(points, rows, *split, reach)
        elif len(rows) > 1:
            labels = _close_labels(points[rows], reach)
            linked = np.flatnonzero(labels != np.arange(len(rows)))
            left.append(rows[linked])
            right.append(rows[labels[linked]])
    return np.concatenate(left), np.concatenate(right)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id that a document reaches over links between
    fingerprints at most ``max_distance`` bits apart, itself included. Texts without words
    have fingerprint zero and are linked like any other. A row with a null id keeps its
    fingerprint and takes the component of equal fingerprints, or null if it stands alone.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, id_column, text_column, shingle), "simhash-fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    distinct = stored(distinct, "simhash-distinct")
    count = distinct.count()
    sample = distinct.select("fingerprint").sample(min(1.0, SAMPLE_ROWS / max(1, count)), HASH_SEED).toPandas()
    nodes = shard_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), -(-count // SHARD_ROWS), max_distance)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shards = _deal(batch.column(0).to_numpy().view(np.uint64), nodes, max_distance)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(shards), *taken.columns], ["shard", "fingerprint", "doc_id"])

    def search(shard: pa.Table) -> pa.Table:
        ids = shard.column("doc_id").to_numpy()
        left, right = close_links(shard.column("fingerprint").to_numpy().view(np.uint64), max_distance)
        return pa.table({"u": ids[left], "v": ids[right]})

    dealt = distinct.mapInArrow(deal, "shard int, fingerprint long, doc_id long")
    reached = components(dealt.groupBy("shard").applyInArrow(search, "u long, v long"))
    labels = distinct.join(reached, distinct.doc_id == reached.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, text_column: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns, whatever their ids."""
    # The rows are written with a key of their own, which thus stays the same however often they are read.
    key = free_name(docs, "row_key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "simhash-rows")
    later = near_duplicates(keyed, key, text_column, shingle, max_distance).where("doc_id > component_id")
    later = stored(later.select(F.col("doc_id").alias(key)), "simhash-later")
    return keyed.join(later, key, "left_anti").drop(key)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
