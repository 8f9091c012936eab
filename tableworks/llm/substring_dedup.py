"""Repeated passages across documents, found by recompression.

Rounds of renaming shorten every document: in each, neighbouring symbols of opposite class
become one symbol, named by its parts. Names and classes depend on content alone, so all
tasks name equal passages alike without a shared dictionary, but for a few symbols at a
passage's ends, where the words around it had a say. Each symbol therefore carries the span
of words that settled it. A window of words is known by the highest symbol that it settles,
or by its word if it lies in a run of one word; equal windows are known by equal symbols.

Symbols of one document only rule out most windows. The others are then compared by the
names of all their words. Both comparisons are one exchange each: documents are dealt into
parts, a part sends its names in packed arrays to the bucket of each name, at most two
documents a name, and is told which occur in several documents. So a passage found in a
third of all documents is sent no more than twice by each part.

A window's bucket comes from a second name, independent of the first, so different windows
are taken for equal only if they share a 64-bit name and a bucket. There are as many buckets
as parts, which keeps such errors rare as the number of windows grows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.batches import by_size
from tableworks.llm.words import combine, mix, text_bytes, window_names, word_names, word_spans
from tableworks.tables import read_table

WINDOW = 13
ROUNDS = 5
#: Bytes of text in a part; a bucket gets as many names as a part sends.
PART_BYTES = 8 << 20

_NAMES = "part int, bucket int, names binary, docs binary"
_FAR = 1 << 40


def window_symbols(names: np.ndarray, doc: np.ndarray, at: np.ndarray, width: int, rounds: int = ROUNDS) -> np.ndarray:
    """The symbol that each window is known by.

    ``names`` are the words of several documents in a row, ``doc`` tells them apart and
    ``at`` has the starts of all windows that lie within one document.
    """
    levels = []
    symbols, low, high = names, np.arange(len(names)), np.arange(1, len(names) + 1)
    for turn in range(rounds):
        levels.append((symbols, low, high))
        right = (mix(symbols + np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
        together = doc[1:] == doc[:-1]
        merges = np.append(~right[:-1] & right[1:] & together, False)
        # A symbol that stays alone does so because of its neighbour on the side it could merge.
        before = np.insert(np.where(together, low[:-1], -_FAR), 0, -_FAR)
        after = np.append(np.where(together, high[1:], _FAR), _FAR)
        low = np.where(right & ~np.insert(merges[:-1], 0, False), np.minimum(low, before), low)
        high = np.where(right, high, np.maximum(high, after))
        symbols = symbols.copy()
        symbols[merges] = combine(symbols[merges], symbols[1:][merges[:-1]])
        kept = np.insert(~merges[:-1], 0, True)
        symbols, low, high, doc = symbols[kept], low[kept], high[kept], doc[kept]
    levels.append((symbols, low, high))

    known, open_at = np.zeros(len(at), np.uint64), np.arange(len(at))
    changes = np.cumsum(np.insert(names[1:] != names[:-1], 0, True))
    run = changes[at] == changes[at + width - 1]
    known[run] = mix(~names[at[run]])
    open_at = open_at[~run]
    for depth, (symbols, low, high) in reversed(list(enumerate(levels))):
        first = np.searchsorted(np.maximum.accumulate(low), at[open_at])
        first = np.minimum(first, len(low) - 1)
        inside = (low[first] >= at[open_at]) & (high[first] <= at[open_at] + width)
        known[open_at[inside]] = symbols[first[inside]] + np.uint64(depth)
        open_at = open_at[~inside]
    return known


def _documents(part: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """A part's documents, some at a time: word names, each word's row, spans, and the rows."""
    for batch in by_size(part.select(["doc_id", "text"]).combine_chunks().to_batches(), 1):
        data, offsets = text_bytes(batch.column(1))
        starts, ends, first = word_spans(data, offsets)
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        yield word_names(data, starts, ends), row, first, batch


def _windows(row: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows that lie within one document."""
    return np.flatnonzero(row[:len(row) - width + 1] == row[width - 1:]) if len(row) >= width else np.zeros(0, np.int64)


def _first_and_last(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Where each name has its smallest document and, if there are more, where its largest one."""
    order = np.lexsort((docs, names))
    names, docs = names[order], docs[order]
    new = np.append(True, names[1:] != names[:-1]) if len(names) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(names)) - 1 if len(names) else starts
    more = docs[ends] > docs[starts]
    return order[np.concatenate([starts, ends[more]])]


def _bucket(names: np.ndarray, buckets: int) -> np.ndarray:
    return (names >> np.uint64(33)).astype(np.int64) % buckets


def _sent(part: int, bucket: np.ndarray, names: np.ndarray, docs: np.ndarray) -> pa.Table:
    """A part's names, one row a bucket. In order of document, whose numbers then pack well."""
    first_and_last = _first_and_last(names, docs)
    bucket, names, docs = bucket[first_and_last], names[first_and_last], docs[first_and_last]
    order = np.lexsort((docs, bucket))
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    rows = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)])]
    return pa.table({
        "part": pa.array([part] * len(rows), pa.int32()), "bucket": pa.array(bucket[order][cuts], pa.int32()),
        "names": pa.array([names[r].tobytes() for r in rows], pa.binary()),
        "docs": pa.array([docs[r].tobytes() for r in rows], pa.binary())})


def _shared(bucket: pa.Table) -> pa.Table:
    """To each part of a bucket, those of its names that several documents have, with the smallest one."""
    names = [np.frombuffer(x.as_py(), np.uint64) for x in bucket["names"]]
    docs = [np.frombuffer(x.as_py(), np.int64) for x in bucket["docs"]]
    all_names, all_docs = np.concatenate(names), np.concatenate(docs)
    ends = _first_and_last(all_names, all_docs)
    ends = ends[np.argsort(all_names[ends], kind="stable")]  # smallest documents come first among equal names
    ends, ids = all_names[ends], all_docs[ends]
    several = np.flatnonzero(ends[1:] == ends[:-1])
    shared, least = ends[several], ids[several]
    told_names, told_docs = [], []
    for own in names:
        own = np.unique(own)
        found = np.searchsorted(shared, own)
        hit = found < len(shared)
        hit[hit] = shared[found[hit]] == own[hit]
        told_names.append(own[hit].tobytes())
        told_docs.append(least[found[hit]].tobytes())
    return pa.table({"part": bucket["part"], "bucket": bucket["bucket"],
                     "names": pa.array(told_names, pa.binary()), "docs": pa.array(told_docs, pa.binary())})


def _told(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All shared names that a part was told of, sorted, and their smallest documents."""
    names = np.frombuffer(b"".join(rows["names"].to_pylist()), np.uint64)
    docs = np.frombuffer(b"".join(rows["docs"].to_pylist()), np.int64)
    order = np.argsort(names)
    return names[order], docs[order]


def _look_up(sorted_names: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each name is there, and where."""
    if not len(sorted_names):
        return np.zeros(len(names), bool), np.zeros(len(names), np.int64)
    at = np.minimum(np.searchsorted(sorted_names, names), len(sorted_names) - 1)
    return sorted_names[at] == names, at


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text left, of every row.

    A word goes if a window of ``width`` words around it also starts in a document with a
    smaller id. Windows are judged on the input, so a passage stays in the first document
    that has it. ``kept`` is the other words joined by one space. Null texts have no words;
    rows that share an id count as one document and lose nothing to each other; rows with a
    null id are left out.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def send_symbols(part: pa.Table) -> pa.Table:
        names, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for words, row, _, batch in _documents(part):
            at = _windows(row, width)
            symbols = window_symbols(words, row, at, width)
            own = batch.column(0).to_numpy()[row[at]]
            new = np.append(True, (symbols[1:] != symbols[:-1]) | (own[1:] != own[:-1]))[:len(at)]
            names.append(symbols[new])
            ids.append(own[new])
        names = np.concatenate(names)
        return _sent(part["part"][0].as_py(), _bucket(names, parts), names, np.concatenate(ids))

    def send_windows(part: pa.Table, told: pa.Table) -> pa.Table:
        shared, _ = _told(told)
        names, ids, buckets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for words, row, _, batch in _documents(part):
            at = _windows(row, width)
            hit, _ = _look_up(shared, window_symbols(words, row, at, width))
            names.append(window_names(words, width)[at[hit]])
            buckets.append(_bucket(window_names(mix(~words), width)[at[hit]], parts))
            ids.append(batch.column(0).to_numpy()[row[at[hit]]])
        return _sent(part["part"][0].as_py() if len(part) else 0, *map(np.concatenate, (buckets, names, ids)))

    def remove(part: pa.Table, told: pa.Table) -> pa.Table:
        shared, least = _told(told)
        result = []
        for words, row, first, batch in _documents(part):
            at, ids = _windows(row, width), batch.column(0).to_numpy()
            hit, found = _look_up(shared, window_names(words, width)[at])
            hit[hit] = least[found[hit]] < ids[row[at[hit]]]
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, at[hit], 1)
            np.add.at(edges, at[hit] + width, -1)
            gone = np.cumsum(edges[:-1]) > 0
            for k, text in enumerate(batch.column(1).to_pylist()):
                own = gone[first[k]:first[k + 1]]
                split = (text or "").encode().split()
                if own.any():
                    split = [split[i] for i in np.flatnonzero(~own)]
                result.append((ids[k], len(own), int(own.sum()), b" ".join(split).decode()))
        columns = list(zip(*result)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                        ["doc_id", "n_words", "n_removed", "kept"])

    by_part = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part"), "doc_id", "text").groupBy("part")
    symbols = by_part.applyInArrow(send_symbols, _NAMES).groupBy("bucket").applyInArrow(_shared, _NAMES)
    windows = by_part.cogroup(symbols.groupBy("part")).applyInArrow(send_windows, _NAMES)
    repeats = windows.groupBy("bucket").applyInArrow(_shared, _NAMES)
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the others."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
