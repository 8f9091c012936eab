"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item that share a run of ``min_match`` words are compared: the
longest run of words common to both is marked, then the longest among unmarked words, and
so on. The share of the item's words that such tiles cover tells whether the document
holds the item, however its parts are ordered. Runs of one length are compared by running
Karp-Rabin hashes. Case and ASCII punctuation don't count.

Documents and items meet in a join of their runs. Tasks first hold the documents' runs
against a bitmap of the items' runs, whose size is bounded, so that little else than runs of
the benchmark is shuffled. The runs that a pair shares bound what tiles can cover of the
item; texts are only compared where that is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.batches import by_size, free_name, list_array, stored
from tableworks.llm.words import text_bytes, window_names, word_names, word_spans
from tableworks.tables import read_table

MIN_MATCH = 5
MIN_COVERAGE = 0.5
#: Most bits of the bitmap that tells tasks which runs the benchmark may have, as a power of two: 32 MB.
#: With more than some four million runs in the benchmark, more documents get into the join in vain.
MAX_BITMAP = 28

_TO_SPACE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Primes below 2**31, so that products of remainders fit in 64 bits, and a base for powers of each.
_MODULI = ((2147483647, 1103515245), (2147483629, 1664525))


def _names(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The names of all texts' words in a row, and the number of words before each text."""
    plain = [(text or "").lower().encode().translate(_TO_SPACE) for text in texts]
    data, offsets = text_bytes(pa.array(plain, pa.large_binary()))
    starts, ends, first = word_spans(data, offsets)
    return word_names(data, starts, ends), first


def _powers(base: int, count: int, modulus: int) -> np.ndarray:
    """The first ``count`` powers of a base, from 0 on, as remainders."""
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * pow(base, len(powers), modulus) % modulus])
    return powers[:count]


class _Words:
    """A text's words, which of them are marked, and running Karp-Rabin sums over them."""

    def __init__(self, names: np.ndarray):
        self.names, self.marked, self.sums = names, np.zeros(len(names), bool), []
        for modulus, base in _MODULI:
            terms = (names % np.uint64(modulus)).astype(np.int64) * _powers(base, len(names), modulus) % modulus
            sums = np.concatenate([[0], np.cumsum(terms)]) % modulus
            self.sums.append((modulus, sums, _powers(pow(base, -1, modulus), len(names) + 1, modulus)))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``length`` words without a marked one."""
        covered = np.concatenate([[0], np.cumsum(self.marked)])
        free = np.flatnonzero(covered[length:] == covered[:-length])
        one, two = ((sums[free + length] - sums[free]) % modulus * inverse[free] % modulus for modulus, sums, inverse in self.sums)
        return free, one << 31 | two


def tile(text: np.ndarray, test: np.ndarray, min_match: int) -> np.ndarray:
    """Which words of ``test`` the longest common, non-overlapping runs cover."""
    ours, theirs = _Words(text), _Words(test)

    def common(length: int) -> list[tuple[int, int]]:
        """Runs that both have. Equal hashes are checked, so every length found can be marked."""
        (at, hashes), (test_at, test_hashes) = ours.runs(length), theirs.runs(length)
        _, i, j = np.intersect1d(hashes, test_hashes, return_indices=True)
        return [(a, b) for a, b in zip(at[i].tolist(), test_at[j].tolist()) if np.array_equal(text[a:a + length], test[b:b + length])]

    longest = min(len(text), len(test))
    while longest >= min_match:
        low, high, runs = min_match, longest, common(min_match)
        if not runs:
            break
        while low < high:
            middle = (low + high + 1) // 2
            if found := common(middle):
                low, runs = middle, found
            else:
                high = middle - 1
        longest = low
        for i, j in sorted(runs, key=lambda run: run[1]):
            if not (ours.marked[i:i + longest].any() or theirs.marked[j:j + longest].any()):
                ours.marked[i:i + longest] = theirs.marked[j:j + longest] = True
    return theirs.marked


def _whole_runs(first: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The text in which each run of ``width`` words starts, and whether it ends there too."""
    text = np.searchsorted(first, at, side="right") - 1
    return text, at + width <= first[text + 1]


def item_runs(tests: DataFrame, min_match: int) -> DataFrame:
    """``run``, ``item``, its place ``at`` and the item's ``n_words``, for every run of
    ``min_match`` words in a table of items and their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            names, first = _names(batch.column(1).to_pylist())
            runs = window_names(names, min_match)
            at = np.arange(len(runs))
            item, whole = _whole_runs(first, at, min_match)
            at, item = at[whole], item[whole]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[whole].view(np.int64)), batch.column(0).take(pa.array(item)),
                 pa.array(at - first[item]), pa.array(np.diff(first)[item])], ["run", "item", "at", "n_words"])

    return tests.mapInArrow(run, "run long, item long, at long, n_words long")


class RunBitmap:
    """A Bloom filter of runs: tells which runs can't be in a table, and is wrong about few others."""

    _HASHES = 4

    def __init__(self, runs: DataFrame):
        self.bits = min(MAX_BITMAP, max(15, runs.count().bit_length() + 6))
        low, high = F.col("run").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("run", 32)
        places = F.explode(F.array(*((low + k * high).bitwiseAND((1 << self.bits) - 1) + 1 for k in range(self._HASHES))))
        pieces = runs.select(places.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("piece")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        self.bytes = np.zeros((1 << self.bits - 15, 4096), np.uint8)
        for piece, bits in pieces.collect():  # together no larger than the bitmap
            self.bytes[piece - 1] = np.frombuffer(bits, np.uint8)
        self.bytes = self.bytes.reshape(-1)

    def find(self, runs: np.ndarray) -> np.ndarray:
        """Positions of the runs that the table may have."""
        at = np.arange(len(runs))
        for k in range(self._HASHES):
            own = runs[at]
            place = (own & np.uint64(0xFFFFFFFF)) + np.uint64(k) * (own >> np.uint64(32)) & np.uint64((1 << self.bits) - 1)
            at = at[self.bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
        return at


def _with_runs(docs: DataFrame, wanted: RunBitmap, min_match: int) -> DataFrame:
    """The rows that may share a run with the table behind ``wanted``, numbered, with those runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in by_size(batches, 1):
            names, first = _names(batch.column(1).to_pylist())
            runs = window_names(names, min_match)
            at = wanted.find(runs)
            row, whole = _whole_runs(first, at, min_match)
            found = np.unique(np.stack([row[whole], runs[at[whole]].view(np.int64)], axis=1), axis=0)
            rows, counts = np.unique(found[:, 0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number + rows), *(batch.column(c).take(pa.array(rows)) for c in (0, 1)), list_array(found[:, 1], counts)],
                ["row", "doc_id", "text", "runs"])
            number += batch.num_rows

    return docs.mapInArrow(run, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, runs array<long>")


def contaminated(docs: DataFrame, tests: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 test_id_column: str = "item_id", test_text_column: str = "text",
                 min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_matched`` and ``coverage`` of every pair of a document and a
    benchmark item of whose words at least ``min_coverage`` lie in common runs.

    Items of fewer than ``min_match`` words can't be found; null texts have no words.
    Repeated rows of either table give repeated pairs.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    # Written first, rows keep the numbers by which their runs find them again.
    items = stored(tests.select(F.monotonically_increasing_id().alias("item"), F.col(test_text_column).alias("test"),
                                F.col(test_id_column).alias("item_id")), "benchmark-items")
    runs = stored(item_runs(items.select("item", "test"), min_match), "benchmark-runs")
    found = stored(_with_runs(docs, RunBitmap(runs), min_match), "documents-with-runs")

    places = F.sort_array(F.collect_set("at"))  # no more than the item has words
    shared = found.select("row", F.explode("runs").alias("run")).join(runs, "run").groupBy("row", "item", "n_words").agg(places.alias("places"))
    covered = F.aggregate(F.transform("places", lambda at, k: F.least(F.lit(min_match), F.coalesce(F.get("places", k + 1) - at, F.lit(min_match)))),
                          F.lit(0).cast("long"), lambda total, words: total + words)
    pairs = shared.where(covered >= min_coverage * F.col("n_words")).select("row", "item")
    pairs = pairs.join(found.drop("runs"), "row").join(items, "item").select("doc_id", "text", "item_id", "test")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            (names, first), (test_names, test_first) = (_names(batch.column(c).to_pylist()) for c in (1, 3))
            bounds = zip(first[:-1], first[1:], test_first[:-1], test_first[1:])
            matched = np.array([tile(names[a:b], test_names[c:d], min_match).sum() for a, b, c, d in bounds], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(matched), pa.array(matched / np.diff(test_first))],
                ["doc_id", "item_id", "n_matched", "coverage"])

    doc_type, item_type = (pairs.schema[name].dataType.simpleString() for name in ("doc_id", "item_id"))
    tiled = pairs.mapInArrow(compare, f"doc_id {doc_type}, item_id {item_type}, n_matched long, coverage double")
    return tiled.where(F.col("coverage") >= min_coverage)


def without_tests(docs: DataFrame, tests: DataFrame, text_column: str = "text", min_match: int = MIN_MATCH,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows that hold no benchmark item, with all their columns. Each row is judged by its own
    text, whether or not it has an id or shares it with others."""
    key = free_name(docs, "text_digest")
    keyed = docs.withColumn(key, F.md5(text_column))
    found = contaminated(keyed, tests, key, text_column, min_match=min_match, min_coverage=min_coverage)
    # Written first, the digests have a known size, by which Spark decides how to join them.
    found = stored(found.select(F.col("doc_id").alias(key)).distinct(), "contaminated")
    return keyed.join(found, key, "left_anti").drop(key)


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds benchmark passages, with the items and the largest share
    of one that it covers."""
    pairs = contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return pairs.groupBy("doc_id").agg(
        F.max("coverage").alias("coverage"),
        F.array_join(F.array_sort(F.collect_set(F.col("item_id").cast("string"))), ",").alias("items"))
