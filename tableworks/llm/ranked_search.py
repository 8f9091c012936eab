"""Ranked lexical search: the best documents for each of many queries, by term weights.

Documents are cut down to the terms that some query has. Those left with the same term
counts and the same length measure score alike for every query, so each such class is
scored once, and only the classes that win are expanded to their documents. Boilerplate and
copies, of which a crawl has millions, thus cost one class each.

Queries go to the tasks in blocks of bounded size; each block passes over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tableworks.llm.batches import by_size, stored, text_blocks
from tableworks.tables import read_table

#: Documents returned for each query.
TOP = 10
#: Characters of query text that are sent to every task at once.
BLOCK_CHARS = 4 << 20
#: Scores held at once by a task.
_SCORES = 1 << 22

#: Letters, digits and all bytes beyond ASCII make terms, A-Z in lower case; the rest parts them.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class _Queries:
    """The terms of a block of queries, and which queries have each term."""

    def __init__(self, texts: dict[object, set[bytes]]):
        self.ids = list(texts)
        self.numbers = {term: k for k, term in enumerate(sorted(set(chain.from_iterable(texts.values()))))}
        pairs = sorted((self.numbers[term], q) for q, own in enumerate(texts.values()) for term in own)
        self.query = np.array([q for _, q in pairs], np.int64)
        self.first = np.searchsorted([t for t, _ in pairs], np.arange(len(self.numbers) + 1))

    def bags(self, batch: pa.RecordBatch) -> tuple[list[int], list[bytes]]:
        """Each text's number of terms, and its counts of query terms as pairs of 32-bit integers."""
        counts, found, rows = [], [], []
        for text in batch.column(1).to_pylist():
            own = terms(text)
            known = [k for k in map(self.numbers.get, own) if k is not None]
            counts.append(len(own))
            found.append(np.array(known, np.int64))
            rows.append(len(known))
        keys = np.repeat(np.arange(len(rows)), rows) << 32 | np.concatenate(found)
        keys, times = np.unique(keys, return_counts=True)
        pairs = np.stack([keys & 0xFFFFFFFF, times], axis=1).astype("<i4").tobytes()
        ends = np.searchsorted(keys >> 32, np.arange(len(rows) + 1)) * 8
        return counts, [pairs[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every entry of a column of bags."""
    sizes = pc.binary_length(bags).to_numpy() // 8
    pairs = np.frombuffer(b"".join(bags.to_pylist()), "<i4").astype(np.int64).reshape(-1, 2)
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def _best(scores: np.ndarray, least: np.ndarray, order: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, query and score of the ``top`` best rows of each query; ties go by ``order``.

    Raises ``least``, the score that a row must have to be among a query's best so far.
    """
    row, query = np.nonzero(scores >= least)
    score = scores[row, query]
    sorted_by = np.lexsort((order[row], -score, query))
    row, query, score = row[sorted_by], query[sorted_by], score[sorted_by]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    full = place == top - 1
    least[query[full]] = score[full]
    kept = place < top
    return row[kept], query[kept], score[kept]


def _weights(found: DataFrame, documents: int, terms: int) -> np.ndarray:
    """The weight of each query term, from the number of documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(terms, np.int64)
        for batch in batches:
            row, term, _ = _pairs(batch.column(0))
            np.add.at(holders, term, batch.column(1).to_numpy()[row])
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holders[held])], ["term", "documents"])

    holders = np.zeros(terms, np.int64)
    # One number for each term of the block.
    for term, number in found.select("bag", "documents").mapInArrow(
            count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        holders[term] = number
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


def _search_block(docs: DataFrame, queries: _Queries, id_type: str, id_arrow: pa.DataType, top: int) -> DataFrame | None:
    def make_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            counts, bags = queries.bags(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(bags, pa.binary())],
                                             ["doc_id", "n_terms", "bag"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    bags = stored(docs.mapInArrow(make_bags, f"doc_id {doc_type}, n_terms long, bag binary"), "search-bags")
    documents, total = bags.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not documents:
        return None
    # Decimals, as the product can exceed 64 bits.
    bags = bags.where("length(bag) > 0").select(
        "doc_id", "bag", F.expr(f"10 + cast(n_terms as decimal(19, 0)) * {90 * documents}BD div {total}BD").alias("m"))
    classes = stored(bags.groupBy("bag", "m").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("documents")), "search-classes")
    weights = _weights(classes, documents, len(queries.numbers))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(queries.ids)
        least = np.ones(width, np.int64)
        step = max(1, _SCORES // width)
        for batch in (b.slice(k, step) for b in batches for k in range(0, b.num_rows, step)):
            row, term, times = _pairs(batch.column(0))
            parts = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * batch.column(1).to_numpy()[row]))
            holders = queries.first[term + 1] - queries.first[term]
            entry = np.repeat(np.arange(len(term)), holders)
            at = np.arange(len(entry)) - np.repeat(np.cumsum(holders) - holders, holders) + queries.first[term][entry]
            scores = np.zeros(batch.num_rows * width, np.int64)
            np.add.at(scores, row[entry] * width + queries.query[at], parts[entry])
            order = np.empty(batch.num_rows, np.int64)
            order[pc.sort_indices(batch.column(2)).to_numpy()] = np.arange(batch.num_rows)
            row, query, score = _best(scores.reshape(-1, width), least, order, top)
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([queries.ids[q] for q in query.tolist()], id_arrow), pa.array(score), batch.column(2).take(row),
                 batch.column(0).take(row), batch.column(1).take(row)], ["item_id", "score", "first_id", "bag", "m"])

    def ranked(rows: DataFrame, by: list[str], *order) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)

    # A query's best documents lie in as many best classes: each class before a document's own has one before it.
    best = classes.select("bag", "m", "first_id").mapInArrow(
        score, f"item_id {id_type}, score long, first_id {doc_type}, bag binary, m long")
    best = stored(ranked(best, ["item_id"], F.desc("score"), F.asc_nulls_last("first_id")).drop("rank"), "search-best")
    members = ranked(bags.join(best.select("bag", "m").distinct(), ["bag", "m"], "left_semi"), ["bag", "m"], F.asc_nulls_last("doc_id"))
    return ranked(best.join(members.drop("rank"), ["bag", "m"]), ["item_id"], F.desc("score"), F.asc_nulls_last("doc_id")).select(
        "item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           query_id_column: str = "item_id", query_text_column: str = "text", top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents of each query.

    A document's score sums, over the query's distinct terms, a weight that falls with the
    number of documents having the term, times a share that grows with its count there and
    falls with the document's length. Only scores above 0 count; equal ones are ranked by id,
    with null ids last. Query rows that share an id are one query; repeated documents each
    count; null texts have no terms.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    queries = queries.select(F.col(query_id_column).alias("item_id"), F.col(query_text_column).alias("text"))
    id_type, found = queries.schema["item_id"].dataType, []
    for rows in text_blocks(queries, BLOCK_CHARS):
        texts: dict[object, set[bytes]] = {}
        for item, text in rows:
            texts.setdefault(item, set()).update(terms(text))
        if any(texts.values()):
            block = _search_block(docs, _Queries(texts), id_type.simpleString(), to_arrow_type(id_type), top)
            if block is not None:
                found.append(stored(block, "search-found"))
    if not found:
        doc_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id {doc_type}, score long")
    return reduce(DataFrame.unionByName, found)


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
