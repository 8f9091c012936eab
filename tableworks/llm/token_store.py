"""Token-id files with random access, as directly addressable codes.

Each id is cut into chunks of eight bits. The lowest chunks of all ids lie in a row; a
bitmap tells which ids go on, and their next chunks follow in the next level. A directory
of bit counts finds an id's place in the next level, so any token is read without decoding
those before it. The blocks of ids are rows of Parquet files, which Spark writes and
commits whole, so a lost executor leaves no half-written store.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableworks.llm.batches import by_size, list_array
from tableworks.llm.vocabulary import WordEncoder, cut, tokenizer_file
from tableworks.session import fresh_folder
from tableworks.tables import read_table

#: Bits between two entries of the rank directory.
_RANK_STEP = 512
_LEVEL_TYPE = pa.list_(pa.struct([(name, pa.binary()) for name in ("chunks", "more", "ranks")]))
_BLOCK = ("part int, block int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids: chunks, continuation bitmap and rank directory."""
    levels = []
    rest = ids.astype(np.uint32)
    while not levels or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.bitwise_count(np.pad(bits, (0, -len(bits) % (_RANK_STEP // 8)))).reshape(-1, _RANK_STEP // 8)
        ranks = np.concatenate([[0], np.cumsum(counts.sum(axis=1, dtype=np.uint32))]).astype("<u4")
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a packed sequence, as unsigned 32-bit integers."""
    ids = np.frombuffer(levels[0]["chunks"], np.uint8).astype("<u4")
    places = np.arange(len(ids))
    for depth, level in enumerate(levels[:-1]):
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(places), bitorder="little")
        places = places[more.astype(bool)]
        ids[places] |= np.frombuffer(levels[depth + 1]["chunks"], np.uint8).astype("<u4") << np.uint32(8 * (depth + 1))
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """One id of a packed sequence, reading a few bytes of each level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        if not level["more"][position // 8] >> (position % 8) & 1:
            break
        first = position // _RANK_STEP
        bits = int.from_bytes(level["more"][first * _RANK_STEP // 8:position // 8 + 1], "little")
        bits &= (1 << (position - first * _RANK_STEP)) - 1
        position = int.from_bytes(level["ranks"][4 * first:4 * first + 4], "little") + bits.bit_count()
    return value


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    model = Tokenizer.from_str(definition).model

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        found = [[token.id for token in model.tokenize(piece)] for piece in pieces]
        return cut(np.fromiter(chain.from_iterable(found), np.int64), np.array([len(ids) for ids in found], np.int64))

    return WordEncoder(definition, encode_pieces)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and store the ids in ascending document order.

    A null or empty text has the end id alone; rows that share a document id are ordered by
    text, and those without one come first. The tokenizer must drop white space.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(definition), TaskContext.get().partitionId(), 0
        for block, batch in enumerate(by_size(batches, 1)):
            ids, lengths = encoder.encode(batch.column(1).to_pylist())
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            doc_ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([start], pa.int64()),
                pa.array([len(ids)], pa.int64()), doc_ids,
                list_array(lengths + 1, [batch.num_rows]), pa.array([pack(ids)], _LEVEL_TYPE),
            ], ["part", "block", "start", "n_tokens", "doc_ids", "lengths", "levels"])
            start += len(ids)

    # The beginnings of texts deal out rows that share an id, or have none, over several tasks.
    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).repartitionByRange(
        "doc_id", F.substring("text", 1, 32)).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _BLOCK).write.parquet(path)


def _ids_before(blocks: DataFrame) -> tuple[dict[int, int], int]:
    """The number of ids stored before each part, and of all: one number for each task that wrote the store."""
    before, total = {}, 0
    for part, size in sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect()):
        before[part], total = total, total + size
    return before, total


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The id at one position of the whole store. Only the block that holds it is read, and not decoded."""
    blocks = spark.read.parquet(path)
    before, total = _ids_before(blocks)
    if not 0 <= position < total:
        raise IndexError(f"position {position} lies outside the {total} stored ids")
    part = max(part for part, ids in before.items() if ids <= position)
    place = position - before[part]
    start, levels = blocks.where((F.col("part") == part) & (F.col("start") <= place) & (F.col("start") + F.col("n_tokens") > place)
                                 ).select("start", "levels").first()
    return token_at(levels, place - start)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_bytes``
    (the ids as little-endian unsigned 32-bit integers) of every stored document.

    The driver gathers one number for each task that wrote the store.
    """
    blocks = spark.read.parquet(path)
    before, _ = _ids_before(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, lengths, levels = (column[row] for column in batch.columns)
                ids, lengths = unpack(levels.as_py()), lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                data = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(before[part.as_py()] + start.as_py() + ends - lengths), pa.array(lengths), data],
                    ["doc_id", "start", "n_tokens", "token_bytes"])

    return blocks.select("part", "start", "doc_ids", "lengths", "levels").mapInArrow(
        run, "doc_id long, start long, n_tokens long, token_bytes binary")


def stored_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's token ids, then read back where each lies and its checksum."""
    path = fresh_folder(spark, "token-store")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))
