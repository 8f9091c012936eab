"""Byte-pair encoding and decoding by segment trees over pair ranks.

The adjacent symbol pairs of a word are the leaves of a segment tree that keeps the least
(rank, position) of each span, so its root is the leftmost pair of lowest rank: the merge
to do next. A merge changes three leaves and the nodes above them. The pieces of words that
are new to a task are worked on together, one array row for each piece's tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.batches import by_size, list_array
from tableworks.llm.vocabulary import WordEncoder, cut, tokenizer_file
from tableworks.tables import read_table

_NO_PAIR = np.iinfo(np.int64).max
#: Tree leaves handled at once.
_LEAVES = 1 << 19
#: Letters from which a piece is merged by itself.
_LONG = 256


class MergeTable:
    """Ranks and results of a vocabulary's merges, looked up for many pairs at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs] + [_NO_PAIR], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.by_pair = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        letters = {ord(t): i for t, i in vocabulary.items() if len(t) == 1}
        self.inner = np.full(max(letters) + 1, -1, np.int64)
        self.last = self.inner.copy()
        for letter, i in letters.items():
            self.inner[letter] = i
            self.last[letter] = vocabulary[chr(letter) + suffix]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; ``_NO_PAIR`` if it has none or a side is missing."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.order[at], _NO_PAIR)


def _merge(symbols: np.ndarray, table: MergeTable) -> np.ndarray:
    """Merge each row of symbol ids as far as possible; -1 fills free places."""
    rows, width = symbols.shape
    shift = width.bit_length() - 1
    # A last column of no symbol stands before the first and after the last one.
    symbols = np.concatenate([symbols, np.full((rows, 1), -1)], axis=1)
    after = np.tile(np.arange(1, width + 2), (rows, 1))
    before = np.tile(np.concatenate([[width], np.arange(width)]), (rows, 1))

    def leaves(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        ranks = table.ranks(left, right)
        return np.where(ranks == _NO_PAIR, _NO_PAIR, (ranks & 0xFFFFFFFF) << shift | at)

    tree = np.full((rows, 2 * width), _NO_PAIR)
    tree[:, width:] = leaves(symbols[:, :-1], symbols[:, 1:], np.arange(width))
    level = width
    while level > 1:
        level //= 2
        tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
    live = np.arange(rows)
    while True:
        root = tree[live, 1]
        live, root = live[root < _NO_PAIR], root[root < _NO_PAIR]
        if not len(live):
            return symbols[:, :-1]
        at = root & (width - 1)
        gone = after[live, at]
        following = after[live, gone]
        symbols[live, at] = table.merged[root >> shift]
        symbols[live, gone] = -1
        after[live, at] = following
        before[live, following] = at
        previous = before[live, at]
        previous = np.where(previous == width, at, previous)
        tree[live, width + gone] = _NO_PAIR
        for place in (previous, at):
            tree[live, width + place] = leaves(symbols[live, place], symbols[live, after[live, place]], place)
        changed, owner = np.concatenate([gone, previous, at]) + width, np.tile(live, 3)
        for _ in range(shift):
            changed >>= 1
            tree[owner, changed] = np.minimum(tree[owner, 2 * changed], tree[owner, 2 * changed + 1])


def _merge_long(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the symbols of one long piece; its tree is worth plain lists, as each merge touches few nodes."""
    count = len(symbols)
    shift = count.bit_length()
    width = 1 << shift
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    none = int(_NO_PAIR)

    def leaf(at: int) -> int:
        pair = merges.get((symbols[at], symbols[after[at]])) if after[at] < count else None
        return none if pair is None else pair[0] << shift | at

    tree = [none] * width + [leaf(at) for at in range(count)] + [none] * (width - count)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != none:
        at = tree[1] & (width - 1)
        gone = after[at]
        symbols[at] = merges[symbols[at], symbols[gone]][1]
        symbols[gone] = -1
        after[at] = after[gone]
        if after[at] < count:
            before[after[at]] = at
        for place, value in ((gone, none), (at, leaf(at)), *([(before[at], leaf(before[at]))] if before[at] >= 0 else [])):
            node = place + width
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least
    return [symbol for symbol in symbols if symbol >= 0]


def encode_pieces(pieces: list[str], table: MergeTable) -> list[bytes]:
    """The token ids of each piece, a non-empty string in the vocabulary's alphabet."""
    lengths = np.array([len(p) for p in pieces], np.int64)
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
    found = [b""] * len(pieces)
    for width in np.unique(widths).tolist():
        group = np.flatnonzero(widths == width)
        step = max(1, _LEAVES // width)
        for part in (group[k:k + step] for k in range(0, len(group), step)):
            letters = np.frombuffer("".join(pieces[i] for i in part).encode("utf-32-le"), "<u4")
            ends = np.cumsum(lengths[part])
            ids = table.inner[letters]
            ids[ends - 1] = table.last[letters[ends - 1]]
            if width > _LONG:
                for i, own in zip(part.tolist(), np.split(ids, ends[:-1])):
                    found[i] = np.array(_merge_long(own.tolist(), table.by_pair), "<i4").tobytes()
                continue
            symbols = np.full((len(part), width), -1)
            symbols[np.arange(width) < lengths[part, None]] = ids
            symbols = _merge(symbols, table)
            kept = symbols >= 0
            for i, own in zip(part.tolist(), cut(symbols[kept], kept.sum(axis=1))):
                found[i] = own
    return found


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer given as its file's content, one for each worker."""
    model = json.loads(definition)["model"]
    table = MergeTable(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
    return WordEncoder(definition, lambda pieces: encode_pieces(pieces, table))


def encode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every row; a null or empty text has no ids."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in by_size(batches, 1):
            ids, lengths = encoder.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(ids, lengths)], ["doc_id", "ids"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text`` to rows of ``doc_id`` and ``ids``: the tokens joined by one space, as the
    tokenizers library decodes a vocabulary whose definition names no decoder."""
    vocabulary = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    if vocabulary["decoder"] is not None:
        raise ValueError("only tokenizers without a decoder of their own are supported")
    names = {i: t for t, i in vocabulary["model"]["vocab"].items()} | {
        t["id"]: t["content"] for t in vocabulary["added_tokens"]}
    spelled = [names.get(i) for i in range(max(names) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                text = [" ".join(map(spelled.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else None
                        for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text, pa.string())], ["doc_id", "ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def tokenized_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file()
    return decode(encode(read_table(spark, folder, "documents"), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
