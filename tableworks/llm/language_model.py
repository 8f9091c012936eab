"""Scoring texts by a word model: a hashed maximum-entropy model with classes of words.

The probability of a word is that of its class in its context times that of the word in its
class. The most frequent words are classes of their own, the next ones share classes of
about equal weight, and all others, unseen words included, are one class. The class follows
from a softmax over weights that the last word and the one before it, skipping the last,
pick by hash from one table of fixed size.

Word counts cover every training text and grow with it. Only the counts of the most
frequent words go to all tasks; the others meet their words in a join. The weights are
learned in rounds, each over another share of the training texts: every task moves them
along the gradient of its own texts, and the moves are averaged by how often each was made.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.batches import by_size, stored
from tableworks.llm.words import mix
from tableworks.tables import read_table

#: Words whose counts are sent to every task.
FREQUENT_WORDS = 1 << 17
#: Classes of words, and how many of them hold one word.
CLASSES, SINGLE_WORDS = 64, 50
#: Rows of the table of weights.
WEIGHT_ROWS = 1 << 14
ROUNDS = 2
LEARNING_RATE = 0.7
#: Tokens from which one task learns in a round, about; each sends back moves as large as the weights.
TASK_TOKENS = 2_000_000

#: Stands for the end of a text; no word has white space in it.
_END = b"\n"
#: Tokens scored at once, and tokens that share one step of learning.
_TOKENS, _STEP = 512, 128
_PARTS = 16
_COUNTED = 1 << 20


def word_lists(texts: list[str | None]) -> list[list[bytes]]:
    """Each text's words, A-Z in lower case, and the end."""
    return [[*(text or "").encode().lower().split(), _END] for text in texts]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its ``count`` over all rows of a table of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])

        for batch in (piece for batch in batches for piece in by_size([batch], 0)):
            counts.update(chain.from_iterable(word_lists(batch.column(0).to_pylist())))
            if len(counts) > _COUNTED:
                yield rows()
                counts.clear()
        yield rows()

    return docs.mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, in falling order; no more than ``most``.

    A histogram of the counts tells from which one on the words are few enough, so nothing
    else reaches the driver.
    """
    step = F.floor(F.log2("count") * 64)
    found, least = 0, None
    for at, words in sorted(counts.groupBy(step.alias("step")).agg(F.count("*")).collect(), reverse=True):
        found += words
        if found > most:
            break
        least = at
    rows = counts.where(step >= least).collect() if least is not None else []
    return sorted(((bytes(word), count) for word, count in rows), key=lambda row: (-row[1], row[0]))


class Classes:
    """The frequent words with their classes. ``counts`` is in falling order."""

    def __init__(self, words: list[bytes], counts: list[int], tokens: int, distinct: int):
        self.numbers = {word: k for k, word in enumerate(words)}
        weights = np.array(counts, np.float64) + 1
        shared = weights[SINGLE_WORDS:]
        bands = CLASSES - SINGLE_WORDS - 1
        band = np.minimum((np.cumsum(shared) - shared) * bands // max(shared.sum(), 1), bands - 1).astype(np.int64)
        # One more word stands for all that the frequent ones don't cover, another for a text's beginning.
        self.of_word = np.concatenate([np.arange(min(len(words), SINGLE_WORDS)), SINGLE_WORDS + band, [CLASSES - 1]])
        self.all_weights = tokens + distinct + 1
        self.other_weight = self.all_weights - int(weights.sum())
        mass = np.bincount(self.of_word, np.append(weights, self.other_weight), CLASSES)
        with np.errstate(divide="ignore"):
            self.prior = np.log(mass / self.all_weights).astype(np.float32)
        names = np.arange(2 * (len(words) + 2), dtype=np.uint64).reshape(2, -1)
        self.rows = (mix(names + np.uint64(1)) >> np.uint64(65 - WEIGHT_ROWS.bit_length())).astype(np.int64)
        self.log_weight = np.append(np.log10(weights), 0)
        self.in_class = self.log_weight - np.log10(mass[self.of_word])

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of every word of all texts, the weight rows that its context picks, and the texts' ends."""
        other = len(self.numbers)
        words = np.fromiter(map(self.numbers.get, chain.from_iterable(texts), repeat(other)), np.int64)
        ends = np.cumsum([len(text) for text in texts])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        last = np.concatenate([[0], words[:-1]])
        last[starts] = other + 1
        skipped = np.concatenate([[0], last[:-1]])
        skipped[starts] = other + 1
        return words, np.stack([self.rows[0, last], self.rows[1, skipped]]), ends


def class_weights(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The logarithm of every class's weight in each context; a context's weights sum to no fixed value."""
    total, more = np.empty((2, rows.shape[1], len(prior)), np.float32)
    np.take(weights, rows[0], axis=0, out=total, mode="clip")
    for own in rows[1:]:
        total += np.take(weights, own, axis=0, out=more, mode="clip")
    total += prior
    return total


class _Learner:
    """Weights that follow the gradient of a task's texts, in steps that shrink as a row moves."""

    def __init__(self, weights: np.ndarray, prior: np.ndarray):
        self.weights, self.prior = weights.copy(), prior
        self.squares = np.full(len(weights), 1e-2, np.float32)
        self.seen = np.zeros(len(weights), np.int64)

    def learn(self, rows: np.ndarray, classes: np.ndarray) -> None:
        slope = class_weights(self.weights, self.prior, rows)
        np.exp(slope, out=slope)
        slope *= (-1 / slope.sum(axis=1))[:, None]
        slope[np.arange(len(classes)), classes] += 1
        # Tokens share rows; a product with the table of who uses which adds up their slopes.
        own, place = np.unique(rows, return_inverse=True)
        users = np.zeros((len(own), len(classes)), np.float32)
        users[place.reshape(rows.shape), np.arange(len(classes))] = 1
        step = users @ slope
        self.squares[own] += np.einsum("ij,ij->i", step, step)
        step *= (LEARNING_RATE / np.sqrt(self.squares[own]))[:, None]
        self.weights[own] += step
        self.seen[own] += 1


_MOVES = "part int, source int, seen binary, moved binary"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of a part's moves, taken in one by one."""
    seen, moved, key = 0, 0, None
    for batch in batches:
        key = batch.column(0)[0], batch.column(1)[0]
        for own_seen, own_moved in zip(batch.column(2), batch.column(3)):
            seen = seen + np.frombuffer(own_seen.as_py(), np.int64)
            moved = moved + np.frombuffer(own_moved.as_py(), np.float32)
    if key is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()),
             pa.array([seen.tobytes()], pa.binary()), pa.array([moved.tobytes()], pa.binary())], ["part", "source", "seen", "moved"])


def learn_weights(docs: DataFrame, classes: Classes, tokens: int) -> np.ndarray:
    """The class weights in each row of the table of weights. ``docs`` has texts of ``tokens``
    tokens in all, each with its ``share``, the round that it serves."""
    docs = docs.coalesce(tokens // ROUNDS // TASK_TOKENS + 1)
    weights = np.zeros((WEIGHT_ROWS, CLASSES), np.float32)
    for turn in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], before: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            learner = _Learner(before, classes.prior)
            for batch in by_size(batches, 1):
                words, rows, _ = classes.read(word_lists(batch.column(1).to_pylist()))
                for k in range(0, len(words), _STEP):
                    learner.learn(rows[:, k:k + _STEP], classes.of_word[words[k:k + _STEP]])
            moved = (learner.weights - before) * learner.seen[:, None].astype(np.float32)
            source = TaskContext.get().partitionId() % 64
            yield pa.RecordBatch.from_arrays([
                pa.array(range(_PARTS), pa.int32()), pa.array([source] * _PARTS, pa.int32()),
                pa.array([part.tobytes() for part in np.split(learner.seen, _PARTS)], pa.binary()),
                pa.array([part.tobytes() for part in np.split(moved, _PARTS)], pa.binary())], ["part", "source", "seen", "moved"])

        moves = docs.where(F.col("share") == turn).mapInArrow(learn, _MOVES)
        sums = moves.groupBy("part", "source").applyInArrow(_summed, _MOVES).groupBy("part").applyInArrow(_summed, _MOVES)
        parts = sorted((r.part, r.seen, r.moved) for r in sums.collect())  # together as large as the weights
        if parts:
            seen = np.frombuffer(b"".join(p[1] for p in parts), np.int64)[:, None]
            moved = np.frombuffer(b"".join(p[2] for p in parts), np.float32).reshape(weights.shape)
            weights = (weights + moved / np.maximum(seen, 1)).astype(np.float32)
    return weights


def _score_frequent(docs: DataFrame, classes: Classes, weights: np.ndarray) -> DataFrame:
    """What the frequent words and all classes add to each row's scores, and the row's other words."""
    other = len(classes.numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in by_size(batches, 2):
            texts = word_lists(batch.column(2).to_pylist())
            words, rows, ends = classes.read(texts)
            starts = np.concatenate([[0], ends[:-1]])
            model = classes.in_class[words]
            for k in range(0, len(words), _TOKENS):
                own = classes.of_word[words[k:k + _TOKENS]]
                scores = class_weights(weights, classes.prior, rows[:, k:k + _TOKENS])
                chosen = scores[np.arange(len(own)), own]
                model[k:k + _TOKENS] += (chosen - np.log(np.exp(scores, out=scores).sum(axis=1))) / np.log(10)
            spoken = np.flatnonzero(words == other)
            first = np.searchsorted(spoken, [0, *ends])
            others = [texts[k][at] for k, (a, b) in enumerate(zip(first[:-1], first[1:])) for at in (spoken[a:b] - starts[k]).tolist()]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(number, number + batch.num_rows)), batch.column(0), batch.column(1), pa.array(ends - starts),
                pa.array(np.add.reduceat(classes.log_weight[words], starts)), pa.array(np.add.reduceat(model, starts)),
                pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(others, pa.binary())),
            ], ["row", "doc_id", "held_out", "n_tokens", "log_weight", "model", "others"])
            number += batch.num_rows

    return docs.mapInArrow(run, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
                                "log_weight double, model double, others array<binary>")


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    Both scores are the base-10 logarithm of the text's probability, its end included:
    ``base_score`` by word counts alone, with one added to each, ``score`` by the model. Both
    learn from the rows for which ``held_out`` isn't true. A null or empty text is just an
    end; repeated rows each count; without training rows every text has probability 1.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    training = docs.where("not held_out")
    counts = stored(count_words(training.select("text")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(counts, FREQUENT_WORDS)
    classes = Classes([word for word, _ in frequent], [count for _, count in frequent], tokens, distinct)
    shares = training.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).alias("share"), "text")
    rows = stored(_score_frequent(docs, classes, learn_weights(shares, classes, tokens)), "frequent-words")

    others = rows.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("*").alias("n_others"), F.count("count").alias("n_seen"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("other_weight"))
    n_others, weight = (F.coalesce(name, F.lit(0)) for name in ("n_others", "other_weight"))
    return rows.drop("others").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - n_others + F.coalesce("n_seen", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_weight") + weight - F.col("n_tokens") * float(np.log10(classes.all_weights))).alias("base_score"),
        (F.col("model") + weight).alias("score"))


def scored_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a model of six sevenths of them, dealt by a checksum of their ids."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
