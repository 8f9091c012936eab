"""State tables kept up to date from a stream, split so that a batch rewrites only what it touches.

Every row of a state belongs to a numbered part, given by its key or its time. A micro-batch
is merged with the parts that its rows fall in, and only those are written again, in a
folder ``v=<batch id>/part=<number>``; the newest complete folder of each part counts. A
version is complete once its ``_SUCCESS`` marker exists. A batch replayed after a failure
starts from the parts as they were before it and replaces its own version, so replays change
nothing. State lives in files under a shared folder, never in the driver, which only keeps
the list of parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.latest import pick_per_key
from tableworks.session import hadoop_path
from tableworks.streaming.files import run_available

_VERSION, PART = "v=", "part"
#: Parts of a state that is split by the hash of its keys.
KEY_PARTS = 64
#: Files that the rows of a part are dealt to, so that no task has to write a large part alone.
PART_FILES = 4

Merge = Callable[[DataFrame], DataFrame]


def _subfolders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    fs, root = hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix))


def _version_path(state: str, version: int) -> str:
    return f"{state}/{_VERSION}{version:012d}"


def _part_folders(spark: SparkSession, state: str, before: int | None = None) -> dict[int, list[int]]:
    """The complete versions of every part, oldest first (only versions below ``before``)."""
    found: dict[int, list[int]] = {}
    for version in _subfolders(spark, state, _VERSION):
        fs, marker = hadoop_path(spark, f"{_version_path(state, version)}/_SUCCESS")
        if (before is None or version < before) and fs.exists(marker):
            for part in _subfolders(spark, _version_path(state, version), f"{PART}="):
                found.setdefault(part, []).append(version)
    return found


def _read_parts(spark: SparkSession, state: str, parts: dict[int, list[int]]) -> DataFrame | None:
    paths = [f"{_version_path(state, versions[-1])}/{PART}={part}" for part, versions in parts.items()]
    return spark.read.parquet(*paths) if paths else None


def read_state(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    """The rows of a state table (only as of versions below ``before``); None if it has none."""
    return _read_parts(spark, state, _part_folders(spark, state, before))


def read_state_or_empty(spark: SparkSession, state: str, schema) -> DataFrame:
    """The rows of a state table, or an empty table of ``schema`` if it has none."""
    current = read_state(spark, state)
    return current if current is not None else spark.createDataFrame([], schema)


def merge_batch(batch: DataFrame, batch_id: int, state: str, part: Column, merge: Merge) -> DataFrame:
    """Merge one batch into the parts of ``state`` that it touches, as version ``batch_id``.

    ``merge`` turns the old and new rows of these parts into their new rows; it must be able
    to take its own output again and keep the columns that ``part`` reads. Returns the
    touched parts as written, with their numbers.
    """
    spark = batch.sparkSession
    touched = {row[0] for row in batch.select(part).distinct().collect()}  # no more than there are parts
    known = {p: v for p, v in _part_folders(spark, state, batch_id).items() if p in touched}
    rows, current = merge(batch), _read_parts(spark, state, known)
    if current is not None:
        rows = merge(current.unionByName(rows))
    path = _version_path(state, batch_id)
    dealt = F.pmod(F.xxhash64(*(f"`{c}`" for c in rows.columns)), F.lit(PART_FILES))
    rows.withColumn(PART, part).repartition(PART, dealt).write.mode("overwrite").partitionBy(PART).parquet(path)
    return spark.read.schema(rows.schema.add(PART, "long")).parquet(path)


def _drop_replaced(spark: SparkSession, state: str, batch_id: int, own: set[int]) -> None:
    """Delete folders of parts that a committed batch has replaced, if this run wrote them."""
    for part, versions in _part_folders(spark, state, batch_id).items():
        for version in own.intersection(versions[:-1]):
            fs, old = hadoop_path(spark, f"{_version_path(state, version)}/{PART}={part}")
            fs.delete(old, True)


def merge_stream(stream: DataFrame, state: str, checkpoint: str, part: Column, merge: Merge,
                 summarise: Merge | None = None, timeout_s: int | None = None):
    """Keep a state table over everything that a stream has emitted, resuming from ``checkpoint``.

    With ``summarise``, ``state`` has two tables: ``rows``, and ``summary``, which is made anew
    for touched parts only. It gets their rows with the column ``part`` and must keep it.
    """
    rows, own = state if summarise is None else f"{state}/rows", set()

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # All batches before this one are committed, and a replay goes no further back.
        _drop_replaced(spark, rows, batch_id, own)
        written = merge_batch(batch, batch_id, rows, part, merge)
        if summarise is not None:
            _drop_replaced(spark, f"{state}/summary", batch_id, own)
            summarise(written).repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(_version_path(f"{state}/summary", batch_id))
        own.add(batch_id)

    return run_available(stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), None, timeout_s)


def _by_key(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_PARTS))


def upsert_batch(batch: DataFrame, batch_id: int, state: str, keys: list[str],
                 order: list[Column | str], latest: bool = True) -> None:
    """Merges one batch into a state of one row per key as version ``batch_id``."""
    merge_batch(batch, batch_id, state, _by_key(keys), lambda rows: pick_per_key(rows, keys, order, latest))


def upsert_stream(stream: DataFrame, state: str, checkpoint: str, keys: list[str],
                  order: list[Column | str], latest: bool = True,
                  timeout_s: int | None = None):
    """Keeps ``state`` equal to one row per key over everything the stream has emitted:
    the row with the greatest (``latest``) or least ``order`` tuple."""
    return merge_stream(stream, state, checkpoint, _by_key(keys), lambda rows: pick_per_key(rows, keys, order, latest),
                        timeout_s=timeout_s)
