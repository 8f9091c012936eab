"""File streams: new files in a folder become micro-batches appended to a table.

Progress lives in the checkpoint folder: the offsets of a batch are logged before it runs
and committed after its output is, so a stopped or failed job restarted with the same
checkpoint takes every file exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tableworks.session import hadoop_path
from tableworks.sources.catalog import check_format


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json",
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A stream of the records of files arriving in ``path``, with a declared schema.

    ``max_files_per_trigger`` caps how many new files each micro-batch admits. Declared
    non-null fields are not enforced by file sources, so nulls pass through.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def run_available(writer: DataStreamWriter, path: str | None = None,
                  timeout_s: int | None = None) -> StreamingQuery:
    """Runs a stream over everything available now, in as many batches as its rate
    limits ask, and waits for it to finish, however long that takes. A stream still running
    at a given timeout is stopped and reported; a failed stream re-raises its error."""
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish within {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.id} failed: {error}")
    return query


def ingest_files(spark: SparkSession, landing: str, schema: T.StructType, target: str,
                 checkpoint: str, max_files_per_trigger: int | None = 1, fmt: str = "json",
                 table_format: str = "parquet", columns: list[str] | None = None,
                 timeout_s: int | None = None) -> StreamingQuery:
    """Appends the records of every file landed in ``landing`` to the table at ``target``.

    The default admits one file per micro-batch. Restarting with the same ``checkpoint``
    resumes after the last committed batch, neither losing nor repeating a file. Landing
    folders laid out as ``key=value`` sub-folders add ``key`` as a column; ``columns``
    chooses what reaches the table.
    """
    table_format = check_format(spark, table_format)
    stream = file_stream(spark, landing, schema, fmt, max_files_per_trigger)
    if columns is not None:
        stream = stream.select(*columns)
    writer = (stream.writeStream.format(table_format).outputMode("append")
              .option("checkpointLocation", checkpoint))
    return run_available(writer, target, timeout_s)


_CHECKPOINT_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_RENAMING_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
#: File systems whose renames are atomic, so that progress logs can be written by renaming.
_ATOMIC_RENAME = ("file", "hdfs", "viewfs")


@contextmanager
def quick_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Let streams started inside write their progress logs through the plain file system
    interface, which is much quicker where the default one starts a shell for each file."""
    fs, _ = hadoop_path(spark, checkpoint)
    before = spark.conf.get(_CHECKPOINT_MANAGER, None)
    if before is None and fs.getUri().getScheme() in _ATOMIC_RENAME:
        spark.conf.set(_CHECKPOINT_MANAGER, _RENAMING_MANAGER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CHECKPOINT_MANAGER)


def ingest_lanes(spark: SparkSession, landing: str, lanes: int, schema: T.StructType, target: str,
                 checkpoint: str, **options) -> None:
    """Ingest ``landing``'s sub-folders ``lane=0``, ``lane=1``, ... side by side.

    A stream that takes one file per batch spends most of its time on starting and
    committing batches; several of them share that time. Each lane has its own checkpoint
    and its own sub-folder of ``target``, so restarts resume every lane by itself. The
    other arguments are those of :func:`ingest_files`.
    """
    with quick_checkpoints(spark, checkpoint), ThreadPoolExecutor(lanes) as pool:
        runs = [pool.submit(ingest_files, spark, f"{landing}/lane={k}", schema, f"{target}/lane={k}",
                            f"{checkpoint}/lane={k}", **options) for k in range(lanes)]
        for run in runs:
            run.result()


def read_lanes(spark: SparkSession, target: str, lanes: int, table_format: str = "parquet") -> DataFrame:
    """The rows that all lanes committed."""
    return reduce(DataFrame.unionByName, [read_stream_table(spark, f"{target}/lane={k}", table_format) for k in range(lanes)])


def read_stream_table(spark: SparkSession, target: str, table_format: str = "parquet") -> DataFrame:
    """The rows a file-sink stream committed to ``target``.

    The sink's own log names the committed files, so files of a batch that failed
    half-way are never read.
    """
    return spark.read.format(table_format).load(target)
