"""Following a table as a stream, and printing its new rows to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tableworks.sources.catalog import check_format
from tableworks.streaming.files import run_available

PROGRESS_SCHEMA = "batch_id bigint, num_input_rows bigint"


def table_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 fmt: str = "parquet", tolerate_rewrites: bool = True,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: str | None = None) -> DataFrame:
    """A stream of a table's existing rows followed by every row appended later.

    For Delta tables ``tolerate_rewrites`` sets ``ignoreChanges`` so that rewritten files
    do not stop the stream (their rows may come again). A Parquet folder source already
    treats a rewritten file as a new file and carries on. The two rate limits bound how
    much one micro-batch admits (bytes apply to Delta sources).
    """
    fmt = check_format(spark, fmt)
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None and fmt == "delta":
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if fmt == "delta" and tolerate_rewrites:
        reader = reader.option("ignoreChanges", "true")
    if schema is not None and fmt != "delta":
        reader = reader.schema(schema)
    return reader.load(path)


def _follower(spark: SparkSession, source: str, checkpoint: str, schema: T.StructType | None, fmt: str,
              sink_format: str) -> DataStreamWriter:
    sink_format = check_format(spark, sink_format)
    return (table_stream(spark, source, schema, fmt).writeStream.format(sink_format).outputMode("append")
            .option("checkpointLocation", checkpoint))


def follow_table(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 schema: T.StructType | None = None, fmt: str = "parquet",
                 sink_format: str = "parquet", timeout_s: int | None = None) -> StreamingQuery:
    """Appends every row the source table emits to ``sink``, resuming from ``checkpoint``."""
    return run_available(_follower(spark, source, checkpoint, schema, fmt, sink_format), sink, timeout_s)


def keep_following(spark: SparkSession, source: str, sink: str, checkpoint: str, schema: T.StructType | None = None,
                   fmt: str = "parquet", sink_format: str = "parquet") -> StreamingQuery:
    """The same, but goes on with rows appended later until the returned query is stopped."""
    return _follower(spark, source, checkpoint, schema, fmt, sink_format).start(sink)


def console_monitor(spark: SparkSession, source: str, checkpoint: str,
                    schema: T.StructType | None = None, fmt: str = "parquet",
                    timeout_s: int | None = None) -> DataFrame:
    """Prints every row of each micro-batch of new rows to the console, and returns the row
    count of every batch it ran. The driver holds one partition of a batch at a time."""
    counts = []

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}: {', '.join(batch.columns)}")
        count = 0
        for row in batch.toLocalIterator():
            print(*row, sep=" | ")
            count += 1
        counts.append((batch_id, count))

    writer = table_stream(spark, source, schema, fmt).writeStream.foreachBatch(show)
    run_available(writer.option("checkpointLocation", checkpoint), None, timeout_s)
    return spark.createDataFrame(counts, PROGRESS_SCHEMA)
