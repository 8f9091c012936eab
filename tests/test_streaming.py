from pyspark.sql import types as T

from tableworks.schemas import DEVICE_STATUS_SCHEMA
from tableworks.session import fresh_folder, hadoop_path, list_data_files
from tableworks.streaming.files import ingest_files, read_stream_table
from tableworks.streaming.state import read_state, upsert_stream
from tableworks.streaming.tables import console_monitor, follow_table
from tableworks.tables import streamable_path


def _land(spark, landing, rows):
    spark.createDataFrame(rows, "device string, status string, file string") \
        .repartition("file").write.mode("append").partitionBy("file").json(landing)


def test_ingest_restarts_exactly_once(spark):
    work = fresh_folder(spark, "ingest-test")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    first = [("d1", "online", "f1"), ("d2", None, "f1"), ("d1", " online", "f2")]
    second = [("d3", "ONLINE", "f3"), ("d3", "ONLINE", "f3")]
    cols = ["device", "status", "file"]
    _land(spark, landing, first)
    q1 = ingest_files(spark, landing, DEVICE_STATUS_SCHEMA, table, ckpt, max_files_per_trigger=1, columns=cols)
    assert [p["numInputRows"] for p in q1.recentProgress if p["numInputRows"]] == [2, 1]
    ingest_files(spark, landing, DEVICE_STATUS_SCHEMA, table, ckpt, max_files_per_trigger=1, columns=cols)
    _land(spark, landing, second)
    ingest_files(spark, landing, DEVICE_STATUS_SCHEMA, table, ckpt, max_files_per_trigger=1, columns=cols)
    got = [tuple(r) for r in read_stream_table(spark, table).collect()]
    assert sorted(got, key=repr) == sorted(first + second, key=repr)


def test_follow_table_survives_rewrite(spark):
    work = fresh_folder(spark, "follow-test")
    source, sink, ckpt = f"{work}/source", f"{work}/sink", f"{work}/ckpt"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    spark.createDataFrame([(1, "a"), (2, "b")], schema).coalesce(1).write.parquet(source)
    follow_table(spark, source, sink, ckpt, schema=schema)
    old = list_data_files(spark, source)[0]
    spark.read.parquet(old).write.mode("append").parquet(source)
    fs, path = hadoop_path(spark, old)
    fs.delete(path, False)
    spark.createDataFrame([(3, "c")], schema).write.mode("append").parquet(source)
    follow_table(spark, source, sink, ckpt, schema=schema)
    rows = [tuple(r) for r in read_stream_table(spark, sink).collect()]
    assert set(rows) == {(1, "a"), (2, "b"), (3, "c")} and len(rows) >= 3
    shown = console_monitor(spark, source, f"{work}/console-ckpt", schema=schema).collect()
    assert sum(r.num_input_rows for r in shown) == spark.read.parquet(source).count()


def test_upsert_stream_keeps_latest(spark):
    work = fresh_folder(spark, "upsert-test")
    feed = f"{work}/feed"
    schema = "k string, t int, s string"
    spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z")], schema).write.parquet(feed)
    stream = spark.readStream.schema(spark.read.parquet(feed).schema).parquet(streamable_path(spark, feed))
    upsert_stream(stream, f"{work}/state", f"{work}/ckpt", ["k"], ["t"])
    spark.createDataFrame([("a", 2, "old"), ("b", 5, "new")], schema).write.mode("append").parquet(feed)
    stream = spark.readStream.schema(spark.read.parquet(feed).schema).parquet(streamable_path(spark, feed))
    upsert_stream(stream, f"{work}/state", f"{work}/ckpt", ["k"], ["t"])
    got = sorted(tuple(r) for r in read_state(spark, f"{work}/state").collect())
    assert got == [("a", 3, "y"), ("b", 5, "new")]
    assert read_state(spark, f"{work}/missing") is None


def test_delta_sink_without_library_fails_clearly(spark):
    import pytest
    work = fresh_folder(spark, "delta-test")
    with pytest.raises(RuntimeError, match="Delta Lake is not on the classpath"):
        ingest_files(spark, f"{work}/landing", DEVICE_STATUS_SCHEMA, f"{work}/t", f"{work}/c", table_format="delta")
    with pytest.raises(RuntimeError, match="Delta Lake is not on the classpath"):
        follow_table(spark, f"{work}/src", f"{work}/sink", f"{work}/c2", sink_format="delta")


def test_follow_table_without_rewrites_is_exact(spark):
    work = fresh_folder(spark, "follow-exact")
    source, sink, ckpt = f"{work}/source", f"{work}/sink", f"{work}/ckpt"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    first = [(1, "a"), (1, "a"), (2, None)]
    spark.createDataFrame(first, schema).write.parquet(source)
    follow_table(spark, source, sink, ckpt, schema=schema)
    spark.createDataFrame([(3, "c"), (1, "a")], schema).write.mode("append").parquet(source)
    follow_table(spark, source, sink, ckpt, schema=schema)
    got = sorted((tuple(r) for r in read_stream_table(spark, sink).collect()), key=repr)
    assert got == sorted(first + [(3, "c"), (1, "a")], key=repr)
