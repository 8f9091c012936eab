"""Publishing catalog files in other formats and reading them back: Parquet (snappy),
tab-separated text, compressed JSON lines, a JSON copy of a schema-checked load, and a
database table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableworks.schemas import CAR_SCHEMA, MOVIE_SCHEMA
from tableworks.session import fresh_folder
from tableworks.sources.files import FAIL_FAST, read_json
from tableworks.sources.jdbc import read_jdbc_table, write_jdbc_table
from tableworks.sources.sinks import read_delimited, write_delimited, write_json, write_parquet
from tableworks.tables import read_table

DEFAULT_JSON_CODEC = "gzip"


def parquet_roundtrip(df: DataFrame, target: str, by_format_name: bool = True) -> DataFrame:
    """Writes ``df`` as snappy Parquet over ``target`` and returns the folder read back."""
    write_parquet(df, target, mode="overwrite", compression="snappy", by_format_name=by_format_name)
    return df.sparkSession.read.parquet(target)


def tsv_roundtrip(df: DataFrame, target: str) -> DataFrame:
    """Writes tab-separated text with a header and reads it back with the same schema."""
    write_delimited(df, target, sep="\t", header=True, mode="overwrite")
    return read_delimited(df.sparkSession, target, df.schema, sep="\t", header=True)


def json_roundtrip(df: DataFrame, target: str, codec: str = DEFAULT_JSON_CODEC) -> DataFrame:
    """Writes JSON lines compressed with ``codec`` and reads them back with ``df``'s schema."""
    write_json(df, target, mode="overwrite", compression=codec)
    return read_json(df.sparkSession, target, df.schema, mode=FAIL_FAST)


def typed_load_with_copy(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Loads car JSON lines with the declared schema, failing on any malformed record,
    and replaces ``target`` with a JSON copy; returns the copy read back."""
    cars = read_json(spark, source, CAR_SCHEMA, mode=FAIL_FAST)
    write_json(cars, target, mode="overwrite")
    return read_json(spark, target, CAR_SCHEMA, mode=FAIL_FAST)


def format_export(spark: SparkSession, source: str, text_target: str, parquet_target: str,
                  jdbc_url: str | None = None, jdbc_table: str | None = None,
                  **jdbc_options) -> DataFrame:
    """Reads movie JSON lines and publishes them as tab-separated text, snappy Parquet
    and (given connection details) a new database table, which must not exist yet.
    Returns the Parquet copy read back."""
    movies = read_json(spark, source, MOVIE_SCHEMA, mode=FAIL_FAST)
    write_delimited(movies, text_target, sep="\t", header=True, mode="overwrite")
    write_parquet(movies, parquet_target, mode="overwrite", compression="snappy")
    if jdbc_url is not None:
        write_jdbc_table(movies, jdbc_url, jdbc_table, mode="errorifexists", **jdbc_options)
    return spark.read.parquet(parquet_target)


def jdbc_roundtrip(df: DataFrame, url: str, table: str, **options) -> DataFrame:
    """Creates and fills a database table from ``df`` (failing if it exists) and returns
    the table read back."""
    write_jdbc_table(df, url, table, mode="errorifexists", **options)
    return read_jdbc_table(df.sparkSession, url, table, **options)


def movies_parquet_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    movies = read_table(spark, folder, "movies")
    work = fresh_folder(spark, "movies-parquet")
    parquet_roundtrip(movies, f"{work}/by-default", by_format_name=False)
    return parquet_roundtrip(movies, f"{work}/by-name")


def movies_tsv_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return tsv_roundtrip(read_table(spark, folder, "movies"), fresh_folder(spark, "movies-tsv"))


def json_compressed_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    cars = read_table(spark, folder, "cars")
    return json_roundtrip(cars, fresh_folder(spark, "cars-json"), DEFAULT_JSON_CODEC)


MOVIES_ROWS_SQL = "SELECT * FROM movies"
CARS_ROWS_SQL = "SELECT * FROM cars"
