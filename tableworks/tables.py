"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableworks.session import is_directory


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(table_path(folder, name))


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can follow.

    File streams need a folder or a glob. A single file is turned into a one-file glob by
    bracketing its last character, which matches only that file.
    """
    if is_directory(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
