"""File sinks: JSON lines, Parquet and delimited text, with save modes and codecs.

Each writer runs one distributed write job; every task writes its own part file, so the
write scales with the number of partitions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

SAVE_MODES = ("overwrite", "append", "ignore", "error")

# Compression codecs of the JSON writer and the file extension each one gives.
JSON_CODEC_EXTENSIONS = {
    "none": ".json",
    "bzip2": ".json.bz2",
    "gzip": ".json.gz",
    "lz4": ".json.lz4",
    "snappy": ".json.snappy",
    "deflate": ".json.deflate",
}

# Marks null in delimited text so that it stays distinct from an empty string.
TEXT_NULL_MARKER = "\\N"


def _mode(mode: str) -> str:
    normal = mode.lower()
    if normal in ("error", "errorifexists", "default"):
        return "errorifexists"
    if normal not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return normal


def write_json(df: DataFrame, path: str, mode: str = "error",
               compression: str = "none", ignore_null_fields: bool = True) -> None:
    """JSON lines. A null field is left out of its record unless asked otherwise."""
    if compression not in JSON_CODEC_EXTENSIONS:
        raise ValueError(f"unknown codec {compression!r}")
    (df.write.mode(_mode(mode)).option("compression", compression)
       .option("ignoreNullFields", str(ignore_null_fields).lower())
       .json(path))


def write_parquet(df: DataFrame, path: str, mode: str = "error",
                  compression: str = "snappy", by_format_name: bool = True) -> None:
    """Parquet, either by naming the format or through the default format setting.

    ``by_format_name=False`` relies on ``spark.sql.sources.default`` being Parquet, as it is
    unless a deployment changes it.
    """
    writer = df.write.mode(_mode(mode)).option("compression", compression)
    if by_format_name:
        writer.parquet(path)
    else:
        writer.save(path)


def _marked_strings(df: DataFrame, marker: str, pattern: str, replacement: str) -> DataFrame:
    """Rewrite the text values that look like the null marker, with any backslashes before it."""
    look = pattern.format(re.escape(marker))
    return df.select(*[
        F.regexp_replace(F.col(f"`{f.name}`"), look, replacement).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True,
                    mode: str = "error", null_marker: str = TEXT_NULL_MARKER) -> None:
    """Delimited text that reads back losslessly with :func:`read_delimited`.

    Values keep leading and trailing spaces; values holding the separator, a quote or a
    line break are quoted, quotes doubled; null is written as ``null_marker`` and an empty
    string as ``""``, so the two stay distinct. A text that is the marker itself gets a
    backslash in front, which reading takes off again.
    """
    df = _marked_strings(df, null_marker, r"\A(\\*{})\z", r"\\$1")
    (df.write.mode(_mode(mode))
       .option("sep", sep).option("header", str(header).lower())
       .option("quote", '"').option("escape", '"')
       .option("nullValue", null_marker).option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   header: bool = True, null_marker: str = TEXT_NULL_MARKER) -> DataFrame:
    """Reads what :func:`write_delimited` wrote, values with line breaks included."""
    rows = (spark.read.schema(schema)
            .option("sep", sep).option("header", str(header).lower())
            .option("quote", '"').option("escape", '"')
            .option("nullValue", null_marker).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "true").option("mode", "FAILFAST")
            .csv(path))
    return _marked_strings(rows, null_marker, r"\A\\(\\*{})\z", "$1")


def save_with_mode(df: DataFrame, path: str, mode: str, fmt: str = "json") -> bool:
    """Writes ``df`` with a save mode; returns False when mode ``error`` finds data there.

    ``overwrite`` replaces the target, ``append`` adds to it, ``ignore`` leaves an existing
    target untouched and ``error`` (the default) refuses to write over one.
    """
    try:
        df.write.mode(_mode(mode)).format(fmt).save(path)
        return True
    except AnalysisException as exc:
        if _mode(mode) == "errorifexists" and "already exist" in str(exc).lower():
            return False
        raise
