"""File readers: JSON lines, CSV and delimited text, plain text and Parquet.

Every reader accepts a declared schema, which spares Spark the extra pass that schema
inference costs on large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERMISSIVE = "PERMISSIVE"
DROP_MALFORMED = "DROPMALFORMED"
FAIL_FAST = "FAILFAST"

_CORRUPT = "_corrupt_record"


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              mode: str = PERMISSIVE, date_format: str | None = None,
              allow_single_quotes: bool = False, **options: str) -> DataFrame:
    """JSON lines with an optional declared schema.

    Fields are matched by name; a field absent from a record is null. Without a schema the
    columns are inferred and come out in alphabetical order. ``mode`` decides what happens
    to a malformed record: ``PERMISSIVE`` keeps it (unparseable lines become rows of nulls,
    a value of the wrong type becomes null in its field only), ``FAILFAST`` stops the job.
    For ``DROPMALFORMED`` use :func:`read_json_valid_only`, whose row count does not depend
    on which columns are selected later.
    """
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    if date_format is not None:
        reader = reader.option("dateFormat", date_format)
    if allow_single_quotes:
        reader = reader.option("allowSingleQuotes", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.json(path)


def _parsed_lines(spark: SparkSession, path: str, schema: T.StructType,
                  options: dict[str, str]) -> DataFrame:
    with_flag = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    opts = {"mode": PERMISSIVE, "columnNameOfCorruptRecord": _CORRUPT, **options}
    lines = spark.read.text(path).where(F.col("value").rlike("\\S"))
    return lines.select(F.from_json(F.col("value"), with_flag, opts).alias("r")).select("r.*")


def read_json_valid_only(spark: SparkSession, path: str, schema: T.StructType,
                         **options: str) -> DataFrame:
    """JSON lines keeping only records that are valid JSON with every present value
    fitting its declared type; the rest are dropped without error.

    Spark's ``DROPMALFORMED`` scan checks only the columns a query reads, so a count can
    differ from a full read. Here each non-empty line is parsed against the whole schema
    and judged once, so the kept rows are the same whichever columns are selected.
    """
    parsed = _parsed_lines(spark, path, schema, options)
    return parsed.where(F.col(_CORRUPT).isNull()).select(*[F.col(f.name) for f in schema.fields])


def read_json_keep_malformed(spark: SparkSession, path: str, schema: T.StructType,
                             **options: str) -> DataFrame:
    """JSON lines in permissive mode with one row per non-empty line: an unparseable line
    gives a row of nulls, a value of the wrong type gives null in that field only."""
    parsed = _parsed_lines(spark, path, schema, options)
    return parsed.select(*[F.col(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, sep: str = ",", infer_schema: bool = False,
             null_value: str | None = None, date_format: str | None = None,
             multi_line: bool = False, **options: str) -> DataFrame:
    """CSV or other delimited text. Leading and trailing spaces are kept."""
    reader = (spark.read.option("header", str(header).lower()).option("sep", sep)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if date_format is not None:
        reader = reader.option("dateFormat", date_format)
    if multi_line:
        reader = reader.option("multiLine", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line in column ``value``, the text exactly as written."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_with_settings(spark: SparkSession, fmt: str, settings: dict[str, str],
                       schema: T.StructType | None = None) -> DataFrame:
    """A file whose path, format and reader settings all come from one settings map.

    The map holds ``path`` alongside the reader options (``mode``, ``sep``, ...).
    """
    reader = spark.read.format(fmt).options(**settings)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()

