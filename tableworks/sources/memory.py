"""Tables built from rows held by the program: tuples, ``Row`` objects or an RDD of them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_from_rows(spark: SparkSession, rows, schema: T.StructType | None = None) -> DataFrame:
    """Rows (a list or a distributed RDD of tuples) with a declared schema.

    Values are taken as given and typed by the schema, ``None`` becoming null. Without a
    schema the columns are named ``_1``, ``_2``, ... and typed from the values, a Python
    ``int`` becoming ``bigint``.
    """
    if schema is None:
        return spark.createDataFrame(rows, samplingRatio=1.0) if _is_rdd(rows) else spark.createDataFrame(rows)
    return spark.createDataFrame(rows, schema=schema, verifySchema=False)


def table_from_tuples(spark: SparkSession, rows, names: Iterable[str],
                      fallback: Iterable[str] = ()) -> DataFrame:
    """Literal tuples with column names and types inferred from all values: whole numbers
    become ``bigint``, fractional ones ``double`` and text ``string``; ``None`` is null.

    Where there is no value to infer from, a column takes its type in ``fallback``, or
    ``string`` if that names none.
    """
    names = list(names)
    types = list(fallback) or ["string"] * len(names)
    rows = rows if _is_rdd(rows) else list(rows)
    if rows.isEmpty() if _is_rdd(rows) else not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in zip(names, types)])
    df = spark.createDataFrame(rows, samplingRatio=1.0) if _is_rdd(rows) else spark.createDataFrame(rows)
    return df.select(*[F.col(f"`{f.name}`").cast(t if isinstance(f.dataType, T.NullType) else f.dataType).alias(n)
                       for f, n, t in zip(df.schema.fields, names, types)])


def _is_rdd(rows) -> bool:
    return hasattr(rows, "mapPartitions") and hasattr(rows, "getNumPartitions")
