"""Schema reports as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMA_REPORT = "position int, col_name string, data_type string, nullable boolean"
SCHEMA_TYPES = "position int, col_name string, data_type string"


def schema_rows(spark: SparkSession, schema: T.StructType, with_nullable: bool = True) -> DataFrame:
    """One row per top-level column: 1-based position, name, simple type name and, if
    asked, nullability."""
    if with_nullable:
        rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
        return spark.createDataFrame(rows, SCHEMA_REPORT)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_TYPES)


def table_schema(df: DataFrame, with_nullable: bool = True) -> DataFrame:
    return schema_rows(df.sparkSession, df.schema, with_nullable)
