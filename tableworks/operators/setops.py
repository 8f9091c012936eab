"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(a: DataFrame, b: DataFrame, by_position: bool = False,
              allow_missing: bool = False) -> DataFrame:
    """Every row of ``a`` and of ``b``, duplicates kept, in ``a``'s column order.

    Columns are matched by name unless ``by_position``; Spark widens numeric types where
    the sides differ (``bigint`` with ``double`` gives ``double``). ``allow_missing`` fills
    a column one side lacks with nulls, as happens when a JSON batch with schema inference
    never mentions a field that is null in all of its records.
    """
    if by_position:
        return a.union(b)
    both = a.unionByName(b, allowMissingColumns=allow_missing)
    return both.select(*[F.col(f"`{c}`") for c in a.columns])


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of ``cols``; null is a value of its own."""
    return df.select(*cols).distinct()


def load_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two loads of a table hold in different numbers, with ``n_before`` and ``n_after``.

    All columns count, null equals null, and a changed row gives two: the old version and the
    new one. Each load is counted before the shuffle, so a row repeated often costs little.
    """
    columns = [F.col(f"`{c}`") for c in before.columns]
    both = before.withColumn("in_before", F.lit(1)).unionByName(after.withColumn("in_before", F.lit(0)))
    counts = both.groupBy(*columns).agg(
        F.sum("in_before").alias("n_before"), F.sum(1 - F.col("in_before")).alias("n_after"))
    return counts.where("n_before <> n_after")
