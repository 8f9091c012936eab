"""Bounded ordered results.

``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of k rows per
partition, so it never sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; include a unique key in ``order`` for ties."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows ordered by ``order_by`` and then every other column, so the
    result never depends on how the table is split into files."""
    order_by = list(order_by or [])
    rest = [c for c in df.columns if c not in order_by]
    return top_k(df, [F.col(f"`{c}`").asc_nulls_first() for c in order_by + rest], n)
