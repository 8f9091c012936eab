"""Aggregates: guarded correlation, distinct-count sketches, mean and spread.

All are declarative aggregates, so Spark combines them map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as sample covariance over the product of sample deviations.

    Null with fewer than two rows or when either column is constant, and clamped into
    [-1, 1] against rounding. Constancy is read off the extremes: merging partitions leaves
    rounding noise in a constant column's deviation.
    """
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    r = F.when((F.min(x) == F.max(x)) | (F.min(y) == F.max(y)), F.lit(None)).otherwise(F.covar_samp(x, y) / (sx * sy))
    # least/greatest would skip a null, so clamp with when.
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def correlation(df: DataFrame, a: str, b: str, nulls_as_zero: bool = True,
                name: str = "corr") -> DataFrame:
    """One row: the correlation of ``a`` and ``b``.

    By default a null counts as 0 and every row takes part; with ``nulls_as_zero=False``
    only rows where both are non-null do.
    """
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    if nulls_as_zero:
        x, y = F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
    else:
        df = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    return df.agg(pearson(x, y).alias(name))


# log2 of the register count of the HyperLogLog sketches; 12 gives about 1.6% error.
SKETCH_LG_K = 12


def distinct_sketch(df: DataFrame, col: str, lg_k: int = SKETCH_LG_K, name: str = "sketch") -> DataFrame:
    """One row holding a mergeable HyperLogLog sketch of the non-null values of ``col``.

    Values are hashed first, since a sketch of strings passes over empty ones.
    """
    value = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return df.agg(F.hll_sketch_agg(value, lg_k).alias(name))


def merge_sketches(sketches: list[DataFrame], name: str = "sketch") -> DataFrame:
    """One row: the union of several one-row sketches, as if built over all their inputs."""
    allrows = reduce(DataFrame.unionByName, [s.select(F.col(s.columns[0]).alias(name)) for s in sketches])
    return allrows.agg(F.hll_union_agg(F.col(name), True).alias(name))


def sketch_estimate(sketch: DataFrame, name: str = "estimate") -> DataFrame:
    return sketch.select(F.hll_sketch_estimate(F.col(sketch.columns[0])).alias(name))


def approx_distinct(df: DataFrame, col: str, name: str = "approx_distinct",
                    lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: estimated number of distinct non-null values, through a mergeable sketch."""
    return sketch_estimate(distinct_sketch(df, col, lg_k), name)


def mean_and_spread(df: DataFrame, col: str, mean_name: str, stddev_name: str) -> DataFrame:
    """One row: mean and sample standard deviation of the non-null values of ``col``."""
    c = F.col(col).cast("double")
    return df.agg(F.avg(c).alias(mean_name), F.stddev_samp(c).alias(stddev_name))
