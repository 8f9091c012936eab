"""Joining periods that overlap.

Periods are dealt to bins of time, and those that share keys and a bin meet in an ordinary
equi-join. A pair is reported in one bin only, the one in which its overlap begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days in a bin, or whatever unit the periods are counted in.
BIN = 365


def _bins(start: str, end: str, width: int) -> Column:
    return F.sequence(F.floor(F.col(start) / width), F.floor((F.col(end) - 1) / width))


def join_overlapping(left: DataFrame, right: DataFrame, keys: list[str], left_period: tuple[str, str],
                     right_period: tuple[str, str], width: int = BIN) -> DataFrame:
    """All pairs of rows with equal keys whose periods share a day, keys once.

    Periods are pairs of whole numbers, from the first day up to, not including, the end;
    empty ones and those with a null border overlap with none. Period columns must have
    different names on both sides.
    """
    (a, b), (c, d) = left_period, right_period
    left = left.where(F.col(a) < F.col(b)).withColumn("bin__", F.explode(_bins(a, b, width)))
    right = right.where(F.col(c) < F.col(d)).withColumn("bin__", F.explode(_bins(c, d, width)))
    pairs = left.join(right, [*keys, "bin__"])
    return pairs.where((F.col(a) < F.col(d)) & (F.col(c) < F.col(b)) &
                       (F.col("bin__") == F.floor(F.greatest(a, c) / width))).drop("bin__")
