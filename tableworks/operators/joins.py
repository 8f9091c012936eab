"""Joins with predictable output columns.

Spark picks each join's strategy from the sizes it knows or measures at run time: a small
dimension is broadcast, other sides are shuffled and skewed partitions split.

Right and full outer joins can't be split that way, so they are rewritten as an inner (or
left) join plus the right rows whose key the left side never has; the distinct left keys
used for that remainder can't be skewed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _suffix_right(left: DataFrame, right: DataFrame, suffix: str) -> tuple[DataFrame, dict[str, str]]:
    taken = set(left.columns)
    renames = {}
    for name in right.columns:
        new = name
        while new in taken:
            new = new + suffix
        renames[name] = new
        taken.add(new)
    renamed = right.select(*[F.col(f"`{old}`").alias(new) for old, new in renames.items()])
    return renamed, renames


def _condition(left_on: list[str], right_on: list[str]) -> Column:
    return reduce(and_, [F.col(f"`{a}`") == F.col(f"`{b}`") for a, b in zip(left_on, right_on)])


def join_tables(left: DataFrame, right: DataFrame, left_on: list[str] | str,
                right_on: list[str] | str | None = None, how: str = "inner",
                suffix: str = "_right") -> DataFrame:
    """Equi-join on ``left_on = right_on``; null keys never match.

    Output: the left columns, then (except for semi and anti joins) the right columns, a
    right column whose name the left side already uses getting ``suffix``. Repeated rows
    on either side give repeated pairs.
    """
    left_on = [left_on] if isinstance(left_on, str) else list(left_on)
    right_on = left_on if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    how = {"outer": "full", "full_outer": "full", "left_outer": "left", "right_outer": "right",
           "semi": "left_semi", "anti": "left_anti"}.get(how, how)
    right2, renames = _suffix_right(left, right, suffix)
    keys = [renames[k] for k in right_on]
    cond = _condition(left_on, keys)
    if how in ("inner", "left", "left_semi", "left_anti"):
        return left.join(right2, cond, how)
    if how not in ("right", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    # Right and full joins become a left (or inner) join plus the right rows whose key the
    # left side never has. Adaptive execution can split skewed partitions of a left or
    # inner join but not of a full outer join, and the distinct left keys cannot be skewed.
    matched = left.join(right2, cond, "left" if how == "full" else "inner")
    seen = left.select(*[F.col(f"`{k}`") for k in left_on]).distinct()
    lonely = right2.join(seen, _condition(left_on, keys), "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
    lonely = lonely.select(*nulls, *[F.col(f"`{c}`") for c in right2.columns])
    return matched.unionByName(lonely)


def join_using(left: DataFrame, right: DataFrame, keys: list[str] | str, how: str = "inner") -> DataFrame:
    """Join on columns both sides share by name; each key appears once, first."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return left.join(right, keys, how)


def join_array_members(left: DataFrame, array_col: str, right: DataFrame, right_key: str) -> DataFrame:
    """Pairs each left row with each right row whose key is an element of the left array.

    Equivalent to joining on ``array_contains(array_col, right_key)``, but planned as an
    equi-join on the exploded distinct elements instead of a nested loop over all pairs.
    A repeated element gives one pair; a null or empty array gives none.
    """
    member = "__member"
    exploded = left.withColumn(member, F.explode(F.array_distinct(F.col(array_col))))
    return exploded.join(right, F.col(member) == right[right_key], "inner").drop(member)
