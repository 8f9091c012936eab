"""Latest (or first) row per key.

Picks the row with the greatest (or least) ordering tuple per key with a ``max``/``min``
over a struct. Unlike a ``row_number`` window this is an ordinary aggregate: each task
reduces its rows per key before the shuffle, so a key holding a third of all rows sends
one partial row per task instead of all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def pick_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                 latest: bool = True) -> DataFrame:
    """One row per distinct key: the row whose ``order`` tuple is greatest (``latest``) or
    least. All columns of that row are returned in their original order. Ties on the
    ordering are broken by the remaining columns, so the result is deterministic."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    fields = [c.alias(f"__o{i}") for i, c in enumerate(order_cols)] + [F.col(f"`{c}`") for c in rest]
    packed = F.struct(*fields)
    agg = F.max(packed) if latest else F.min(packed)
    reduced = df.groupBy(*keys).agg(agg.alias(_PICK))
    return reduced.select(*[F.col(f"`{c}`") if c in keys else F.col(f"{_PICK}.`{c}`").alias(c)
                            for c in df.columns])


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    return pick_per_key(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    return pick_per_key(df, keys, order, latest=False)
