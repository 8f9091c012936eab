"""Looking back in time: each row with the last value before it.

Time is cut into slices. Within a slice a window finds the last value; a slice that has none
before a row takes the last one of the slices before, which is known from one row per key
and slice. A key with a large part of all rows is thus sorted in as many tasks as it has
slices, and never as a whole.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Seconds in a slice.
SLICE_SECONDS = 3600


def time_slice(df: DataFrame, column: str, seconds: int = SLICE_SECONDS) -> Column:
    """The number of the slice that a time with or without a zone lies in."""
    if isinstance(df.schema[column].dataType, T.TimestampNTZType):
        since = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', date_trunc('SECOND', `{column}`))")
    else:
        since = F.unix_seconds(column)
    return F.floor(since / seconds)


def with_last_before(df: DataFrame, values: dict[str, Column], keys: list[str], slice_column: str, order: list[str]) -> DataFrame:
    """Add a column for each name in ``values``: the last non-null value among earlier rows with the same keys.

    Rows follow each other by ``order``, which must tell all rows of a key apart whose values
    matter, and must agree with the numbers in ``slice_column``. Rows with a null key look
    back to none.
    """
    has_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
    df = df.withColumns({f"{name}__last": F.when(has_key, value) for name, value in values.items()})
    earlier = Window.partitionBy(*keys, slice_column).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    slices_before = Window.partitionBy(*keys).orderBy(slice_column).rowsBetween(Window.unboundedPreceding, -1)

    def last_in_slice(last: str) -> Column:
        return F.max_by(last, F.when(F.col(last).isNotNull(), F.struct(*order))).alias(last)

    slices = df.groupBy(*keys, slice_column).agg(*(last_in_slice(f"{name}__last") for name in values)).select(
        *keys, slice_column, *(F.last(f"{name}__last", ignorenulls=True).over(slices_before).alias(f"{name}__carried") for name in values))
    carried = slices.where(reduce(or_, (F.col(f"{name}__carried").isNotNull() for name in values)))
    within = df.withColumns({name: F.last(f"{name}__last", ignorenulls=True).over(earlier) for name in values})
    return within.join(carried, [*keys, slice_column], "left").withColumns(
        {name: F.coalesce(name, f"{name}__carried") for name in values}).drop(
        *(f"{name}__{kind}" for name in values for kind in ("last", "carried")))
