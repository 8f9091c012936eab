"""Helpers shared by the operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tableworks.session import fresh_folder

#: Text bytes handled at once by vectorised code; bounds a task's memory whatever the batch size.
SLICE_BYTES = 2 << 20


def by_size(batches: Iterator[pa.RecordBatch], column: int,
            limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds about ``limit`` bytes of one column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column from its concatenated values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that a lost executor never
    costs its recomputation."""
    return stored_at(df, fresh_folder(df.sparkSession, label))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't use, made from ``name``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def text_blocks(rows: DataFrame, chars: int) -> Iterator[list[Row]]:
    """The rows of a table of an id and a text, in blocks of about ``chars`` characters.

    Rows that share an id come in one block. The driver holds one block at a time.
    """
    key, text = rows.columns
    blocks = (rows.agg(F.sum(F.length(text))).first()[0] or 0) // chars + 1
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).collect()
