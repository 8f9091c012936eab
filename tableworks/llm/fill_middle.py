"""Fill-in-the-middle examples: texts cut at two line borders and put in a new order.

The borders of all lines of a batch are kept as a learned index: straight segments predict
a border's offset from its rank to within a bounded error, and a stored residual of two
bytes a border corrects the prediction exactly. A cut is then one prediction and one
correction, however long the text is. Where a row is cut depends on its id and a seed
alone, so a rerun gives the same examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.batches import by_size
from tableworks.llm.words import text_bytes
from tableworks.tables import read_table

#: What stands before a prefix, a suffix and a middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Largest distance between a predicted and a real offset; residuals must fit in 16 bits.
MAX_ERROR = 4096


class RankIndex:
    """Rising offsets, looked up by rank through fitted segments and residuals."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        segments, start = [], 0
        while start < len(offsets):
            reach, slope = self._longest(offsets, start, max_error)
            segments.append((start, offsets[start], slope))
            start += reach
        starts, bases, slopes = zip(*segments) if segments else ((), (), ())
        self.starts, self.bases = np.array(starts, np.int64), np.array(bases, np.int64)
        self.slopes = np.array(slopes, np.float64)
        self.residuals = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int16)

    @staticmethod
    def _longest(offsets: np.ndarray, start: int, max_error: int) -> tuple[int, float]:
        """How many offsets from ``start`` on one line can pass within the error, and its slope."""
        size = 256
        while True:
            rise = offsets[start + 1:start + size] - offsets[start]
            steps = np.arange(1, len(rise) + 1)
            least = np.maximum.accumulate((rise - max_error) / steps)
            most = np.minimum.accumulate((rise + max_error) / steps)
            fits = int(np.searchsorted(least > most, True))
            if fits < len(rise) or start + size >= len(offsets):
                return fits + 1, (least[fits - 1] + most[fits - 1]) / 2 if fits else 0.0
            size *= 4

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the given ranks."""
        return self._predicted(ranks) + self.residuals[ranks]


def line_borders(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of all texts begin and end, and the rank of each text's first border.

    A line ends after its line feed or with its text.
    """
    borders = np.unique(np.concatenate([[0], np.flatnonzero(data == 10) + 1, offsets]))
    return borders, np.searchsorted(borders, offsets)


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7,
                   rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``rate`` per cent of the texts are cut; of these, ``suffix_first`` per cent give their
    suffix before their prefix (form ``spm``), the others after it (``psm``). All others stay
    as they are (``plain``, without counts), and so do empty or null texts and those that
    hold a marker themselves. Rows that share an id are cut at like places; a null id counts
    as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long").alias(f"h{at}") for at in (1, 9, 17, 25)]
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in MARKERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            borders, first = line_borders(data, offsets)
            index, n = RankIndex(borders), np.diff(first)
            one, two, cut, order = (batch.column(k).to_numpy() for k in range(2, 6))
            cuts = np.stack([one % (n + 1), two % (n + 1)])
            ends = index.at(first[:-1] + np.sort(cuts, axis=0))
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            whole, forms, outputs = data.tobytes(), [], []
            for k, (start, a, b, end) in enumerate(zip(offsets[:-1].tolist(), *ends.tolist(), offsets[1:].tolist())):
                text = whole[start:end]
                if not text or cut[k] % 100 >= rate or any(mark in text for mark in (prefix_mark, suffix_mark, middle_mark)):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                before, after = prefix_mark + whole[start:a], suffix_mark + whole[b:end]
                forms.append("spm" if order[k] % 100 < suffix_first else "psm")
                outputs.append((after + before if forms[-1] == "spm" else before + after) + middle_mark + whole[a:b])
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
                pa.array(chars[ends[0]] - chars[offsets[:-1]], pa.int64(), mask=plain),
                pa.array(chars[ends[1]] - chars[ends[0]], pa.int64(), mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), *draws)
    return rows.mapInArrow(run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, n long, form string, "
                                "prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    # Texts that hold a marker are never cut, so a cut one has each marker once.
    parts = F.split(output, "|".join(MARKERS), -1)
    prefix, suffix = (F.when(form == "psm", F.get(parts, a)).otherwise(F.get(parts, b)) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, 3), suffix))


def middle_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of the example and of the text restored from it."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
