"""Fill-in-the-middle training texts: a text is cut twice and its middle part moves to the end.

Cuts are places between characters, and texts are stored as UTF-8, where characters differ
in length.  A learned index finds the byte at which the k-th character starts: straight
lines, each within a fixed error of all boundaries it covers, predict the byte, and a small
stored residual per boundary corrects the prediction exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.llm.shared import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Largest distance in bytes between a boundary and the line that predicts it; residuals fit 8 bits.
LARGEST_ERROR = 127


class BoundaryIndex:
    """Byte offsets of all character boundaries of a UTF-8 text, the end included, by rank."""

    def __init__(self, data: bytes) -> None:
        values = np.frombuffer(data, np.uint8)
        offsets = np.append(np.flatnonzero((values & 0xC0) != 0x80), len(values))
        self.characters = len(offsets) - 1
        self.starts: list[int] = []
        self.lines: list[tuple[int, float]] = []
        self.residuals = np.empty(len(offsets), np.int8)
        waiting = [(0, len(offsets))]
        while waiting:
            first, end = waiting.pop()
            slope = (offsets[end - 1] - offsets[first]) / max(end - first - 1, 1)
            errors = offsets[first:end] - self._on_line(np.arange(end - first), int(offsets[first]), slope)
            if np.abs(errors).max() > LARGEST_ERROR:
                middle = (first + end) // 2
                waiting += [(middle, end), (first, middle)]
                continue
            self.starts.append(first)
            self.lines.append((int(offsets[first]), float(slope)))
            self.residuals[first:end] = errors

    @staticmethod
    def _on_line(steps, start: int, slope: float):
        return start + np.floor(steps * slope).astype(np.int64)

    def offset(self, rank: int) -> int:
        """The byte at which character ``rank`` starts."""
        line = int(np.searchsorted(self.starts, rank, side="right")) - 1
        return int(self._on_line(np.int64(rank - self.starts[line]), *self.lines[line]) + self.residuals[rank])


_PARTS = StructType([StructField("n", LongType()), StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                     StructField("prefix", StringType()), StructField("middle", StringType()), StructField("suffix", StringType())])


@F.arrow_udf(_PARTS)
def _cut(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
    """The parts of UTF-8 texts between two cuts, each a draw modulo the number of places."""
    rows = []
    for text, one, other in zip(texts, ones, others):
        data = text.as_py()
        index = BoundaryIndex(data)
        low, high = sorted((one.as_py() % (index.characters + 1), other.as_py() % (index.characters + 1)))
        start, end = index.offset(low), index.offset(high)
        rows.append((index.characters, low, high - low, data[:start], data[start:end], data[end:]))
    columns = list(zip(*rows)) if rows else [[]] * 6
    kinds = [pa.int64()] * 3 + [pa.binary()] * 3
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
    return pa.StructArray.from_arrays(arrays[:3] + [a.cast(pa.string()) for a in arrays[3:]], _PARTS.names)


def rearranged(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
               plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the training text ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: a share
    of the texts, and empty texts and those that contain a mark themselves, stay as they are.
    Null texts count as empty.  All choices follow from the seed and the id, so repeated rows
    get equal results, and rows without an id share one draw.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("bigint")

    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draw(2) % 100 >= 100 - plain_percent), "plain")
            .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.select(F.col(id_column).alias("doc_id"), form.alias("form"), _cut(text.cast("binary"), draw(0), draw(1)).alias("part"))
    prefix, middle, suffix = (F.col(f"part.{name}") for name in ("prefix", "middle", "suffix"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(prefix, middle, suffix)))
    moved = F.col("form") != "plain"
    return rows.select("doc_id", F.col("part.n").alias("n"), "form", F.when(moved, F.col("part.prefix_chars")).alias("prefix_chars"),
                       F.when(moved, F.col("part.middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` started from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    rows = rearranged(table(spark, folder, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
