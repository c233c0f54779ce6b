"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words of one text.  Nearly all windows are unique,
so a count-min sketch sorts them out first: every block of texts marks its windows in a
wide, sparse row of counters, the blocks' rows are merged by ranges of counters, and
only windows whose merged count is two or more can be repeated.  A second pass groups
just those exactly, by 128 bits of their words' hashes.  The sketch never
underestimates, so no repeated window is lost.

Blocks ask and ranges answer.  A block lists its distinct keys of a range in order, and
gets one bit back for each.  A passage that fills a third of the corpus therefore costs
one key per block, and no task holds more than one block or one range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import table

CHARS_PER_BLOCK = 3_000_000
KEYS_PER_RANGE = 1_000_000
# Odd multipliers of the two 64-bit halves of a window's key.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
ASKED = "step int, part int, block int, keys binary"
ANSWERED = "step int, part int, block int, found binary"


@dataclass(frozen=True)
class Plan:
    """Sizes that follow from the corpus: blocks of text, ranges of keys, and bits of a counter's number."""

    width: int
    blocks: int
    range_bits: int
    counter_bits: int


def _plan(characters: int, width: int) -> Plan:
    windows = max(characters // 4, 1)
    range_bits = max((windows // KEYS_PER_RANGE).bit_length(), 1)
    # 128 counters per window: under one unique window in a hundred shares a counter.
    return Plan(width, characters // CHARS_PER_BLOCK + 1, range_bits, min(windows.bit_length() + 7, 32 + range_bits))


class _Windows:
    """The windows of a block's texts: their keys, and where they start among the block's words."""

    def __init__(self, texts: list[bytes | None], width: int) -> None:
        self.words = [(text or b"").split() for text in texts]
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(sizes)
        count = int(sizes.sum())
        inside = np.zeros(count + 1, np.int64)  # +1 where a text's window starts begin, -1 where they end
        for size, end in zip(sizes.tolist(), self.ends.tolist()):
            if size >= width:
                inside[end - size] += 1
                inside[end - width + 1] -= 1
        self.starts = np.flatnonzero(np.cumsum(inside[:count]))
        digest = xxhash.xxh3_128_digest
        hashes = np.frombuffer(b"".join([digest(w) for words in self.words for w in words]), "<u8").reshape(-1, 2)
        self.keys = np.empty((len(self.starts), 2), np.uint64)
        for half, base in enumerate(BASES):
            powers = np.cumprod(np.full(count, base, np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[:, half] * powers)])
            inverse = np.cumprod(np.full(count, pow(base, -1, 1 << 64), np.uint64))
            self.keys[:, half] = (sums[self.starts + width] - sums[self.starts]) * inverse[self.starts]


def _mix(keys: np.ndarray) -> np.ndarray:
    """Spread a key's information over its upper bits, which name its range and counter."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows of ``keys``, and whether each sorted row but the first equals the one before."""
    order = np.argsort(keys[:, 0]) if keys.shape[1] == 1 else np.lexsort(keys.T[::-1])
    return order, (keys[order[1:]] == keys[order[:-1]]).all(axis=1)


class _Question:
    """A block's distinct keys in order, cut into ranges, and which of its windows has which."""

    def __init__(self, keys: np.ndarray, range_bits: int, key_bits: int) -> None:
        order, same = _in_order(keys)
        new = np.concatenate([np.ones(min(len(keys), 1), bool), ~same])
        self.distinct = keys[order[new]]
        self.which = np.empty(len(keys), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.here = np.bincount(self.which, minlength=len(self.distinct)) > 1
        bounds = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(key_bits - range_bits)
        self.cuts = [*np.searchsorted(self.distinct[:, 0], bounds).tolist(), len(self.distinct)]

    def repeated(self, answers: dict[int, bytes]) -> np.ndarray:
        """Per window: whether its key occurs again, in this block or in another."""
        found = self.here.copy()
        for part, bits in answers.items():
            start, end = self.cuts[part], self.cuts[part + 1]
            found[start:end] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start).astype(bool)
        return found[self.which]


def _counters(windows: _Windows, plan: Plan) -> _Question:
    counters = _mix(windows.keys[:, :1]) >> np.uint64(64 - plan.counter_bits)
    return _Question(counters, plan.range_bits, plan.counter_bits)


def _exact(windows: _Windows, chosen: np.ndarray, plan: Plan) -> _Question:
    return _Question(np.column_stack([_mix(windows.keys[chosen, 0]), windows.keys[chosen, 1]]), plan.range_bits, 64)


QUESTION = pa.schema([("step", pa.int32()), ("part", pa.int32()), ("block", pa.int32()), ("keys", pa.binary())])
ANSWER = pa.schema([("step", pa.int32()), ("part", pa.int32()), ("block", pa.int32()), ("found", pa.binary())])
COUNTERS, EXACT = 1, 2  # the steps


def _ask(step: int, group: pa.Table, question: _Question) -> pa.Table:
    """A row per range in which the block has keys."""
    rows = []
    for part, (start, end) in enumerate(zip(question.cuts, question.cuts[1:])):
        if end > start:
            keys = question.distinct[start:end]
            if step == COUNTERS:  # gaps of sorted numbers, byte by byte: their many zeros compress away
                keys = np.diff(keys[:, 0], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
            rows.append({"step": step, "part": part, "block": group["block"][0].as_py(), "keys": keys.tobytes()})
    return pa.Table.from_pylist(rows, QUESTION)


def _asked_keys(step: int, keys: bytes) -> np.ndarray:
    if step == EXACT:
        return np.frombuffer(keys, np.uint64).reshape(-1, 2)
    gaps = np.ascontiguousarray(np.frombuffer(keys, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(gaps, axis=0, dtype=np.uint64)


def _answer(questions: pa.Table) -> pa.Table:
    """For every block that asks about one range, a bit per key: whether another block has it too."""
    rows = questions.to_pylist()
    asked = [_asked_keys(row["step"], row.pop("keys")) for row in rows]
    order, same = _in_order(np.concatenate(asked))
    found = np.zeros(len(order), bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    end = 0
    for row, keys in zip(rows, asked):
        row["found"] = np.packbits(found[end:end + len(keys)]).tobytes()
        end += len(keys)
    return pa.Table.from_pylist(rows, ANSWER)


def _answers(answers: pa.Table, step: int) -> dict[int, bytes]:
    return {row["part"]: row["found"] for row in answers.to_pylist() if row["step"] == step}


def remove_repeats(docs: DataFrame, *, text_column: str = "text", width: int = 35) -> DataFrame:
    """One row per input row: ``row`` (all its columns but the text), and what is left of the text.

    ``n_words`` and ``n_removed`` count words, ``text`` is the input text and ``kept_text``
    joins the words that stay by single spaces.  A word goes if a window of ``width`` words
    that covers it starts anywhere else in the corpus too, in the same text or another one.
    Null texts count as empty; repeated rows are texts of their own, so they remove each other.
    """
    others = [c for c in docs.columns if c != text_column]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(1).alias("one"))
    texts = docs.select(rest.alias("row"), F.col(text_column).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    plan = _plan(size, width)
    spark = docs.sparkSession
    partitions = max(plan.blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    block = F.pmod(F.xxhash64("row", "text"), F.lit(plan.blocks)).cast("int")
    texts = texts.withColumn("block", block).repartition(partitions, "block")

    def ask_counters(group: pa.Table) -> pa.Table:
        windows = _Windows(group["text"].to_pylist(), plan.width)
        return _ask(COUNTERS, group, _counters(windows, plan))

    def ask_exactly(group: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(group["text"].to_pylist(), plan.width)
        chosen = np.flatnonzero(_counters(windows, plan).repeated(_answers(answers, COUNTERS)))
        return _ask(EXACT, group, _exact(windows, chosen, plan))

    kept_kind = texts.select("row", "text", F.lit(0).cast("bigint").alias("n_words"),
                             F.lit(0).cast("bigint").alias("n_removed"), F.lit("").alias("kept_text")).schema

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(group["text"].to_pylist(), plan.width)
        chosen = np.flatnonzero(_counters(windows, plan).repeated(_answers(answers, COUNTERS)))
        repeated = chosen[_exact(windows, chosen, plan).repeated(_answers(answers, EXACT))]
        covered = np.zeros(int(windows.ends[-1]) + 1 if len(windows.ends) else 1, np.int64)
        covered[windows.starts[repeated]] += 1
        np.subtract.at(covered, windows.starts[repeated] + plan.width, 1)
        gone = np.cumsum(covered) > 0
        removed, kept = [], []
        for words, end in zip(windows.words, windows.ends.tolist()):
            own = gone[end - len(words):end]
            removed.append(int(own.sum()))
            kept.append(b" ".join([w for w, g in zip(words, own.tolist()) if not g] if removed[-1] else words))
        return pa.table({"row": group["row"], "text": group["text"],
                         "n_words": pa.array([len(w) for w in windows.words], pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    def answered(questions: DataFrame) -> DataFrame:
        return questions.groupBy("step", "part").applyInArrow(_answer, ANSWERED)

    grouped = texts.groupBy("block")
    sketch = answered(grouped.applyInArrow(ask_counters, ASKED))
    exact = answered(grouped.cogroup(sketch.groupBy("block")).applyInArrow(ask_exactly, ASKED))
    found = grouped.cogroup(sketch.unionByName(exact).groupBy("block")).applyInArrow(remove, kept_kind)
    return found.withColumn("text", F.col("text").cast("string"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the words that stay."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
