"""Quality rules: per-document text counts, and verdicts on whole hosts from their failure rates.

A host whose documents mostly fail is likely to be bad as a whole, but a host with
three documents says little.  Each host's failure rate is therefore shrunk towards
the corpus rate with a beta prior fitted to all hosts, and hosts whose shrunk rate is
above a limit lose all their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import cut, table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = codes[:-2] * len(numbers) + codes[1:-1]
    if len(numbers) > 2_000_000:  # three numbers no longer fit one 64-bit integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, count = np.unique(pairs * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    repeated = count[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= repeated
    return int(covered.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text; all zero for None."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _count_columns(texts: pa.Array) -> pa.Array:
    rows = [text_counts(text) for text in texts.to_pylist()]
    columns = zip(*rows) if rows else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def host_rates(checked: DataFrame) -> DataFrame:
    """Per host of ``(host, failed)`` rows: documents, failures and the shrunk failure rate.

    The beta prior has the corpus failure rate as its mean; its strength follows from how
    much host rates differ beyond what chance alone would give.  Rows without a host have none.
    """
    hosts = checked.where("host is not null").groupBy("host").agg(
        F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    hosts = cut(hosts)
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("docs").alias("docs"), F.sum("failures").alias("failures"),
                      F.sum(F.col("failures") * F.col("failures") / F.col("docs")).alias("squares")).first()
    mean = total.failures / total.docs if total.docs else 0.0
    chance = mean * (1 - mean)
    spread = total.squares / total.docs - mean * mean - chance * total.hosts / total.docs if total.docs else 0.0
    strength = min(max(chance / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("docs") + strength))


def quality_verdicts(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     host_column: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                     max_host_rate: float = 0.5) -> DataFrame:
    """One row per document: its id as ``doc_id``, ``COUNTS``, ``base_failed`` and ``kept``.

    A document fails when it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` per cent of them lie in repeated three-word windows.  It is kept
    if it passes and its host's shrunk failure rate is at most ``max_host_rate``.  Null
    texts count as empty, so they fail; documents without a host are judged alone.
    Repeated rows are judged one by one, and no input column but the three named is read.
    """
    count = F.arrow_udf(_count_columns, "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    counted = docs.select(F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"),
                          count(F.col(text_column).cast("binary")).alias("counts"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    checked = cut(counted.select("doc_id", "host", "counts.*").withColumn("failed", failed))
    verdicts = checked.join(host_rates(checked).select("host", "rate"), "host", "left")
    kept = ~F.col("failed") & (F.coalesce("rate", F.lit(0.0)) <= max_host_rate)
    return verdicts.select("doc_id", *COUNTS, F.col("failed").alias("base_failed"), kept.alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``documents`` by its own text and by its source."""
    return quality_verdicts(table(spark, folder, "documents"))
