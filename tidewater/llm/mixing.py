"""Mixing a corpus to target weights: raking, then sampling by calibrated probabilities.

Documents fall into cells of source, language and topic.  Iterative proportional fitting
scales the cells' tokens until the totals per source, per language and per topic all
match their targets.  A cell's factor, divided by the largest one, is the probability
with which its documents stay, so the expected totals have the target proportions.

Where that would keep less than ``LEAST_KEPT`` of the text, because some small cell has far
less than its target, the total to keep is set to that share.  Values and cells that
would need more than all of their text then stay whole, and the others are fitted to what
remains, so no small source, language or topic decides how much of the corpus is kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import cut, stored, table

DIMENSIONS = ("source", "lang", "topic")
# A document's topic is the first whose marks occur in its text.
TOPIC_MARKS = {
    "licensed": ("License", "licensed", "CC BY"),
    "contact": ("@",),
    "markup": ("###", "$$$", "&&&"),
}
# Targets: a weight per value, or an exponent for the natural shares (below 1 evens them out).
DEFAULT_TARGETS: dict[str, Mapping[str, float] | float] = {"source": 0.7, "lang": 0.8, "topic": 0.9}
LEAST_KEPT = 0.6
MAX_ROUNDS = 50
TOLERANCE = 1e-4


def topic_of(text: Column) -> Column:
    """The topic of a text column; ``general`` without any mark, and for null."""
    topic = F.lit("general")
    for name, marks in reversed(TOPIC_MARKS.items()):
        found = F.lit(False)
        for mark in marks:
            found = found | F.contains(text, F.lit(mark))
        topic = F.when(found, name).otherwise(topic)
    return topic


def _target_shares(cells: DataFrame, name: str, target: Mapping[str, float] | float) -> DataFrame:
    """``(name, <name>_share)``: the share of all tokens that each value should get."""
    totals = cells.groupBy(name).agg(F.sum("tokens").alias("weight"))
    if isinstance(target, Mapping):
        weights = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])
        totals = totals.withColumn("weight", F.coalesce(F.try_element_at(weights, F.col(name)), F.lit(0.0)))
    else:
        totals = totals.withColumn("weight", F.pow("weight", F.lit(target)))
    whole = totals.agg(F.sum("weight")).first()[0] or 1.0
    return totals.select(name, (F.col("weight") / whole).alias(f"{name}_share"))


def _fitted(cells: DataFrame, most: float) -> DataFrame:
    """``cells`` with factors of at most ``most`` that bring every value's tokens to its ``<name>_goal``.

    Each round scales every dimension once; the rounds end when no total is further than
    ``TOLERANCE`` from its goal, or after ``MAX_ROUNDS`` where goals contradict each other.
    Cells that have reached ``most`` leave what is missing to the others of their value.
    """
    for _ in range(MAX_ROUNDS):
        worst = F.lit(0.0)
        for name in DIMENSIONS:
            got, goal = F.col("tokens") * F.col("factor"), F.col(f"{name}_goal")
            now = cells.groupBy(name).agg(
                F.sum(got).alias("now"), F.sum(F.when(F.col("factor") >= most, got).otherwise(0.0)).alias("full"))
            more = F.when(F.col("now") > F.col("full"), (goal - F.col("full")) / (F.col("now") - F.col("full"))).otherwise(1.0)
            ratio = F.when(F.col("now") <= 0, 0.0).when(F.col("now") < goal, more).otherwise(goal / F.col("now"))
            off = F.when(F.col("now") > 0, F.abs(goal / F.col("now") - 1)).otherwise(0.0)
            cells = cells.join(now, name).withColumn("factor", F.least(F.lit(most), F.col("factor") * ratio))
            cells = cells.withColumn("moved", F.greatest(worst, off)).drop("now", "full")
            worst = F.col("moved")
        cells = cut(cells)
        if (cells.agg(F.max("moved")).first()[0] or 0.0) <= TOLERANCE:
            break
        cells = cells.drop("moved")
    return cells.drop("moved")


def raked(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float]) -> DataFrame:
    """``cells`` (``DIMENSIONS`` and ``tokens``) with the ``factor`` that fits all targets."""
    whole = cells.agg(F.sum("tokens")).first()[0] or 1
    for name in DIMENSIONS:
        goals = _target_shares(cells, name, targets[name])
        cells = cells.join(goals.select(name, (F.col(f"{name}_share") * whole).alias(f"{name}_goal")), name)
    return _fitted(cut(cells.withColumn("factor", F.lit(1.0))), float("inf")).select(*DIMENSIONS, "tokens", "factor")


def _reachable(cells: DataFrame, name: str, kept: float) -> DataFrame:
    """``(name, <name>_goal)``: goals that sum to ``kept`` tokens, none above what the value has.

    Values short of text get all of theirs; the others share the rest by their targets.
    """
    values = cut(cells.groupBy(name).agg(F.sum("tokens").alias("has"), F.sum(F.col("tokens") * F.col("factor")).alias("target")))
    level = 0.0
    while True:
        short = F.col("has") <= F.col("target") * level
        held, rest = values.agg(F.sum(F.when(short, F.col("has"))), F.sum(F.when(~short, F.col("target")))).first()
        higher = (kept - (held or 0)) / rest if rest else level
        if higher <= level * (1 + 1e-9):
            return values.select(name, F.least("has", F.col("target") * level).alias(f"{name}_goal"))
        level = higher


def chances(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float],
            least_kept: float = LEAST_KEPT) -> DataFrame:
    """The ``probability`` with which documents of each cell stay.

    At least ``least_kept`` of the tokens of all cells with a target above zero are kept.
    """
    cells = raked(cells, targets).where("factor > 0")
    largest, wanted, has = cells.agg(F.max("factor"), F.sum(F.col("tokens") * F.col("factor")), F.sum("tokens")).first()
    if not has or wanted / largest >= least_kept * has:
        return cells.select(*DIMENSIONS, (F.col("factor") / (largest or 1.0)).alias("probability"))
    goals = [_reachable(cells, name, least_kept * has) for name in DIMENSIONS]
    for name, goal in zip(DIMENSIONS, goals):
        cells = cells.join(goal, name)
    return _fitted(cut(cells.withColumn("factor", F.lit(1.0))), 1.0).select(*DIMENSIONS, F.col("factor").alias("probability"))


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | float] = DEFAULT_TARGETS, *,
          id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
          lang_column: str = "lang", seed: int = 17) -> DataFrame:
    """A sample of ``docs`` with the target mix: ``row`` (the document as it was), its cell, ``tokens`` and ``probability``.

    Tokens are the words of the text.  Null sources and languages form a value of their own,
    the empty string.  A document's fate follows from its id and the seed (from its text if it
    has no id), so a second run keeps the same ones and repeated rows share it.  Texts without a word weigh nothing and
    share the fate of their cell.
    """
    text = F.col(text_column)
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"), topic_of(text).alias("topic"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint").alias("tokens"),
        ((F.xxhash64(F.col(id_column), F.lit(seed), F.when(F.col(id_column).isNull(), text)) / 2.0**64) + 0.5).alias("draw"))
    cells = cut(marked.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    return marked.join(stored(chances(cells, targets), "mixing"), list(DIMENSIONS)).where("draw < probability").select(
        "row", *DIMENSIONS, "tokens", "probability")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a training mix takes, with their cell and the probability they had."""
    return mixed(table(spark, folder, "documents")).select("row.doc_id", *DIMENSIONS, "tokens", "probability")
