"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of the
documents table, and returns the documents that go on.  The last one adds their tokens.
Stages are written as Parquet and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, language, mixing, near_copies, repeats
from tidewater.llm.shared import stored, table, unused

# From this score on, the language of the text replaces another label.  95% of the labelled
# documents that no profile learnt from reach it, and none of them gets another language.
SURE = 0.47


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, label those that have no language, and correct clearly wrong labels.

    Without any labelled text there is nothing to compare with, and labels stay as they are.
    """
    profiles = language.language_profiles(docs.select("lang", "text"))
    name = unused(docs, "found")
    found = docs.where(F.col("text").rlike(r"\p{L}")).withColumn(name, language.identify(F.col("text"), profiles))
    told = F.nullif(F.col(f"{name}.lang_pred"), F.lit(language.UNDETERMINED))
    lang = F.when(F.col(f"{name}.score") >= SURE, F.coalesce(told, "lang")).otherwise(F.coalesce("lang", told))
    return found.withColumn("lang", lang).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Ids may be null or repeat: a row is known by a hash of its id and text, and one without an
    id is kept only where its group has no other.
    """
    name = unused(docs, "row")
    rows = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    groups = near_copies.near_copy_groups(rows, id_column=name, carried=["doc_id"])
    order = F.struct(F.col("carried.doc_id").isNull(), "carried.doc_id", F.col("doc_id").alias("row"))
    first = groups.groupBy("component_id").agg(F.min(order)["row"].alias(name)).select(name)
    return rows.join(first, name, "left_semi").dropDuplicates([name, "doc_id"]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go."""
    found = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    found = found.where("n_removed = 0 or n_removed < n_words").select("row.*", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target weights."""
    return mixing.mixed(docs).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text as ``ids`` and their number as ``n_tokens``, in place of columns with these names."""
    ids = bpe.token_ids(F.col("text"), bpe.read_definition())
    return docs.withColumn("ids", ids).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("mix", target_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; the last stage's result is returned without being written."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, folder)
