"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is the product of its letters'
vectors, each rotated by its place; a text is the sum of its trigrams' vectors, and a
language is the sum over its labelled texts.  A text gets the language whose vector
has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import table

DIMENSIONS = 1024
# Slot 0 stands for everything between words, 1 to 26 for a to z, the rest for other letters.
SLOTS = 64
TEXTS_PER_PRODUCT = 256
TRIGRAMS_PER_PRODUCT = 2048
UNDETERMINED = "und"


@cache
def _slots() -> np.ndarray:
    """The slot of every code point; letters that are neighbours in Unicode get different slots."""
    slots = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(128, 0x110000) if chr(c).isalpha()])
    slots[letters] = 27 + letters % (SLOTS - 27)
    slots[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return slots


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors for the first, second and third place of a trigram."""
    letters = np.random.default_rng(20_240_501).choice(np.array([-1, 1], np.float32), (SLOTS, DIMENSIONS))
    return np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters


def trigrams(text: str | None) -> np.ndarray:
    """Trigram numbers of a text's letters, in order; empty if it has no letter."""
    codes = _slots()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    return (codes[:-2] * SLOTS + codes[1:-1]) * SLOTS + codes[2:] if codes.any() else codes[:0]


def text_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """The sum of trigram vectors per text, a row each."""
    first, second, third = _letter_vectors()
    vectors = np.zeros((len(texts), DIMENSIONS), np.float64)
    codes = np.concatenate([np.zeros(0, np.int32), *texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found = np.flatnonzero(np.bincount(codes, minlength=SLOTS**3))
    places = np.zeros(SLOTS**3, np.int64)
    places[found] = np.arange(len(found))
    column = places[codes]
    for start in range(0, len(found), TRIGRAMS_PER_PRODUCT):
        part = found[start:start + TRIGRAMS_PER_PRODUCT]
        inside = (column >= start) & (column < start + len(part)) if len(found) > len(part) else slice(None)
        counts = np.bincount(owner[inside] * len(part) + column[inside] - start, minlength=len(texts) * len(part))
        bound = first[part // SLOTS**2] * second[part // SLOTS % SLOTS] * third[part % SLOTS]
        vectors += counts.reshape(len(texts), len(part)).astype(np.float32) @ bound
    return vectors


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summed vector per language of a task's ``(lang, text)`` rows, an element per row."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for start in range(0, len(batch), TEXTS_PER_PRODUCT):
            langs, texts = (column.to_pylist() for column in batch.slice(start, TEXTS_PER_PRODUCT).columns)
            for lang in set(langs):
                codes = np.concatenate([trigrams(t) for known, t in zip(langs, texts) if known == lang])
                sums[lang] = sums.get(lang, 0) + text_vectors([codes])[0]
    for lang, vector in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": range(DIMENSIONS),
                                          "value": vector.astype(np.int64)},
                                         pa.schema([("lang", pa.string()), ("place", pa.int32()), ("value", pa.int64())]))


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The vector of every language in ``(lang, text)`` rows; rows without a label are left out.

    What reaches the driver is one vector of ``DIMENSIONS`` numbers per language.
    """
    rows = (labelled.where("lang is not null").mapInArrow(_bundles, "lang string, place int, value bigint")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("vector")))
    return {row.lang: np.array(row.vector, np.float64) for row in rows.collect()}


def identify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score`` (the cosine, at least 0) for a text column.

    A text that is null or has no letter gets ``und`` and 0, as does every text when there
    are no profiles.  Equal cosines go to the language that comes first by name.
    """
    names = sorted(name for name, vector in profiles.items() if vector.any())
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
    prototypes = np.array([profiles[name] / np.linalg.norm(profiles[name]) for name in names])

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(texts), TEXTS_PER_PRODUCT):
            codes = [trigrams(t) for t in texts[start:start + TEXTS_PER_PRODUCT].to_pylist()]
            if not names:
                found += [(UNDETERMINED, 0.0)] * len(codes)
                continue
            vectors = text_vectors(codes)
            cosines = vectors @ prototypes.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            found += [(names[best], float(min(max(row[best], 0.0), 1.0))) if len(c) else (UNDETERMINED, 0.0)
                      for c, row, best in zip(codes, cosines, cosines.argmax(axis=1).tolist())]
        return pa.array([dict(zip(("lang_pred", "score"), f)) for f in found], kind)

    # Otherwise a filter on the result would make Spark predict twice, in two Python workers per task.
    return predict.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no profile learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from profiles of the labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    profiles = language_profiles(docs.where("not held_out").select("lang", "text"))
    return docs.select("doc_id", "held_out", identify(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", "found.*")
