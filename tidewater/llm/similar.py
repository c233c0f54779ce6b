"""Near copies of documents by MinHash with both ends: links at a Jaccard similarity of 0.85 or more.

A text is the set of its distinct word shingles.  Under a random permutation of all
shingles, two sets have the same smallest member with a probability equal to their
similarity, and the same holds for the largest.  Every permutation therefore gives two
values of the signature for one evaluation.  Five values of different permutations make a
band, and texts that agree in a band are compared on their full sets.  Of two texts at the
threshold, one pair in ten million shares no band.

A group of near copies can hold a large part of all texts, so its pairs are never listed.
Texts with equal sets count once.  In every band each text is first compared with one
pivot, which joins most groups.  Texts that met the same pivot and are still apart are
then packed into chunks by group, and whole chunks are compared; chunks of one and the
same group have nothing left to find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tidewater.llm.links import component_labels
from tidewater.llm.shared import cut, table

SHINGLE_WORDS = 3
PERCENT = 85
PERMUTATIONS = 70
BAND_VALUES = 5
# A set that differs from another at this similarity has six members at least; smaller ones only have equals.
LEAST_MEMBERS = PERCENT // (100 - PERCENT) + 1
SHINGLES_PER_STEP = 20_000
# Tasks over which the texts compared with one pivot are spread.
SALTS = 64
# Bytes of sets in one chunk.
CHUNK = 1 << 20

# Odd multipliers permute the 64-bit numbers.
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a UTF-8 text's distinct word shingles, A to Z lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    digest = xxhash.xxh3_64_digest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    return np.unique(np.frombuffer(b"".join([digest(joined[a:z]) for a, z in spans]), np.uint64))


def band_keys(members: np.ndarray) -> list[int]:
    """One key per band of the set's smallest and largest members under every permutation."""
    low, high = np.full(PERMUTATIONS, ~np.uint64(0)), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(members), SHINGLES_PER_STEP):
        places = members[at:at + SHINGLES_PER_STEP, None] * _MULTIPLIERS
        low, high = np.minimum(low, places.min(axis=0)), np.maximum(high, places.max(axis=0))
    bands = np.concatenate([low, high]).reshape(-1, BAND_VALUES)
    return [xxhash.xxh3_64_intdigest(band.tobytes(), number) - (1 << 63) for number, band in enumerate(bands)]


def _signed(text: Column, width: int) -> Column:
    """``n_shingles``, a digest of the set (null if empty) and its band keys (null if only equal sets can match)."""

    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,keys:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, keys = [], [], []
        for value in texts:
            members = shingle_set(value.as_py(), width)
            sizes.append(len(members))
            digests.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
            keys.append(band_keys(members) if len(members) >= LEAST_MEMBERS else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n_shingles", "digest", "keys"])

    return sign(text.cast("binary"))


@F.arrow_udf(BinaryType())
def _members(texts: pa.Array, widths: pa.Array) -> pa.Array:
    return pa.array([shingle_set(t.as_py(), w.as_py()).tobytes() for t, w in zip(texts, widths)], pa.binary())


@F.arrow_udf(LongType())
def _shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many members two sorted sets have in common."""
    counts = []
    for a, b in zip(left, right):
        both = np.concatenate([np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)])
        both.sort(kind="stable")
        counts.append(int((both[1:] == both[:-1]).sum()))
    return pa.array(counts, pa.int64())


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(a, b, linked)`` of distinct pairs, from their full sets ``(node, members)``."""
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)))
    left = pairs.select("a", "salt").distinct().join(sets.select(F.col("node").alias("a"), F.col("members").alias("left")), "a")
    pairs = pairs.join(left, ["a", "salt"]).join(sets.select(F.col("node").alias("b"), F.col("members").alias("right")), "b")
    both = pairs.select("a", "b", _shared("left", "right").alias("shared"),
                        ((F.length("left") + F.length("right")) / 8).cast("bigint").alias("size"))
    return both.select("a", "b", (100 * F.col("shared") >= PERCENT * (F.col("size") - F.col("shared"))).alias("linked"))


def _chunk_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between differently labelled texts of two chunks, one per text and label."""
    for batch in batches:
        found: list[tuple[int, int]] = []
        for pair in batch.to_pylist():
            right = pair["right"]
            sizes = np.array([len(t["members"]) // 8 for t in right])
            labels = np.array([t["label"] for t in right])
            members = np.frombuffer(b"".join([t["members"] for t in right]), np.uint64)
            known, places = np.unique(members, return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for text in pair["left"]:
                own = np.frombuffer(text["members"], np.uint64)
                there = np.zeros(len(known), np.int64)
                at = np.searchsorted(known, own).clip(max=len(known) - 1)
                there[at[known[at] == own]] = 1
                shared = np.add.reduceat(there[places], starts)
                linked = (100 * shared >= PERCENT * (len(own) + sizes - shared)) & (labels != text["label"])
                _, first = np.unique(labels[linked], return_index=True)
                found += [(text["node"], right[i]["node"]) for i in np.flatnonzero(linked)[first]]
        columns = zip(*found) if found else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def _links_apart(met: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts that met the same pivot ``a`` and still have different labels."""
    placed = met.select("a", F.col("b").alias("node")).join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = placed.groupBy("a").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first < last")
    placed = cut(placed.join(apart.select("a"), "a").join(sets, "node"))
    # A label that fills chunks has chunks of its own; the others share some.
    sums = placed.groupBy("a", "label").agg(F.sum(F.length("members")).alias("bytes"))
    sums = sums.withColumn("own", F.when(F.col("bytes") >= CHUNK, F.col("label")).otherwise(F.lit(-1)))
    shares = sums.groupBy("a", "own").agg((F.floor(F.sum("bytes") / CHUNK) + 1).alias("parts"))
    places = sums.select("a", "label", "own").join(shares, ["a", "own"])
    part = F.pmod(F.xxhash64(F.when(F.col("own") < 0, F.col("label")).otherwise(F.col("node"))), F.col("parts"))
    chunks = placed.join(places, ["a", "label"]).groupBy("a", "own", part.alias("part")).agg(
        F.collect_list(F.struct("node", "label", "members")).alias("left"))
    chunks = cut(chunks)
    others = chunks.select("a", F.col("own").alias("other"), F.col("part").alias("other_part"), F.col("left").alias("right"))
    differ = (F.col("own") < 0) | (F.col("own") != F.col("other"))
    once = F.struct("own", "part") <= F.struct(F.col("other").alias("own"), F.col("other_part").alias("part"))
    return chunks.join(others, "a").where(differ & once).select("left", "right").mapInArrow(_chunk_links, "a bigint, b bigint")


def similar_links(keyed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all similar sets, from ``(key, node)`` rows and the sets of their nodes."""
    pivots = keyed.groupBy("key").agg(F.min("node").alias("a"))
    pairs = keyed.join(pivots, "key").where("a < node").select("a", F.col("node").alias("b")).distinct()
    met = cut(_compared(pairs, sets))
    links = met.where("linked").select("a", "b")
    return links.unionByName(_links_apart(met, component_labels(links), sets))


def similar_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it reaches over links.

    Texts without words have an empty set and are linked with nothing.  A row without an id
    belongs to its group but never names it; a group of such rows alone has a null name.
    Rows that repeat an id are separate texts.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("mark"), F.col(text_column).alias("text"))
    marked = cut(rows.select("doc_id", "mark", _signed(F.col("text"), shingle_words).alias("s")).select("doc_id", "mark", "s.*"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "mark")).alias("row")
    classes = marked.where("digest is not null").groupBy("digest").agg(first, F.first("keys").alias("keys"))
    classes = cut(classes.select("digest", "row.doc_id", "row.mark", "keys", F.monotonically_increasing_id().alias("node")))
    keyed = classes.select("node", F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    keyed = cut(keyed.join(met.select("key"), "key"))
    # Only texts that share a band are read again, one for every set.
    wanted = keyed.select("node").distinct().join(classes, "node").select("node", F.col("doc_id").alias("id"), F.col("mark").alias("text_mark"))
    found = rows.join(wanted, (F.col("mark") == F.col("text_mark")) & F.col("doc_id").eqNullSafe(F.col("id")))
    sets = cut(found.dropDuplicates(["node"]).select("node", _members(F.col("text").cast("binary"), F.lit(shingle_words)).alias("members")))
    labels = component_labels(similar_links(keyed, sets))
    names = labels.join(classes.select("node", "doc_id"), "node").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(labels.join(names, "label"), "node", "left").select(
        "digest", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    return marked.join(cut(named), "digest", "left").select("doc_id", "n_shingles", F.when(
        F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set, its group of near copies, and whether it is the one to keep."""
    groups = similar_groups(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
