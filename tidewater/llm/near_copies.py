"""Near copies of documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits, one per bit of the hashes of the text's word shingles: set if
it is set in over half of them.  Texts whose fingerprints differ in few bits are linked,
and linked texts form groups.

To find links without comparing all pairs, a fingerprint is cut into four segments of 16
bits.  The binary Golay code has a codeword within three bits of every 23-bit word, so a
segment (padded with zeros) can be named by its codeword's index.  A segment publishes
the index of its own codeword, and looks for those of all words one bit away as well;
segments that differ in one bit therefore always meet.  With at most four differing bits
in all, one of these holds, and each has its keys:

- two segments are equal: both segments, exactly;
- one is equal, and the others differ in one, one, and one or two bits: the equal segment
  with the index of one of two others;
- none is equal, so each differs in one bit: the indices of two segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.links import component_labels
from tidewater.llm.shared import cut, table

MAX_DISTANCE = 4
SEED = 42
SHINGLES_PER_STEP = 200_000
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The SimHash of a UTF-8 text's word shingles, A to Z lower-cased; 0 for None and for no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), SHINGLES_PER_STEP):
        spans = zip(starts[at:at + SHINGLES_PER_STEP].tolist(), ends[at:at + SHINGLES_PER_STEP].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:z], SEED) for a, z in spans]), np.uint8)
        votes += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """``fingerprint`` of a text column, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash(text.cast("binary"))


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return words


@cache
def _codeword_indices() -> tuple[np.ndarray, np.ndarray]:
    """For every 16-bit word: its codeword's index, and the indices of all words at most one bit away."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    error_of = np.zeros(2048, np.int64)
    error_of[_remainders(errors)] = errors
    words = np.arange(1 << 16)
    own = (words ^ error_of[_remainders(words)]) >> 11
    near = np.stack([own, *(own[words ^ (1 << bit)] for bit in range(16))], axis=1)
    return own, near


def _key(kind: int, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return np.int64(kind) << 32 | high << 16 | low


def match_keys(prints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys that fingerprints publish, and keys they look for.

    Of any two fingerprints at most ``MAX_DISTANCE`` bits apart, each looks for a key the other publishes.
    """
    own_index, near_index = _codeword_indices()
    segments = [(prints.view(np.uint64) >> np.uint64(16 * s) & np.uint64(0xFFFF)).astype(np.int64) for s in range(4)]
    own = [own_index[s] for s in segments]
    near = [near_index[s] for s in segments]
    published, sought = [], []
    for kind, (a, b) in enumerate(combinations(range(4), 2)):
        published.append(_key(kind, segments[a], segments[b])[:, None])
        sought.append(published[-1])
    for equal in range(4):
        for other in ((equal + 1) % 4, (equal + 2) % 4):
            kind = 8 + 4 * equal + other
            published.append(_key(kind, segments[equal], own[other])[:, None])
            sought.append(_key(kind, segments[equal][:, None], near[other]))
    published.append(_key(32, own[0], own[1])[:, None])
    sought.append(_key(32, near[0][:, :, None], near[1][:, None, :]).reshape(len(prints), -1))
    return [np.concatenate(p) for p in zip(*published)], [np.unique(np.concatenate(s)) for s in zip(*sought)]


def _match_key_columns(prints: pa.Array) -> pa.Array:
    published, sought = match_keys(prints.to_numpy(zero_copy_only=False).astype(np.int64))
    kind = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(published, kind), pa.array(sought, kind)], ["published", "sought"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between rows ``(fingerprint, node)`` at most ``MAX_DISTANCE`` bits apart.

    Fingerprints must be distinct.  No pair of them is compared unless it shares a key.
    """
    keys = F.arrow_udf(_match_key_columns, "struct<published:array<bigint>,sought:array<bigint>>")
    # Every fingerprint grows into dozens of keys: a set number of tasks makes them, however small the input is.
    # By fingerprint alone the rows are placed already, and Spark would leave this step out.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = cut(prints.repartition(tasks, "fingerprint", "node").withColumn("keys", keys("fingerprint")))
    published = keyed.select(F.col("fingerprint").alias("f"), F.col("node").alias("a"), F.explode("keys.published").alias("key"))
    sought = keyed.select(F.col("fingerprint").alias("g"), F.col("node").alias("b"), F.explode("keys.sought").alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= MAX_DISTANCE)
    return published.join(sought, "key").where(near).select("a", "b")


def near_copy_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 4, carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed) and ``component_id``.

    Columns named in ``carried`` come along in a struct of that name.

    ``component_id`` is the smallest id among all documents reachable over links.  Equal
    fingerprints count as one node, so a group of exact copies costs one comparison however
    large it is.  Null and wordless texts have fingerprint 0 and are linked like any other.
    """
    more = [F.struct(*carried).alias("carried")] if carried else []
    marked = cut(docs.select(F.col(id_column).alias("doc_id"),
                             fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint"), *more))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    labels = component_labels(fingerprint_links(prints))
    named = cut(prints.join(labels, "node", "left").select("fingerprint", F.coalesce("label", "node").alias("component_id")))
    return marked.join(named, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", *(["carried"] if carried else []))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint (16 hex digits) and the group of every document."""
    groups = near_copy_groups(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
