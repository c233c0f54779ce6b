"""Nearest neighbours by cosine: products of 8-bit blocks first, exact scores for what may win.

Vectors are scaled to length one, rounded to 8 bits with a scale of their own, and packed
into blocks.  A tile multiplies a block of queries with a block of candidates.  How far
rounding can shift a product is bounded by the lengths of the two rounding errors, so
only candidates whose upper bound reaches the k-th best lower bound are computed again
in double precision.  Each task keeps a heap of k per query over its tiles, and the
tasks' heaps are merged by rank.  Nothing is lost: the result is exact.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import cut, table

BLOCK = 4096
# Query blocks that one task of the grid holds.
QUERY_BLOCKS = 16
# Products of 8-bit numbers over so many dimensions are exact in 32-bit floating point.
EXACT_DIMENSIONS = 1024
BLOCKS = "size int, ids binary, vectors binary"
FOUND = "query_id bigint, vec_id bigint, score double"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``(id, vector)`` rows into blocks of equal dimension; a row is in a block only once.

    Repeats within a block would take the places of other rows among its k best.
    """
    waiting: dict[int, dict[tuple[int, bytes], None]] = defaultdict(dict)

    def packed(size: int) -> pa.RecordBatch:
        ids, vectors = zip(*waiting.pop(size))
        return pa.RecordBatch.from_pydict(
            {"size": pa.array([size], pa.int32()), "ids": [np.array(ids, np.int64).tobytes()],
             "vectors": [b"".join(vectors)]})

    for batch in batches:
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = vector.values.to_numpy(zero_copy_only=False) + 0.0  # -0.0 becomes 0.0
            waiting[len(values)][key, values.tobytes()] = None
            if len(waiting[len(values)]) == BLOCK:
                yield packed(len(values))
    for size in list(waiting):
        yield packed(size)


class _Rounded:
    """A block's unit vectors in 8 bits, with what rounding left over."""

    def __init__(self, ids: bytes, vectors: bytes, size: int) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(-1, size)
        largest = np.abs(self.vectors).max(axis=1, keepdims=True)
        # Scale first, so that squares neither overflow nor vanish.
        self.vectors = self.vectors / largest
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        unit = self.vectors / self.lengths[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        near = self.codes * self.scale[:, None]
        self.error = np.sqrt(((unit - near) ** 2).sum(axis=1))
        self.near_length = np.sqrt((near * near).sum(axis=1))


def _tile(queries: _Rounded, rows: _Rounded, k: int) -> Iterator[tuple[int, float, int]]:
    """``(query, score, row)`` for at least the k best rows per query, the query's own row left out."""
    product = np.zeros((len(queries.ids), len(rows.ids)))
    for start in range(0, queries.codes.shape[1], EXACT_DIMENSIONS):
        part = slice(start, start + EXACT_DIMENSIONS)
        product += queries.codes[:, part].astype(np.float32) @ rows.codes[:, part].astype(np.float32).T
    product *= queries.scale[:, None] * rows.scale
    margin = queries.error[:, None] + queries.near_length[:, None] * rows.error + 1e-9
    product[queries.ids[:, None] == rows.ids] = -np.inf
    lower = product - margin
    kth = min(k, len(rows.ids))
    bar = np.partition(lower, -kth, axis=1)[:, -kth]
    for at, survivors in enumerate(product + margin >= bar[:, None]):
        chosen = np.flatnonzero(survivors & np.isfinite(product[at]))
        scores = (rows.vectors[chosen] * queries.vectors[at]).sum(axis=1) / (rows.lengths[chosen] * queries.lengths[at])
        best = np.lexsort((rows.ids[chosen], -scores))[:k]
        yield from zip([int(queries.ids[at])] * len(best), scores[best].tolist(), rows.ids[chosen[best]].tolist())


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, *, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest cosine to each query: ``query_id, rank, vec_id, score``.

    Ranks start at 1 and ties go to the smaller id; with fewer other rows, all are returned.
    Vectors that are null, empty or zero, or that hold a null or non-finite number, take no
    part, and only vectors of the query's dimension compare with it.  Rows that repeat an id
    and its vector count as one.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) \
        & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query"))
    blocks = rows.select("vec_id", "vector").mapInArrow(_blocks, BLOCKS)
    asked = cut(rows.where("is_query").select("vec_id", "vector").mapInArrow(_blocks, BLOCKS))
    # The product is a grid of tasks: every candidate block meets every query block of its dimension in one of them.
    across = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = asked.count() // QUERY_BLOCKS + 1
    place, every = (lambda n: F.pmod(F.xxhash64("ids"), F.lit(n))), (lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    blocks = blocks.withColumn("column", place(across)).withColumn("line", every(down))
    asked = asked.withColumn("line", place(down)).withColumn("column", every(across)).select(
        "size", "line", "column", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    tiles = blocks.join(asked, ["size", "line", "column"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for batch in batches:
            for tile in batch.to_pylist():
                queries = _Rounded(tile["query_ids"], tile["queries"], tile["size"])
                for query, score, row in _tile(queries, _Rounded(tile["ids"], tile["vectors"], tile["size"]), k):
                    entry, heap = (score, -row), heaps[query]
                    if entry in heap:
                        continue  # a repeated row
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)
        found = [(query, -row, score) for query, heap in heaps.items() for score, row in heap]
        columns = zip(*found) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = tiles.mapInArrow(search, FOUND).distinct().withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of ``embeddings``, among all rows."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
