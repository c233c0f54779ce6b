"""Whitening of embeddings: uncorrelated components of variance one, from a weighted covariance.

Entries become whole numbers first, so equal vectors are exactly equal.  Equal vectors form
one group whose size is its weight: sums, covariance and projection are computed once per
group and joined back to the rows.  Every task adds its groups into a matrix of its own, and
matrices of the size of one embedding's dimensions are all that is ever added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import cut, table

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Vectors with more than this share of all rows are joined by broadcast: there are fewer than a thousand.
FREQUENT = 0.001
# Below this share of the largest variance, a component is nothing but rounding.
LEAST_VARIANCE = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have equal lengths, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(groups: DataFrame, products: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``products(vectors, weights)``, a matrix, over all groups ``(vector, weight)``."""
    dtype = {"bigint": np.int64, "double": np.float64}[kind]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = products(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "data": [r.tobytes() for r in total]})

    def summed(lines: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(lines["data"].to_pylist()), dtype).reshape(lines.num_rows, -1).sum(axis=0)
        return pa.table({"line": lines["line"][:1], "data": [data.tobytes()]})

    lines = groups.select("vector", "weight").mapInArrow(partial, "line int, data binary")
    found = lines.groupBy("line").applyInArrow(summed, "line int, data binary").collect()
    return np.array([np.frombuffer(r.data, dtype) for r in sorted(found, key=lambda r: r.line)])


def _deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of ``(n * x - sum) ** 2``; null beyond 64 bits."""
    largest = max(abs(n * int(vectors.max()) - int(sums.min())), abs(n * int(vectors.min()) - int(sums.max())))
    if len(sums) * largest ** 2 < 1 << 63:
        return ((n * vectors - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * vectors.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [value if value < 1 << 63 else None for value in exact]


def whitened(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n``, ``deviation``, ``whitened`` and ``explained`` (arrays by component), ``identity_error``.

    Vectors that are null or empty, or hold a null or non-finite entry, take no part, nor do
    those whose length is not the most common one (of equally common ones, the smallest).
    Repeated rows count and return as often as they occur.  Components without any variance
    are left out, so a table of equal vectors has none.
    """
    entries = F.col(vector_column).cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = vectors.where(usable)
    length = rows.agg(F.mode(F.size(vector_column), True)).first()[0]
    whole = F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET)
    rows = rows.where(F.size(vector_column) == F.lit(length)).select(F.col(id_column).alias("vec_id"), whole.alias("vector"))
    groups = cut(rows.groupBy("vector").agg(F.count("*").alias("weight")))
    n = groups.agg(F.sum("weight")).first()[0] or 0
    if n:
        sums = _added(groups, lambda x, w: (x * w[:, None]).sum(axis=0)[None, :], "bigint")[0]
        mean = sums / n

        def covariance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred * w[:, None]).T @ centred

        values, axes = np.linalg.eigh(_added(groups, covariance, "double") / n)
        order = np.argsort(-values, kind="stable")[:components]
        order = order[values[order] > max(values.max(), 0) * LEAST_VARIANCE]
        explained = (values[order] / values.sum()).tolist()
        projection = axes[:, order] / np.sqrt(values[order])
    else:
        sums, mean, explained, projection = np.zeros(1, np.int64), np.zeros(1), [], np.zeros((1, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(_deviation(x, n, sums), pa.int64()),
                     pa.array(list((x - mean) @ projection), pa.list_(pa.float64()))], ["vector", "weight", "deviation", "whitened"])

    groups = cut(groups.mapInArrow(project, "vector array<bigint>, weight bigint, deviation bigint, whitened array<double>"))
    error = 0.0
    if explained:
        spread = _added(groups.select(F.col("whitened").alias("vector"), "weight"), lambda y, w: (y * w[:, None]).T @ y, "double")
        error = float(np.abs(spread / n - np.eye(len(explained))).max())
    frequent = groups.where(F.col("weight") > F.lit(FREQUENT * n))
    rare = groups.where(F.col("weight") <= F.lit(FREQUENT * n))
    found = rows.join(F.broadcast(frequent), "vector").unionByName(
        rows.join(F.broadcast(frequent.select("vector")), "vector", "left_anti").join(rare, "vector"))
    return found.select("vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each."""
    rows = whitened(table(spark, folder, "embeddings"))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "pair")
    return rows.select("vec_id", pairs, "n", "deviation", "identity_error").select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "pair.whitened", "pair.explained", "identity_error")
