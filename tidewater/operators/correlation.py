"""Correlation of many series with each other, by products of matrix blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sums over the shared times of two series from which their correlation follows.
SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def _shared_sums(size: int):
    """Sums for every pair of series of two blocks (``_a`` <= ``_b``) over the times at which both have a value."""

    def sums(block: pd.DataFrame) -> pd.DataFrame:
        a, b = int(block["_a"].iloc[0]), int(block["_b"].iloc[0])
        times, row = np.unique(block["_time"].to_numpy(), return_inverse=True)
        place, value = block["_place"].to_numpy(), block["_value"].to_numpy()
        sides = []
        for first in (a * size, b * size):
            own = (place >= first) & (place < first + size)
            values, known = np.zeros((len(times), size)), np.zeros((len(times), size))
            values[row[own], place[own] - first] = value[own]
            known[row[own], place[own] - first] = 1
            sides.append((values, known))
        (x, in_x), (y, in_y) = sides
        products = [in_x.T @ in_y, x.T @ in_y, in_x.T @ y, (x * x).T @ in_y, in_x.T @ (y * y), x.T @ y]
        i, j = np.nonzero(products[0])
        if a == b:
            i, j = i[i < j], j[i < j]
        found = {"_group": block["_group"].iloc[0], "_i": i + a * size, "_j": j + b * size}
        return pd.DataFrame(found | {name: p[i, j] for name, p in zip(SUMS, products)})

    return sums


def correlations(values: DataFrame, group: str, key: str, time: str, value: str, least: int, size: int = 200,
                 times_per_block: int = 5000) -> DataFrame:
    """Pearson's ``r`` of every two series (``key``) of a group over the times that both have, in both directions.

    Gives ``group``, ``key``, ``other``, ``r``, the number of shared times ``n`` and ``mean_diff``, the mean of
    the series less the other's.  Pairs with fewer than ``least`` shared times or a constant side are left out.
    ``values`` holds one value per series and time, without nulls; ``time`` is an integer.

    Series are numbered within their group and cut into blocks of ``size``, times into blocks of
    ``times_per_block``.  A task multiplies two small matrices, so neither a large group nor a
    long history gathers in one, and only sums per pair are shuffled, not pairs of values.
    """
    series = values.select(F.col(group).alias("_group"), F.col(key).alias("_key")).distinct().withColumn(
        "_place", F.row_number().over(Window.partitionBy("_group").orderBy("_key")) - 1)
    blocks = series.groupBy("_group").agg(F.floor(F.max("_place") / size).cast("int").alias("_last"))
    named = values.select(F.col(group).alias("_group"), F.col(key).alias("_key"), F.col(time).alias("_time"),
                          F.col(value).cast("double").alias("_value"))
    own = F.floor(F.col("_place") / size).cast("int")
    rows = named.join(series, ["_group", "_key"]).join(blocks, "_group").withColumn("_with", F.explode(F.sequence(F.lit(0), "_last")))
    rows = rows.select("_group", F.least(own, "_with").alias("_a"), F.greatest(own, "_with").alias("_b"),
                       F.floor(F.col("_time") / times_per_block).alias("_span"), "_place", "_time", "_value")
    schema = "_group string, _i int, _j int, " + ", ".join(f"{name} double" for name in SUMS)
    sums = rows.groupBy("_group", "_a", "_b", "_span").applyInPandas(_shared_sums(size), schema)
    pairs = sums.groupBy("_group", "_i", "_j").agg(*[F.sum(name).alias(name) for name in SUMS]).where(F.col("n") >= least)
    spread_x, spread_y = F.expr("n * xx - x * x"), F.expr("n * yy - y * y")
    # What rounding leaves of a constant series is far below one part in 10^12.
    varies = (spread_x > F.expr("n * xx * 1e-12")) & (spread_y > F.expr("n * yy * 1e-12"))
    r = F.expr("n * xy - x * y") / F.sqrt(spread_x) / F.sqrt(spread_y)
    pairs = pairs.where(varies).select("_group", "_i", "_j", r.alias("r"), F.col("n").cast("bigint").alias("n"), F.expr("(x - y) / n").alias("d"))
    both = pairs.select("_group", "r", "n", F.inline(F.array(
        F.struct(F.col("_i").alias("_own"), F.col("_j").alias("_other"), F.col("d").alias("mean_diff")),
        F.struct(F.col("_j").alias("_own"), F.col("_i").alias("_other"), (-F.col("d")).alias("mean_diff")))))
    for place, name in (("_own", key), ("_other", "other")):
        both = both.join(series.select("_group", F.col("_place").alias(place), F.col("_key").alias(name)), ["_group", place])
    return both.select(F.col("_group").alias(group), key, "other", "r", "n", "mean_diff")
