"""Routing, expansion, partitioning and joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def right_join_small(big: DataFrame, small: DataFrame, big_key: str, small_key: str) -> DataFrame:
    """Right outer join of a large table to a dimension table, whatever the size of either.

    A native right join can neither broadcast its right side nor split a hot key of its left
    side, so it is made of the matched pairs (an inner join, which can do both) and the
    small side's rows whose key the large side never has (an anti join against its distinct
    keys, which are aggregated before the shuffle).
    """
    return _with_unmatched(big, small, big_key, small_key, "inner")


def full_join_small(big: DataFrame, small: DataFrame, big_key: str, small_key: str) -> DataFrame:
    """Full outer join of a large table and a dimension table: a left join plus the unmatched small rows."""
    return _with_unmatched(big, small, big_key, small_key, "left")


def _with_unmatched(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str) -> DataFrame:
    joined = big.join(small, big[big_key] == small[small_key], how)
    keys = big.select(F.col(big_key).alias("_k")).distinct()
    unmatched = small.join(keys, small[small_key] == keys["_k"], "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def expand_by_key(df: DataFrame, key: str, outputs: dict[str, list[Column]], tie: str = "seq") -> DataFrame:
    """Zero or more text outputs per row chosen by the row's key value.

    ``outputs`` maps a key value to the columns it emits, in order; other
    keys emit nothing.  Result: (tie, pos, value).
    """
    choice = None
    for k, cols in outputs.items():
        arr = F.array(*[c.cast("string") for c in cols])
        choice = F.when(F.col(key) == F.lit(k), arr) if choice is None else choice.when(F.col(key) == F.lit(k), arr)
    rows = df.where(F.col(key).isin(list(outputs))).select(tie, F.posexplode(choice).alias("pos", "value"))
    return rows.select(tie, F.col("pos").cast("int"), "value")


def with_modulo_partition(df: DataFrame, key: str, n: int, out: str = "part") -> DataFrame:
    """Add ``out`` = key modulo n as a non-negative remainder."""
    return df.withColumn(out, F.pmod(F.col(key), F.lit(n)).cast("int"))


def place_by_partition(df: DataFrame, part: str, n: int) -> DataFrame:
    """Physically place rows so that partition i holds exactly the rows with ``part`` = i.

    ``repartitionById`` uses the column's value as the partition number
    (plain ``repartition`` would hash it).
    """
    return df.repartitionById(n, F.col(part))


def by_key(df: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Put rows with equal ``key`` in the same partition (a hash shuffle)."""
    return df.repartition(n, key) if n else df.repartition(key)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin)."""
    return df.repartition(n)


def gather(df: DataFrame) -> DataFrame:
    """All rows in one partition; only for small results, such as a final report."""
    return df.coalesce(1)
