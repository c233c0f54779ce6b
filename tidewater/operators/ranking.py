"""Top-N and ranking.

``row_number() <= n`` over a partitioned window is planned by Spark as a
``WindowGroupLimit``: a partial limit runs before the shuffle, so at most n
rows per group and input split cross the network, even for a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.operators.scan import FIRST_BLOCK, ROWS_PER_BLOCK, arrival_micros, block_width, blocks_of


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rn") -> DataFrame:
    """The first ``n`` rows of each key group in ``order``, numbered 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def most_frequent(df: DataFrame, group: list[str], value: str, n: int, rank_col: str = "rn",
                  count_col: str = "cnt") -> DataFrame:
    """Per group, the ``n`` most frequent values: count desc, then value asc.

    Two stages: a (group, value) count with map-side combine, then a ranked
    limit over the small count table.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias(count_col))
    return top_n(counts, group, [F.col(count_col).desc(), F.col(value).asc()], n, rank_col)


def _with_running_top(df: DataFrame, order: WindowSpec, value: str, k: int, start: str | None = None) -> DataFrame:
    """Add the k largest values so far: ``_top1`` to ``_topk`` with the row's own, ``_before1`` to ``_beforek`` without.

    A value that arrives at a place either stays there or moves on to the next
    one, where the smaller of it and the value held so far arrives.  So each
    place holds the running maximum of what arrives at it.  ``start`` is the
    prefix of columns with the values held before the first row.
    """
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in1", F.col(value))
    for i in range(1, k + 1):
        before, arriving = F.col(f"_before{i}"), F.col(f"_in{i}")
        held = F.max(arriving).over(earlier)
        df = df.withColumn(f"_before{i}", F.greatest(held, F.col(f"{start}{i}")) if start else held)
        df = df.withColumns({f"_top{i}": F.greatest(before, arriving),
                             f"_in{i + 1}": F.when(before.isNotNull() & arriving.isNotNull(), F.least(before, arriving))})
    return df


def running_top_k(df: DataFrame, keys: list[str], value: str, k: int, out: str = "topk",
                  time_col: str = "pt", tie: str = "seq", rows_per_block: int = ROWS_PER_BLOCK,
                  width: int | None = None) -> DataFrame:
    """Per row, the ``k`` largest non-NULL values of its key so far in arrival order, descending, repeats kept.

    The arrival order is cut into blocks, so a hot key is spread over its
    blocks.  A ranked limit keeps k values per (key, block); a running top k
    over those few rows gives what each block starts with.
    """
    micros = arrival_micros(time_col)
    width = width or block_width(df, micros, rows_per_block)
    d = df.withColumn("_blk", blocks_of(micros, width))
    best = top_n(d.select(*keys, "_blk", value), [*keys, "_blk"], [F.col(value).desc_nulls_last()], k, "_rank")
    carry = _with_running_top(best, Window.partitionBy(*keys).orderBy("_blk", "_rank"), value, k).where("_rank = 1").select(
        *keys, "_blk", *[F.col(f"_before{i}").alias(f"_carry{i}") for i in range(1, k + 1)])
    rows = _with_running_top(d.join(carry, [*keys, "_blk"], "left"),
                             Window.partitionBy(*keys, "_blk").orderBy(time_col, tie), value, k, "_carry")
    return rows.select(*df.columns, F.array_compact(F.array(*[f"_top{i}" for i in range(1, k + 1)])).alias(out))


def record_candidates(df: DataFrame, keys: list[str], value: str, k: int, part: Column) -> DataFrame:
    """All rows that were among the ``k`` largest of their key when they arrived, and few others.

    ``part`` numbers contiguous parts of the arrival order.  Once ``k`` earlier parts have each had
    a value as large as a row's, that row cannot come in any more.  This needs one number per part,
    so most rows can be left out before the rest is sorted.  Of equal values, the first one counts.
    """
    rows = df.withColumn("_part", F.coalesce(part, F.lit(FIRST_BLOCK)))
    highest = rows.groupBy(*keys, "_part").agg(F.max(value).alias("_highest"))
    bounds = _with_running_top(highest, Window.partitionBy(*keys).orderBy("_part"), "_highest", k).select(
        *keys, "_part", F.col(f"_before{k}").alias("_bound"))
    return rows.join(bounds, [*keys, "_part"]).where(F.col("_bound").isNull() | (F.col(value) > F.col("_bound"))).select(*df.columns)
