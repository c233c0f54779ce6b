"""Blocked prefix scans: "so far" values per key in a given order.

A running value per key (total so far, maximum so far, previous row, row
number, ...) is usually written as a window function over
``partitionBy(key).orderBy(order)``.  That puts every row of a key into one
task, so one hot key holding a third of the rows would hold a third of the
work.  Here the order is cut into *blocks*, contiguous ranges of the order
column, and the scan runs in two levels:

1. inside each (key, block), an ordinary running window;
2. per (key, block), one summary row; a running window over those summaries
   gives what every earlier block of the key carries in;
3. the carry joins back on (key, block) and is combined with the local value.

Step 1 spreads a hot key over as many tasks as it has blocks.  Step 2 works on
one row per (key, block), far smaller than the rows, and reads the same
shuffle output as step 1.  The join in step 3 is planned on the partitioning
the local window already has, so only the small summary side moves.  Every aggregate used here is associative (sum, count,
max, min over numbers or structs), which is what makes the split exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"

# Block of rows whose order value is NULL; such rows sort first.
FIRST_BLOCK = -(2 ** 63)

# Target rows of all keys per block; the block width is derived from it.  A
# session setting (ROWS_PER_BLOCK_KEY) replaces this default without code changes.
ROWS_PER_BLOCK = 2_000_000
ROWS_PER_BLOCK_KEY = "spark.tidewater.rowsPerBlock"


@dataclass(frozen=True)
class Scan:
    """One running value: ``kind`` is sum, count, max, min or next of ``expr``.

    ``inclusive`` includes the current row; otherwise only earlier rows count
    (NULL, or 0 for count, when there are none).  With ``lag``, a row counts only for
    rows whose order value is at least so much larger; for all in later blocks it must be.

    ``next`` looks ahead: it is the first non-NULL value of all later rows.  Its ``expr`` is the
    name of a column, whose values must grow with the order.
    """

    name: str
    kind: str
    expr: Column | str
    inclusive: bool = True
    lag: int = 0


_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "next": F.min}
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _next(column: str) -> Column:
    return F.expr(f"lead({column}) IGNORE NULLS")


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry + local, carry, local)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    if kind == "next":
        return F.coalesce(local, carry)
    raise ValueError(f"unknown scan kind {kind}")


def block_width(df: DataFrame, value: Column, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Width of equal-width blocks over ``value`` holding about ``rows_per_block`` rows each.

    The width follows from the middle nine tenths of the values, so a few that lie far out
    (a clock in the wrong unit) do not widen the blocks of all others.  One small aggregate;
    its four numbers are all that reach the driver.  When ``rows_per_block`` is the
    default, the session setting ``spark.tidewater.rowsPerBlock`` applies if set.
    """
    if rows_per_block == ROWS_PER_BLOCK:
        rows_per_block = int(df.sparkSession.conf.get(ROWS_PER_BLOCK_KEY, str(ROWS_PER_BLOCK)))
    row = df.agg(F.percentile_approx(value, [0.05, 0.95], 1000).alias("middle"), F.count(value).alias("n")).first()
    if row is None or row["n"] == 0:
        return 1
    low, high = row["middle"]
    span = (int(high) - int(low) + 1) * 10 // 9
    blocks = max(1, -(-int(row["n"]) // max(1, rows_per_block)))
    return max(1, -(-span // blocks))


def blocks_of(value: Column, width: int) -> Column:
    """Block number of an integer order value; monotone, so blocks are contiguous ranges."""
    return F.floor(value / F.lit(width)).cast("long")


def prefix_scan(df: DataFrame, keys: list[str], order: list[Column], block: Column,
                scans: list[Scan], peers: bool = False, combine_first: bool = False) -> DataFrame:
    """Add one column per scan, computed per key in ``order``.

    ``block`` must be a non-decreasing function of ``order`` (for example the
    first order column divided into ranges), so that each block is a
    contiguous piece of every key's sequence.  Keys must not be NULL.  With
    ``peers`` (one order column, inclusive scans only) a row also counts the
    rows with an equal order value, like a RANGE frame; equal values always
    share a block.

    The block summaries take the rows that moved for the running windows, if Spark
    can reuse that shuffle, which needs the same columns on both branches.  Where
    they differ, ``combine_first`` keeps all rows from moving a second time: each task
    summarizes the rows that it reads, and only the summaries move.
    """
    # A non-nullable block number keeps the optimizer from inferring a not-null
    # filter on one branch only, which would make the two inputs differ.
    rows = df.withColumn(BLOCK, F.coalesce(block, F.lit(FIRST_BLOCK)))
    d = rows.repartition(*keys, BLOCK)
    local_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)

    def running(s: Scan) -> Column:
        if s.kind == "next":
            return _next(s.expr).over(local_window)
        if peers:
            return _AGG[s.kind](s.expr).over(local_window.rangeBetween(Window.unboundedPreceding, -s.lag))
        return _AGG[s.kind](s.expr).over(local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow if s.inclusive else -1))

    local = d.withColumns({f"_l_{s.name}": running(s) for s in scans})
    summaries = (rows if combine_first else d).groupBy(*keys, BLOCK).agg(*[_AGG[s.kind](s.expr).alias(f"_b_{s.name}") for s in scans])
    blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    carry = summaries.select(*keys, BLOCK, *[
        (_next(f"_b_{s.name}").over(blocks) if s.kind == "next" else _CARRY[s.kind](F.col(f"_b_{s.name}")).over(earlier)).alias(
            f"_c_{s.name}") for s in scans
    ])
    joined = local.join(carry, on=[*keys, BLOCK], how="inner")
    out = joined.withColumns({
        s.name: _combine(s.kind, F.col(f"_c_{s.name}"), F.col(f"_l_{s.name}")) for s in scans
    })
    drop = [BLOCK] + [f"_l_{s.name}" for s in scans] + [f"_c_{s.name}" for s in scans]
    return out.drop(*drop)


def arrival_micros(ts_col: str = "pt") -> Column:
    return F.unix_micros(F.col(ts_col))


def arrival_scan(df: DataFrame, keys: list[str], scans: list[Scan], time_col: str = "pt",
                 tie_col: str = "seq", rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """``prefix_scan`` in arrival order: by ``time_col`` (a timestamp), then ``tie_col``.

    ``width`` (microseconds of arrival time per block) is measured on ``df``
    when not given; pass one measured on the raw source to skip that job.
    """
    micros = arrival_micros(time_col)
    width = width or block_width(df, micros, rows_per_block)
    return prefix_scan(df, keys, [F.col(time_col), F.col(tie_col)], blocks_of(micros, width), scans)


def numeric_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                 rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """``prefix_scan`` ordered by integer columns, blocked on the first of them (``width`` units per block)."""
    first = F.col(order[0])
    width = width or block_width(df, first, rows_per_block)
    return prefix_scan(df, keys, [F.col(c) for c in order], blocks_of(first, width), scans)
