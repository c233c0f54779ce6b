"""Stream-style joins expressed on DataFrames.

* Window join: both sides get their tumbling window and join on (key, window),
  which also spreads a hot key over its windows.
* Interval join: an equi-join on (key, time bucket) plus the exact range
  test.  Each right row sits in one bucket; each left row probes the two or
  three buckets its range touches, so every pair is found exactly once and a
  hot key is split by time.
* As-of join: the latest entry of a slowly changing table at or before each
  row's time.  Both sides are merged into one order and the latest entry is
  carried forward with a blocked running maximum, so neither side is
  broadcast and a hot key is split by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import ROWS_PER_BLOCK, Scan, block_width, blocks_of, prefix_scan
from tidewater.operators.windows import ms_ts, tumbling_start


def window_join(left: DataFrame, right: DataFrame, key: str, ts_ms: str, size_ms: int) -> DataFrame:
    """Pairs of left and right rows with equal key in the same tumbling window.

    Columns of the sides are prefixed ``l_`` and ``r_``; ``window_start`` is added.
    """
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns]).withColumn(
        "_w", tumbling_start(f"l_{ts_ms}", size_ms))
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns]).withColumn(
        "_w", tumbling_start(f"r_{ts_ms}", size_ms))
    j = l.join(r, (l[f"l_{key}"] == r[f"r_{key}"]) & (l["_w"] == r["_w"]), "inner")
    return j.withColumn("window_start", ms_ts(l["_w"])).drop("_w")


def interval_join(left: DataFrame, right: DataFrame, key: str, ts_ms: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal key and left.ts + lower <= right.ts <= left.ts + upper (bounds included).

    Columns of the sides are prefixed ``l_`` and ``r_``.
    """
    width = max(1, upper_ms - lower_ms)
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    lt = F.col(f"l_{ts_ms}")
    l = l.withColumn("_b", F.explode(F.sequence(F.floor((lt + F.lit(lower_ms)) / F.lit(width)).cast("long"),
                                                F.floor((lt + F.lit(upper_ms)) / F.lit(width)).cast("long"))))
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    r = r.withColumn("_b", F.floor(F.col(f"r_{ts_ms}") / F.lit(width)).cast("long"))
    cond = ((l[f"l_{key}"] == r[f"r_{key}"]) & (l["_b"] == r["_b"])
            & (r[f"r_{ts_ms}"] >= l[f"l_{ts_ms}"] + F.lit(lower_ms))
            & (r[f"r_{ts_ms}"] <= l[f"l_{ts_ms}"] + F.lit(upper_ms)))
    return l.join(r, cond, "inner").drop(l["_b"]).drop(r["_b"])


def as_of(rows: DataFrame, table: DataFrame, keys: list[str], row_time: Column, table_time: Column,
          carried: list[str], tie: str, rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None,
          next_too: bool = False) -> DataFrame:
    """For each row, the ``carried`` columns of the table entry with the greatest time <= the row's time.

    ``table`` must hold at most one entry per (keys, time); resolve ties
    before calling.  Times are integers (for example epoch micros).  Rows
    with no entry get NULLs.  ``tie`` orders rows of equal time.  ``next_too``
    adds the columns of the first entry after the row's time, with the prefix ``next_``.
    """
    r = rows.withColumns({"_t": row_time.cast("long"), "_kind": F.lit(1), "_tie": F.col(tie).cast("long")})
    time = table_time.cast("long")
    e = table.select(*keys, time.alias("_t"), F.struct(time.alias("_et"), *carried).alias("_found")).withColumns(
        {"_kind": F.lit(0), "_tie": F.lit(None).cast("long")})
    merged = r.unionByName(e, allowMissingColumns=True)
    width = width or block_width(merged, F.col("_t"), rows_per_block)
    scans = [Scan("_entry", "max", F.col("_found"))] + ([Scan("_next", "next", "_found")] if next_too else [])
    scanned = prefix_scan(merged, keys, [F.col("_t"), F.col("_kind"), F.col("_tie")], blocks_of(F.col("_t"), width), scans)
    found = {c: F.col(f"_entry.{c}") for c in carried}
    if next_too:
        found |= {f"next_{c}": F.col(f"_next.{c}") for c in carried}
    return scanned.where(F.col("_kind") == 1).withColumns(found).drop("_found", "_entry", "_next", "_t", "_kind", "_tie")
