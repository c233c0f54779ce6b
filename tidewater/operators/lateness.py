"""Watermarks and late data, computed exactly on a table in arrival order.

A bounded-out-of-orderness watermark at a row is the largest event time of
all rows that arrived strictly before it, minus the delay, minus 1 ms.  That
is an exclusive running maximum over the whole stream in arrival order,
computed with a blocked prefix scan: every block of arrival time is scanned
in its own task and the blocks' maxima are carried forward, so no single task
sees the whole stream.

Windows then decide a row's fate the way an event-time window operator does:
a row counts while ``wm < end - 1``; with allowed lateness it is accepted late
while ``wm < end - 1 + lateness``; otherwise it goes to the late output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import ROWS_PER_BLOCK, Scan, arrival_scan
from tidewater.operators.windows import count_and_total, ms_ts, tumbling_start


def with_watermark_labels(df: DataFrame, ts_ms: str, delay_ms: int, time_col: str = "pt", tie: str = "seq",
                          rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """Add ``wm``: the watermark each row met on arrival (NULL for the first row)."""
    s = arrival_scan(df, [], [Scan("_maxts", "max", F.col(ts_ms), inclusive=False)], time_col, tie, rows_per_block,
                     width)
    return s.withColumn("wm", F.col("_maxts") - F.lit(delay_ms + 1)).drop("_maxts")


def with_window_fate(df: DataFrame, ts_ms: str, size_ms: int, lateness_ms: int = 0) -> DataFrame:
    """Given ``wm``, add ``_ws`` (window start, ms) and ``fate``: 'on_time', 'late_accepted' or 'dropped'."""
    ws = tumbling_start(ts_ms, size_ms)
    last = ws + F.lit(size_ms - 1)
    wm = F.col("wm")
    fate = (F.when(wm.isNull() | (wm < last), F.lit("on_time"))
            .when(wm < last + F.lit(lateness_ms), F.lit("late_accepted"))
            .otherwise(F.lit("dropped")))
    return df.withColumns({"_ws": ws, "fate": fate})


def closed_window_counts(labelled: DataFrame, keys: list[str], size_ms: int, value: str = "vc") -> DataFrame:
    """Final per-window counts over the rows that were not dropped."""
    kept = labelled.where(F.col("fate") != "dropped")
    return (kept.groupBy(*keys, "_ws").agg(*count_and_total(value))
            .select(*keys, ms_ts(F.col("_ws")).alias("window_start"),
                    ms_ts(F.col("_ws") + F.lit(size_ms)).alias("window_end"), "cnt", "total"))


def lateness_firings(labelled: DataFrame, keys: list[str], value: str = "vc", time_col: str = "pt",
                     tie: str = "seq") -> DataFrame:
    """Window results as emitted with allowed lateness.

    Firing 0 holds the on-time rows (only when there are some); firing k >= 1
    follows the k-th late-accepted row of the window in arrival order and
    holds all on-time and late-accepted rows so far.  One aggregate reduces the
    on-time rows of a window to one and keeps only late rows apart; a running
    sum over what is left gives the firings.
    """
    arrival = F.when(F.col("fate") == "late_accepted", F.struct(time_col, tie))
    steps = labelled.where(F.col("fate") != "dropped").groupBy(*keys, "_ws", arrival.alias("_late")).agg(*count_and_total(value))
    so_far = Window.partitionBy(*keys, "_ws").orderBy(F.asc_nulls_first("_late")).rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(*keys, ms_ts(F.col("_ws")).alias("window_start"), F.count("_late").over(so_far).cast("int").alias("firing"),
                        F.sum("cnt").over(so_far).alias("cnt"), F.sum("total").over(so_far).alias("total"))
