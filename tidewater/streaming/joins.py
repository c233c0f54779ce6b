"""Stream-stream joins with Spark's symmetric hash join and watermarks.

Both sides keep their rows in the state store until the watermark shows no
partner can still arrive; the time bound in the join condition is what lets
Spark evict that state.  The inputs must not carry a watermark of their own:
these functions define it on event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, ts_ms: str, lower_ms: int, upper_ms: int,
                         delay: str = "3 seconds") -> DataFrame:
    """Pairs with equal key and left.ts + lower <= right.ts <= left.ts + upper, as an append stream.

    Columns of the sides are prefixed ``l_`` and ``r_``.  Rows behind a
    side's watermark are dropped by Spark; label them with
    :mod:`tidewater.streaming.lateness` first when they must be reported.
    """
    l = (left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
         .withColumn("_let", F.timestamp_millis(F.col(f"l_{ts_ms}"))).withWatermark("_let", delay))
    r = (right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
         .withColumn("_ret", F.timestamp_millis(F.col(f"r_{ts_ms}"))).withWatermark("_ret", delay))
    cond = ((F.col(f"l_{key}") == F.col(f"r_{key}"))
            & (F.col("_ret") >= F.col("_let") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
            & (F.col("_ret") <= F.col("_let") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")))
    return l.join(r, cond, "inner").drop("_let", "_ret")


def window_join_stream(left: DataFrame, right: DataFrame, key: str, ts_ms: str, size: str,
                       delay: str = "3 seconds") -> DataFrame:
    """Pairs with equal key in the same tumbling event-time window, as an append stream."""
    l = (left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
         .withColumn("_let", F.timestamp_millis(F.col(f"l_{ts_ms}"))).withWatermark("_let", delay)
         .withColumn("_lw", F.window("_let", size)))
    r = (right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
         .withColumn("_ret", F.timestamp_millis(F.col(f"r_{ts_ms}"))).withWatermark("_ret", delay)
         .withColumn("_rw", F.window("_ret", size)))
    cond = (F.col(f"l_{key}") == F.col(f"r_{key}")) & (F.col("_lw") == F.col("_rw"))
    j = l.join(r, cond, "inner")
    return j.withColumn("window_start", F.col("_lw.start")).drop("_let", "_ret", "_lw", "_rw")
