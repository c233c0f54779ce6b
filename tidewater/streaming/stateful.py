"""Per-row running results on a stream, with keyed state.

Window functions are not allowed on streams, so the streaming form of the
arrival-order jobs (running total, previous level, jump alerts) keeps a small
state per key in the state store: the total so far, whether any level was
seen, the last level and the number of records.  Each micro-batch sorts a
key's new rows by arrival and continues from that state with vectorized
pandas arithmetic, emitting one row per input row.

Rows of a key must arrive in later micro-batches than its earlier rows (true
for an arrival-ordered source).  Per micro-batch a key's rows go to one task,
so the trigger size (for example ``maxFilesPerTrigger``) bounds a hot key's
share of any one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

RUNNING_OUT = StructType([
    StructField("seq", LongType()), StructField("id", StringType()), StructField("vc", IntegerType()),
    StructField("running_total", LongType()), StructField("prev_total", LongType()),
    StructField("prev_vc", IntegerType()), StructField("first", BooleanType()),
])
_STATE = StructType([
    StructField("total", LongType()), StructField("has_total", BooleanType()),
    StructField("last_vc", IntegerType()), StructField("seen", LongType()),
])


def _fold(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["pt", "seq"], kind="stable")
    if state.exists:
        total, has_total, last_vc, seen = state.get
    else:
        total, has_total, last_vc, seen = 0, False, None, 0
    vc = rows["vc"].astype("Int64")
    known = vc.notna()
    running = total + vc.fillna(0).cumsum()
    has = known.cummax() | has_total
    prev = vc.shift(1)
    if len(rows):
        prev.iloc[0] = last_vc if seen > 0 else 0
    current = running.where(has, None).astype("Int64")
    prev_total = current.shift(1).astype("Int64")
    if len(rows):
        prev_total.iloc[0] = total if has_total else None
    out = pd.DataFrame({
        "seq": rows["seq"].astype("int64"),
        "id": rows["id"],
        "vc": vc,
        "running_total": current,
        "prev_total": prev_total,
        "prev_vc": prev.astype("Int64"),
        "first": pd.Series([seen == 0] + [False] * (len(rows) - 1), index=rows.index, dtype=bool),
    })
    if len(rows):
        last = vc.iloc[-1]
        state.update((int(running.iloc[-1]), bool(has.iloc[-1]), None if pd.isna(last) else int(last),
                      int(seen + len(rows))))
    yield out


def running_values_stream(stream: DataFrame, key: str = "id") -> DataFrame:
    """One row per reading: its sensor's running level total, the total before it, and the previous level.

    The previous level is 0 for a sensor's first reading.
    """
    cols = stream.select("seq", key, "vc", "pt")
    return cols.groupBy(key).applyInPandasWithState(
        _fold, RUNNING_OUT, _STATE, "append", GroupStateTimeout.NoTimeout)


def changelog_stream(running: DataFrame) -> DataFrame:
    """The running totals as a changelog: '+I' for a sensor's first reading, then '-U' old and '+U' new on change."""
    from pyspark.sql import functions as F
    changes = (F.when(F.col("first"), F.array(F.struct(F.lit("+I").alias("op"), F.col("running_total").alias("v"))))
               .when(~F.col("prev_total").eqNullSafe(F.col("running_total")),
                     F.array(F.struct(F.lit("-U").alias("op"), F.col("prev_total").alias("v")),
                             F.struct(F.lit("+U").alias("op"), F.col("running_total").alias("v")))))
    e = running.select("id", "seq", F.explode(changes).alias("_c"))
    return e.select("id", "seq", F.col("_c.op").alias("op"), F.col("_c.v").alias("total"))
