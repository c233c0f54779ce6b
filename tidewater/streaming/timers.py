"""Per-key timers on a stream with ``transformWithStateInPandas``.

Every reading registers a timer for its sensor at event time ``ts + after``;
registering the same time twice is one timer.  Event-time timers fire once
the watermark passes them, processing-time timers once the wall clock does;
each firing emits (id, deadline).  Timers live in the state store (this API
needs the RocksDB state store provider), so they survive restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

FIRED = StructType([StructField("id", StringType()), StructField("deadline_ms", LongType())])


class DeadlineTimers(StatefulProcessor):
    """Registers a timer at each row's ``deadline`` (epoch ms) and emits it when it fires."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for deadline in pd.unique(batch["deadline"]):
                self.handle.registerTimer(int(deadline))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"id": [key[0]], "deadline_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        return None


def event_time_timers(stream: DataFrame, after_ms: int = 5000, delay: str = "3 seconds") -> DataFrame:
    """Fire (id, deadline_ms) per sensor at event time ts + ``after_ms``, when the watermark passes it."""
    timed = (stream.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
             .select("id", "event_time", (F.col("ts") + F.lit(after_ms)).alias("deadline")))
    return timed.groupBy("id").transformWithStateInPandas(
        statefulProcessor=DeadlineTimers(), outputStructType=FIRED, outputMode="Append", timeMode="EventTime")


def processing_time_timers(stream: DataFrame, after_ms: int = 5000) -> DataFrame:
    """Fire (id, deadline_ms) per sensor ``after_ms`` of wall-clock time after each arrival (``pt``)."""
    timed = stream.select("id", (F.floor(F.unix_micros("pt") / 1000).cast("long") + F.lit(after_ms)).alias("deadline"))
    return timed.groupBy("id").transformWithStateInPandas(
        statefulProcessor=DeadlineTimers(), outputStructType=FIRED, outputMode="Append", timeMode="ProcessingTime")
