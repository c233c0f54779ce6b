"""Watermark labels on a stream, exactly as the batch audit computes them.

Spark's own watermark drops late rows without a side output and advances only
between micro-batches.  To route late rows and re-fire windows, each
micro-batch is labelled in ``foreachBatch``: the rows' watermark is the
larger of the carried maximum event time of all earlier batches and the
running maximum inside the batch (in arrival order), minus the delay and
1 ms.  Each batch stores the maximum so far next to its labelled rows, both
written once per batch id, so a replayed batch finds the same carry and
writes nothing twice.  Windows, late outputs and firings are then computed
from the labelled table with :mod:`tidewater.operators.lateness`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.operators.lateness import with_watermark_labels
from tidewater.streaming.runner import NEWEST, read_batch_outputs, stateful_batches, with_trigger


def label_batches(folder: str, ts_ms: str, delay_ms: int, time_col: str = "pt", tie: str = "seq"):
    """A ``foreachBatch`` function writing ``labelled`` rows, each with the watermark ``wm`` it met."""

    def labelled(batch: DataFrame, batch_id: int, earlier: int | None, newest: int | None) -> dict[str, DataFrame]:
        rows = with_watermark_labels(batch, ts_ms, delay_ms, time_col, tie)
        return {"labelled": rows.withColumn("wm", F.greatest("wm", F.lit(earlier).cast("long") - (delay_ms + 1)))}

    return stateful_batches(folder, labelled, NEWEST, ts_ms)


def label_stream(stream: DataFrame, folder: str, checkpoint: str, ts_ms: str = "ts", delay_ms: int = 3000,
                 interval: str | None = None):
    """Label every arriving row with the watermark it met; rows go to ``<folder>/labelled``."""
    w = stream.writeStream.foreachBatch(label_batches(folder, ts_ms, delay_ms)).option("checkpointLocation", checkpoint)
    return with_trigger(w, interval)


def labelled_rows(stream_schema: StructType, spark, folder: str) -> DataFrame:
    """All labelled rows written so far."""
    schema = StructType([*stream_schema.fields, StructField("wm", LongType())])
    return read_batch_outputs(spark, folder, "labelled", schema)
