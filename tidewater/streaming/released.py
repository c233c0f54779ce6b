"""Results of a stream that wait until event time has passed them.

Joins with unmatched rows, rankings of windows and frames of earlier rows have one thing in
common: a result is final once no row that belongs to it can still arrive.  Here rows wait
in a small stored table until the newest event time is ``delay_ms`` past them.  Then the
batch operator computes their results from the rows at hand, and each result is published
by exactly one micro-batch.  Rows that other results may still need stay for as long as
``context`` says.  Rows that arrive after their time has been released take no part; they go
to an output of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.joins import interval_join
from tidewater.operators.ranking import most_frequent
from tidewater.operators.windows import range_frame_totals, row_frame_stats, with_sliding
from tidewater.streaming.runner import latest_version, newest_time, no_rows, stateful_batches, with_trigger

# The column that tells from which event time (ms) on a result is final.
FINAL_AT = "final_at"
# Rows and a time (ms) in; the rows that results after that time still need.
Context = Callable[[DataFrame, int], DataFrame]


def within(context_ms: int) -> Context:
    """Rows of the last ``context_ms`` before a time are needed after it."""
    return lambda rows, time: rows.where(F.col("ts") > time - context_ms)


def last_rows(key: str, count: int, context_ms: int) -> Context:
    """The last ``count`` rows of every key are needed, and all of the last ``context_ms``."""

    def needed(rows: DataFrame, time: int) -> DataFrame:
        latest = Window.partitionBy(key).orderBy(F.desc("ts"), F.desc("seq"))
        past = rows.where(F.col("ts") <= time - context_ms).withColumn("_rank", F.row_number().over(latest)).where(
            F.col("_rank") <= count).drop("_rank")
        return rows.where(F.col("ts") > time - context_ms).unionByName(past)

    return needed


def released_stream(stream: DataFrame, folder: str, checkpoint: str, results: Callable[[DataFrame], DataFrame],
                    context: Context, delay_ms: int, interval: str | None = None, once: list[str] | None = None):
    """Publish ``results`` of the rows (``ts`` in ms) as event time passes them, each once.

    ``results`` is an operator on a table of rows; its rows have a column ``final_at``.
    No row later than that may change a result, so only rows up to the time that is over are looked at.
    ``once`` is as in :func:`stateful_batches`.
    """
    schema = stream.schema

    def outputs(batch: DataFrame, batch_id: int, earlier: int | None, newest: int | None) -> dict[str, DataFrame]:
        done = None if earlier is None else earlier - delay_ms
        until = (newest or 0) - delay_ms
        in_time = F.lit(True) if done is None else F.col("ts") > done
        rows = batch.where(in_time).unionByName(_waiting(batch.sparkSession, folder, schema, batch_id))
        final = results(rows.where(F.col("ts") <= until)).where(F.col(FINAL_AT) <= until)
        return {"published": final if done is None else final.where(F.col(FINAL_AT) > done),
                "waiting": context(rows, until), "late": batch.where(~in_time)}

    write = stateful_batches(folder, outputs, "waiting", once=once)
    return with_trigger(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), interval)


def _waiting(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    version = latest_version(spark, f"{folder}/waiting", before)
    return no_rows(spark, schema) if version is None else spark.read.schema(schema).parquet(version)


def released_results(spark: SparkSession, folder: str, results: Callable[[DataFrame], DataFrame], schema: StructType,
                     delay_ms: int, waiting_too: bool = False) -> DataFrame:
    """All results published so far; with ``waiting_too`` also those that hold if nothing else arrives."""
    found = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/published")
    if waiting_too:
        newest = newest_time(spark, folder, 1 << 62)
        rest = results(_waiting(spark, folder, schema))
        found = found.unionByName(rest if newest is None else rest.where(F.col(FINAL_AT) > newest - delay_ms))
    return found.drop(FINAL_AT)


# ------------------------------------------------------------------- operators

def matches(key: str, reach_ms: int, how: str = "full") -> Callable[[DataFrame], DataFrame]:
    """Outer join of the rows with ``side`` 0 and 1: pairs of a key at most ``reach_ms`` apart, and rows without any.

    ``how`` is ``left``, ``right`` or ``full``: the sides whose rows come out alone.  A pair is final with its
    later row, a row alone when its reach has passed.
    """
    alone = {"left": [0], "right": [1], "full": [0, 1]}[how]

    def results(rows: DataFrame) -> DataFrame:
        cols = [key, "seq", "ts"]
        left, right = (rows.where(F.col("side") == side).select(*cols) for side in (0, 1))
        pairs = interval_join(left, right, key, "ts", -reach_ms, reach_ms)
        pairs = pairs.select(F.col(f"l_{key}").alias(key), F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"),
                             F.greatest("l_ts", "r_ts").alias(FINAL_AT))
        nothing = F.lit(None).cast("bigint")
        for side, own, other in ((0, "left_seq", "right_seq"), (1, "right_seq", "left_seq")):
            if side in alone:
                rest = rows.where(F.col("side") == side).join(pairs.select(F.col(own).alias("seq")).distinct(), "seq", "left_anti")
                pairs = pairs.unionByName(rest.select(key, F.col("seq").alias(own), nothing.alias(other),
                                                      (F.col("ts") + reach_ms).alias(FINAL_AT)))
        return pairs

    return results


def frequent_values(value: str, size_ms: int, slide_ms: int, n: int) -> Callable[[DataFrame], DataFrame]:
    """The ``n`` most frequent values of every sliding window, final with the window's last moment."""

    def results(rows: DataFrame) -> DataFrame:
        rows = with_sliding(rows.where(F.col(value).isNotNull()).select("ts", value), "ts", size_ms, slide_ms)
        ranked = most_frequent(rows, ["window_start", "window_end"], value, n)
        return ranked.withColumn(FINAL_AT, F.unix_millis("window_end") - 1)

    return results


def recent_levels(key: str, frame_ms: int, rows_before: int) -> Callable[[DataFrame], DataFrame]:
    """For every row, its key's count and sum of levels in the last ``frame_ms``, and the mean over the last rows."""

    def results(rows: DataFrame) -> DataFrame:
        timed = range_frame_totals(rows, [key], "ts", frame_ms).select("seq", key, "ts", "vc", "cnt", "total")
        counted = row_frame_stats(rows, [key], ["ts", "seq"], rows_before).select("seq", "avg_vc", F.col("cnt").alias("row_cnt"))
        return timed.join(counted, "seq").withColumn(FINAL_AT, F.col("ts"))

    return results
