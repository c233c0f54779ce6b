"""Event-time windows with Spark's own watermark, for streams whose late rows may simply be dropped.

``withWatermark`` bounds the state: a window is emitted once, in append mode,
when the watermark (maximum event time seen in earlier micro-batches minus
the delay) passes its end, and its state is then removed.  Rows behind the
watermark are dropped without a side output; jobs that must keep or report
them label rows with :mod:`tidewater.streaming.lateness` instead.

The other streams here have a watermark that moves with every row, as a record-at-a-time
engine has it.  They keep their windows in a small stored table from one micro-batch to the
next, and can therefore publish a window again when a late row changes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.lateness import with_watermark_labels, with_window_fate
from tidewater.operators.scan import ROWS_PER_BLOCK
from tidewater.operators.windows import ms_ts
from tidewater.streaming.runner import latest_version, no_rows, stateful_batches, with_trigger


def event_time_window_counts(stream: DataFrame, keys: list[str], ts_ms: str, size: str, delay: str,
                             slide: str | None = None, value: str = "vc") -> DataFrame:
    """Per key and event-time window: rows and level sum, emitted once the window closes."""
    et = stream.withColumn("_et", F.timestamp_millis(F.col(ts_ms))).withWatermark("_et", delay)
    w = F.window("_et", size, slide) if slide else F.window("_et", size)
    g = et.groupBy(*keys, w.alias("_w")).agg(F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("long")).alias("total"))
    return g.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "cnt", "total")


def session_counts(stream: DataFrame, keys: list[str], ts_ms: str, gap: str, delay: str, value: str = "vc") -> DataFrame:
    """Per key, session windows that close after ``gap`` without rows, emitted when the watermark passes them."""
    et = stream.withColumn("_et", F.timestamp_millis(F.col(ts_ms))).withWatermark("_et", delay)
    g = et.groupBy(*keys, F.session_window("_et", gap).alias("_s")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("long")).alias("total"))
    return g.select(*keys, F.col("_s.start").alias("window_start"), F.col("_s.end").alias("window_end"), "cnt", "total")


def _stateful_windows(stream: DataFrame, folder: str, checkpoint: str, kept: str, delay_ms: int, interval: str | None,
                      rows_per_block: int, step: Callable[[DataFrame, DataFrame, int], DataFrame], once: list[str] | None = None):
    """Windows with exact watermarks that live on from one micro-batch to the next.

    ``step`` takes the rows, each with the watermark ``wm`` it met, the windows that earlier
    batches kept (columns ``kept``), and the watermark that the next row will meet.  It returns
    windows flagged ``publish``, ``keep`` or both.
    """

    def outputs(batch: DataFrame, batch_id: int, earlier: int | None, newest: int | None) -> dict[str, DataFrame]:
        spark = batch.sparkSession
        rows = with_watermark_labels(batch, "ts", delay_ms, rows_per_block=rows_per_block)
        rows = rows.withColumn("wm", F.greatest("wm", F.lit(earlier).cast("long") - (delay_ms + 1)))
        windows = step(rows, _kept_windows(spark, folder, kept, batch_id), (newest or 0) - delay_ms - 1)
        return {"shared": windows, "published": windows.where("publish").drop("publish", "keep"),
                "kept": windows.where("keep").select(*_names(kept))}

    write = stateful_batches(folder, outputs, "kept", once=once)
    return with_trigger(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), interval)


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(",")]


def _kept_windows(spark: SparkSession, folder: str, kept: str, before: int | None = None) -> DataFrame:
    version = latest_version(spark, f"{folder}/kept", before)
    return no_rows(spark, kept) if version is None else spark.read.schema(kept).parquet(version)


def _published(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    return spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(f"{folder}/published")


COUNTS = "_ws bigint, cnt bigint, total bigint"


def closing_windows_stream(stream: DataFrame, keys: str, folder: str, checkpoint: str, size_ms: int, delay_ms: int,
                           interval: str | None = None, rows_per_block: int = ROWS_PER_BLOCK):
    """Counts per key and tumbling window of ``ts``, each published by the micro-batch in which the watermark passes it.

    ``keys`` are the key columns with their types, such as ``"id string"``.  The watermark
    follows the newest ``ts`` of all arrivals, so input partitions that send nothing do not
    hold windows open.
    """
    names = _names(keys)

    def step(rows: DataFrame, open_windows: DataFrame, watermark: int) -> DataFrame:
        counts = with_window_fate(rows, "ts", size_ms).where("fate <> 'dropped'").select(
            *names, "_ws", F.lit(1).cast("long").alias("cnt"), F.col("vc").cast("long").alias("total"))
        windows = counts.unionByName(open_windows).groupBy(*names, "_ws").agg(
            F.sum("cnt").alias("cnt"), F.sum("total").alias("total"))
        closed = F.col("_ws") + size_ms - 1 <= watermark
        return windows.withColumns({"publish": closed, "keep": ~closed})

    return _stateful_windows(stream, folder, checkpoint, f"{keys}, {COUNTS}", delay_ms, interval, rows_per_block, step)


def emitted_windows(spark: SparkSession, keys: str, folder: str, size_ms: int, open_too: bool = False) -> DataFrame:
    """The windows that :func:`closing_windows_stream` has closed so far; with ``open_too`` also those still open."""
    found = _published(spark, folder, f"{keys}, {COUNTS}")
    if open_too:
        found = found.unionByName(_kept_windows(spark, folder, f"{keys}, {COUNTS}"))
    return found.select(*_names(keys), ms_ts(F.col("_ws")).alias("window_start"),
                        ms_ts(F.col("_ws") + size_ms).alias("window_end"), "cnt", "total")


FIRINGS = f"{COUNTS}, firing int"


def firing_windows_stream(stream: DataFrame, keys: str, folder: str, checkpoint: str, size_ms: int, delay_ms: int,
                          lateness_ms: int, interval: str | None = None, rows_per_block: int = ROWS_PER_BLOCK,
                          once: list[str] | None = None):
    """Counts per key and window, published at the watermark and again for every row up to ``lateness_ms`` late.

    A window stays in the state after its first result until no late row can be accepted.
    Firing 0 holds the rows that were on time; firing k the k-th late row and all before it.
    ``once`` is as in :func:`stateful_batches`.
    """
    names = _names(keys)

    def step(rows: DataFrame, kept: DataFrame, watermark: int) -> DataFrame:
        arrival = F.when(F.col("fate") == "late_accepted", F.struct("pt", "seq")).alias("_late")
        rows = with_window_fate(rows, "ts", size_ms, lateness_ms).where("fate <> 'dropped'").select(
            *names, "_ws", arrival, F.lit(1).cast("long").alias("cnt"), F.col("vc").cast("long").alias("total"))
        steps = rows.unionByName(kept, allowMissingColumns=True).groupBy(*names, "_ws", "_late").agg(
            F.sum("cnt").alias("cnt"), F.sum("total").alias("total"), F.max("firing").alias("firing"), F.max("fired").alias("fired"))
        order = Window.partitionBy(*names, "_ws").orderBy(F.asc_nulls_first("_late"))
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        last_time = F.col("_ws") + size_ms - 1
        fresh = F.col("_late").isNotNull() | ~F.coalesce("fired", F.lit(False))
        return steps.select(
            *names, "_ws", F.sum("cnt").over(so_far).alias("cnt"), F.sum("total").over(so_far).alias("total"),
            (F.coalesce(F.max("firing").over(so_far), F.lit(0)) + F.count("_late").over(so_far)).cast("int").alias("firing"),
            (last_time <= watermark).alias("fired"), (fresh & (last_time <= watermark)).alias("publish"),
            (F.lead(F.lit(True)).over(order).isNull() & (watermark < last_time + lateness_ms)).alias("keep"))

    return _stateful_windows(stream, folder, checkpoint, f"{keys}, {FIRINGS}, fired boolean", delay_ms, interval, rows_per_block, step, once)


def window_firings(spark: SparkSession, keys: str, folder: str, open_too: bool = False) -> DataFrame:
    """All results that :func:`firing_windows_stream` has published; with ``open_too`` also windows not yet closed, as firing 0."""
    found = _published(spark, folder, f"{keys}, {FIRINGS}")
    if open_too:
        kept = _kept_windows(spark, folder, f"{keys}, {FIRINGS}, fired boolean")
        found = found.unionByName(kept.where("not fired").drop("fired"))
    return found.select(*_names(keys), ms_ts(F.col("_ws")).alias("window_start"), "firing", "cnt", "total")


PEAKS = "_ws bigint, peak int, revision int"


def peak_revisions_stream(stream: DataFrame, key: str, folder: str, checkpoint: str, size_ms: int, delay_ms: int,
                          with_key: Callable[[DataFrame], DataFrame], interval: str | None = None,
                          rows_per_block: int = ROWS_PER_BLOCK, once: list[str] | None = None):
    """The highest level per key and window when the watermark passes it, and a revision for every late row above it.

    ``with_key`` adds the key column (``key`` gives its name and type) to rows that already
    have their watermark, and may drop rows.  Rows count however late they are, so one small
    row per window stays in the state for good.  ``once`` is as in :func:`stateful_batches`.
    """
    name = _names(key)[0]

    def step(rows: DataFrame, kept: DataFrame, watermark: int) -> DataFrame:
        rows = with_window_fate(with_key(rows), "ts", size_ms)
        arrival = F.when(F.col("fate") == "dropped", F.struct("pt", "seq")).alias("_late")
        rows = rows.select(name, "_ws", arrival, F.col("vc").alias("peak")).unionByName(kept, allowMissingColumns=True)
        steps = rows.groupBy(name, "_ws", "_late").agg(F.max("peak").alias("peak"), F.max("revision").alias("revision"))
        order = Window.partitionBy(name, "_ws").orderBy(F.asc_nulls_first("_late"))
        before = F.max("peak").over(order.rowsBetween(Window.unboundedPreceding, -1))
        closed = F.col("_ws") + size_ms - 1 <= watermark
        fresh = closed & F.when(F.col("_late").isNull(), F.coalesce("revision", F.lit(0)) == 0).otherwise(
            before.isNull() | (F.col("peak") > before))
        steps = steps.select("*", fresh.alias("publish"), F.lead(F.lit(True)).over(order).isNull().alias("keep"))
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        revision = F.coalesce(F.max("revision").over(so_far), F.lit(0)) + F.count(F.when(F.col("publish"), 1)).over(so_far)
        return steps.select(name, "_ws", F.max("peak").over(so_far).alias("peak"), revision.cast("int").alias("revision"), "publish", "keep")

    return _stateful_windows(stream, folder, checkpoint, f"{key}, {PEAKS}", delay_ms, interval, rows_per_block, step, once)


def peak_revisions(spark: SparkSession, key: str, folder: str, open_too: bool = False) -> DataFrame:
    """All revisions that :func:`peak_revisions_stream` has published; with ``open_too`` also windows not yet closed."""
    found = _published(spark, folder, f"{key}, {PEAKS}")
    if open_too:
        found = found.unionByName(_kept_windows(spark, folder, f"{key}, {PEAKS}").where("revision = 0").withColumn("revision", F.lit(1)))
    return found.select(*_names(key), ms_ts(F.col("_ws")).alias("window_start"), "revision", F.col("peak").alias("peak_vc"))
