"""Running streaming queries to completion and writing micro-batches idempotently.

Jobs here are Structured Streaming queries with a checkpoint under the
shared checkpoint folder.  A finite run uses ``availableNow``: everything
that has arrived is processed, progress is committed, and the query stops;
the next run resumes from the checkpoint.  A continuous run uses a
processing-time trigger, which is also the checkpoint interval.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


# The output in which each micro-batch stores the newest event time so far.
NEWEST = "newest"

# The output in which each micro-batch stores which records have arrived so far.
SEEN = "seen"

# Lets Spark fit the number of tasks to the data in cached tables too; a stream sets it in its own session only.
FIT_CACHED_TASKS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """``availableNow`` when ``interval`` is None, else a processing-time trigger every ``interval``."""
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def run_to_completion(writer: DataStreamWriter) -> None:
    """Start an ``availableNow`` query and wait until it has processed all that has arrived.

    However long that takes; a query that fails raises its error here.
    """
    wait_for(writer.start())


def wait_for(query: StreamingQuery) -> None:
    """Wait for a finite query; stop it if the waiting itself is interrupted."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A table without rows; the limit tells Spark so, and it leaves out unions and joins with the table."""
    return spark.createDataFrame([], schema).limit(0)


def batch_outputs(folder: str, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                  folders: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named output of a micro-batch once.

    ``folders`` names outputs that get a folder for each value of a column.

    Every output of batch N goes to ``<folder>/<name>/batch=N`` as Parquet.
    A batch replayed after a failure finds the committed ``_SUCCESS`` marker
    and skips that output; without the marker it replaces whatever an attempt
    that died mid-write left there, so every row is there once.  With several
    outputs the micro-batch is cached while they are written, so the source is
    read once for all of them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if len(outputs) > 1:
            batch.persist()
        try:
            for name, make in outputs.items():
                path = f"{folder}/{name}/batch={batch_id}"
                if _fs_exists(spark, f"{path}/_SUCCESS"):
                    continue
                make(batch).write.mode("overwrite").partitionBy(*[c for o, c in (folders or {}).items() if o == name]).parquet(path)
        finally:
            batch.unpersist()

    return write


def read_batch_outputs(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """All committed micro-batch files of one output written by :func:`batch_outputs`."""
    path = f"{folder}/{name}"
    if not _fs_exists(spark, path):
        return no_rows(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_numbered_outputs(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Like :func:`read_batch_outputs`, with the number of each row's micro-batch as ``batch``; filters on it skip files."""
    path, numbered = f"{folder}/{name}", StructType([*schema.fields, StructField("batch", LongType())])
    return spark.read.schema(numbered).parquet(path) if _fs_exists(spark, path) else no_rows(spark, numbered)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest finished ``batch=N`` folder (with N below ``before``) of an output that each micro-batch writes whole."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    numbers = [int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found]
    newest = max((n for n in numbers if before is None or n < before), default=None)
    return None if newest is None else f"{folder}/batch={newest}"


def newest_time(spark: SparkSession, folder: str, before: int) -> int | None:
    """The newest event time (ms) of all micro-batches before one, as the last of them stored it."""
    version = latest_version(spark, f"{folder}/{NEWEST}", before)
    return None if version is None else spark.read.schema("max_ts bigint").parquet(version).first()[0]


def _marks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the run of 64 record numbers that each belongs to, and its own bit in that run."""
    return rows.withColumns({"_run": F.shiftright(keys[-1], 6), "_mark": F.expr(f"shiftleft(1L, cast({keys[-1]} & 63 as int))")})


def first_arrivals(batch: DataFrame, folder: str, batch_id: int, keys: list[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The records of a micro-batch that have not arrived before, once each, and what makes the next :data:`SEEN` from them.

    Copies of a record are identical rows.  The last of ``keys`` is a record number; what has
    arrived is kept as one bit per number, so numbers without wide gaps take little room.
    """
    runs = [*keys[:-1], "_run"]
    version = latest_version(batch.sparkSession, f"{folder}/{SEEN}", batch_id)
    # Records of a run come together, so that their marks are combined before they move.
    rows = batch.withColumn("_run", F.shiftright(keys[-1], 6)).repartition(*runs).distinct().select(*batch.columns)
    seen = None
    if version is not None:
        seen = batch.sparkSession.read.parquet(version)
        known = F.col("_seen").bitwiseAND(F.col("_mark")) != 0
        rows = _marks(rows, keys).join(seen, runs, "left").where(~F.coalesce(known, F.lit(False))).select(*batch.columns)

    def marked(new: DataFrame) -> DataFrame:
        marks = _marks(new, keys).select(*runs, F.col("_mark").alias("_seen"))
        return (marks if seen is None else marks.unionByName(seen)).groupBy(*runs).agg(F.bit_or("_seen").alias("_seen"))

    return rows, marked


def stateful_batches(folder: str, step: Callable[[DataFrame, int, int | None, int | None], dict[str, DataFrame]],
                     state: str | None, ts_ms: str | None = "ts",
                     folders: dict[str, str] | None = None, once: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function whose micro-batches go on from what the one before left in the output ``state``.

    ``step`` takes the batch, its id, the newest event time of all earlier batches and the newest
    of all so far, and returns the outputs.  A batch reads the latest state and time only, so it
    costs the same however long the stream has run; a batch repeated after a failure starts from
    the same state again.  Of the states that a run has written, it removes all but the last two.
    Without ``ts_ms``, no time is kept and both are None.  A frame named ``shared`` is no output:
    it is cached while those that derive from it are written.  ``folders`` is as in :func:`batch_outputs`.
    ``once`` names the record key of a stream with redeliveries; each record then counts when it first arrives
    (see :func:`first_arrivals`).
    """
    written: list[list[str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set(FIT_CACHED_TASKS, "true")
        if once:
            batch, marked = first_arrivals(batch, folder, batch_id, once)
        batch.persist()
        earlier = newest = None
        if ts_ms:
            earlier = newest_time(spark, folder, batch_id)
            newest = max((n for n in (earlier, batch.agg({ts_ms: "max"}).first()[0]) if n is not None), default=None)
        outputs = step(batch, batch_id, earlier, newest)
        shared = outputs.pop("shared", batch).persist()
        if ts_ms:
            outputs[NEWEST] = spark.createDataFrame([(newest,)], "max_ts bigint")
        if once:
            outputs[SEEN] = marked(batch)
        paths = [f"{folder}/{name}/batch={batch_id}" for name in (state, NEWEST, SEEN) if name in outputs]
        if not all(_fs_exists(spark, f"{path}/_SUCCESS") for path in paths):
            written.append(paths)
        batch_outputs(folder, {name: lambda _, out=out: out for name, out in outputs.items()}, folders)(batch, batch_id)
        shared.unpersist()
        for name in written.pop(0) if len(written) > 2 else []:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    return write


def latest_per_key(df: DataFrame, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """From update-mode outputs tagged with their batch id, the latest row of every key."""
    rest = [c for c in df.columns if c not in keys and c != batch_col]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), batch_col).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def once_per_record(stream: DataFrame, keys: list[str], time_col: str, forget_after: str | None = None) -> DataFrame:
    """Drop redelivered records from a stream.

    By default the state store remembers every record key, on disk and spread over the
    cluster, and nothing but repeats is removed.  With ``forget_after`` it forgets keys so
    long after their arrival time; records that come later than that are then dropped
    unseen, so choose it beyond the longest delay of the source.
    """
    if forget_after is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(time_col, forget_after).dropDuplicates([*keys, time_col])
