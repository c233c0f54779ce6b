"""Results in arrival order that go on from one micro-batch to the next.

A running count, a window of the last rows or a remembered value needs only a little of what
came before: a number or a few rows per key.  Each micro-batch reads that from the one before
it, runs the ordinary batch operator over its own rows, which splits a hot key by time, and
stores what the next one needs.  Rows of a key must not arrive in an earlier micro-batch than
rows that precede them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.operators.ranking import top_n
from tidewater.operators.scan import BLOCK, FIRST_BLOCK, ROWS_PER_BLOCK, Scan, arrival_micros, block_width, blocks_of
from tidewater.operators.windows import session_starts
from tidewater.streaming.runner import latest_version, no_rows, stateful_batches, with_trigger

Outputs = Callable[[DataFrame, DataFrame], dict[str, DataFrame]]


def continued_stream(stream: DataFrame, folder: str, checkpoint: str, kept: str, step: Outputs, interval: str | None = None,
                     once: list[str] | None = None):
    """``step`` takes a micro-batch and the table ``kept`` (a schema) and returns the outputs, the next ``kept`` among them.

    ``once`` is as in :func:`stateful_batches`.
    """

    def outputs(batch: DataFrame, batch_id: int, earlier: int | None, newest: int | None) -> dict[str, DataFrame]:
        return step(batch, _kept(batch.sparkSession, folder, kept, batch_id))

    write = stateful_batches(folder, outputs, "kept", ts_ms=None, once=once)
    return with_trigger(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), interval)


def _kept(spark: SparkSession, folder: str, kept: str, batch_id: int) -> DataFrame:
    version = latest_version(spark, f"{folder}/kept", batch_id)
    return no_rows(spark, kept) if version is None else spark.read.schema(kept).parquet(version)


def running_counts(keys: list[str], numbered: Callable[[DataFrame, Scan], DataFrame]) -> Outputs:
    """Every row with ``seen``: how many rows with its keys have arrived up to it.

    ``numbered`` runs a scan per key in arrival order.  The kept table has the keys and ``before``.
    """

    def step(batch: DataFrame, kept: DataFrame) -> dict[str, DataFrame]:
        own = numbered(batch, Scan("_own", "count", F.lit(1)))
        seen = (F.coalesce("before", F.lit(0)) + F.col("_own")).alias("seen")
        counts = batch.groupBy(*keys).agg(F.count("*").alias("before")).unionByName(kept)
        return {"counted": own.join(kept, keys, "left").select(*batch.columns, seen),
                "kept": counts.groupBy(*keys).agg(F.sum("before").alias("before"))}

    return step


LAST_ROWS = "id string, n bigint, seq bigint, vc int"


def count_windows(size: int, slide: int, rows_per_block: int = ROWS_PER_BLOCK) -> Outputs:
    """Per sensor, at every ``slide``-th reading, count, ends and sum of the last ``size`` readings or fewer.

    Readings are sorted once per sensor and block of arrival time, and a window is a frame of rows there.  Only
    the first readings of a block have windows that reach back further; the last ones of all blocks complete those.
    """
    reach = max(size - 1, 1)

    def first_and_total(order: WindowSpec) -> list[Column]:
        window = order.rowsBetween(1 - size, Window.currentRow)
        return [F.first("seq").over(window).alias("first_seq"), F.sum(F.col("vc").cast("bigint")).over(window).alias("total")]

    def results(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("n") % slide == 0).select(
            "id", "n", F.least("n", F.lit(size)).cast("bigint").alias("cnt"), "first_seq", F.col("seq").alias("last_seq"), "total")

    def step(batch: DataFrame, kept: DataFrame) -> dict[str, DataFrame]:
        block = blocks_of(arrival_micros(), block_width(batch, arrival_micros(), rows_per_block))
        batch = batch.select("id", "pt", "seq", "vc", F.coalesce(block, F.lit(FIRST_BLOCK)).alias(BLOCK))
        # How many readings each block has, and how many of its sensor came before it.
        earlier = Window.partitionBy("id").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        blocks = batch.groupBy("id", BLOCK).agg(F.count("*").alias("in_block")).withColumn("before", F.sum("in_block").over(earlier)).join(
            kept.groupBy("id").agg(F.max("n").alias("known")), "id", "left").select(
            "id", BLOCK, "in_block", (F.coalesce("known", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("before"))
        order = Window.partitionBy("id", BLOCK).orderBy("pt", "seq")
        place = F.row_number().over(order)
        rows = batch.repartition("id", BLOCK).join(blocks, ["id", BLOCK]).select(
            "id", (F.col("before") + place).alias("n"), "seq", "vc", *first_and_total(order),
            (place < size).alias("first"), (place > F.col("in_block") - reach).alias("last"))
        rows = rows.where((F.col("n") % slide == 0) | F.col("first") | F.col("last"))
        edges = rows.where("first or last").select("id", "n", "seq", "vc", "first").unionByName(kept.withColumn("first", F.lit(False)))
        across = edges.select("*", *first_and_total(Window.partitionBy("id").orderBy("n"))).where("first")
        return {"shared": rows, "windows": results(rows.where("not first")).unionByName(results(across)),
                "kept": top_n(edges, ["id"], [F.desc("n")], reach, "_rank").select("id", "n", "seq", "vc")}

    return step


MEMORY = "id string, last_us bigint, stored int"


def remembered_levels(limit: int, ttl_ms: int, rows_per_block: int = ROWS_PER_BLOCK) -> Outputs:
    """Per reading, the level its sensor remembers: the last above ``limit``, forgotten after ``ttl_ms`` without a reading."""

    def step(batch: DataFrame, kept: DataFrame) -> dict[str, DataFrame]:
        rows = batch.withColumn("_us", F.unix_micros("pt"))
        high = F.when(F.col("vc") > limit, F.struct(F.col("_us").alias("us"), "seq", "vc"))
        rows = session_starts(rows, ["id"], "_us", "_us", ttl_ms * 1000 - 1, "seq", rows_per_block=rows_per_block, earlier_max={"_high": high})
        # What a sensor remembered before holds for its first readings here, if they came in time.
        first = batch.groupBy("id").agg(F.unix_micros(F.min("pt")).alias("first_us"))
        alive = first.join(kept, "id").where(F.col("first_us") - F.col("last_us") < ttl_ms * 1000).select("id", "first_us", "stored")
        own = F.when(F.col("_high.us") >= F.col("_start"), F.col("_high.vc"))
        rows = rows.join(alive, "id", "left").select(
            "seq", "id", "vc", "_us", F.coalesce(own, F.when(F.col("_start") == F.col("first_us"), F.col("stored"))).alias("stored_vc"))
        after = F.when(F.col("vc") > limit, F.col("vc")).otherwise(F.col("stored_vc"))
        latest = rows.select("id", F.struct(F.col("_us").alias("us"), F.lit(1).alias("new"), "seq", after.alias("stored")).alias("last"))
        latest = latest.unionByName(kept.select("id", F.struct(F.col("last_us").alias("us"), F.lit(0).alias("new"), F.lit(0).cast(
            "bigint").alias("seq"), "stored").alias("last"))).groupBy("id").agg(F.max("last").alias("last"))
        return {"shared": rows, "levels": rows.select("seq", "id", "stored_vc"),
                "kept": latest.select("id", F.col("last.us").alias("last_us"), "last.stored")}

    return step
