"""Checks of a sensor during which the sensor itself was silent.

Whether a reading lies near a check follows from the first and last reading of each short
span of time.  One small row per sensor and span therefore stands for all readings, however
many a busy sensor sends.  Rows are ``(seq, id, ts, vc)`` with ``ts`` in ms; readings have no
``seq`` and no ``vc`` here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import ROWS_PER_BLOCK, Scan, numeric_scan

PERIOD_MS = 3_600_000


def heard_spans(rows: DataFrame, reach_ms: int, period_ms: int = PERIOD_MS) -> DataFrame:
    """One row per check, and per sensor and span of ``reach_ms`` with a reading; copies count once.

    ``period_ms`` is a multiple of ``reach_ms``, so that every span lies in one period.
    """
    return rows.groupBy("seq", "id", "vc", F.floor(F.col("ts") / reach_ms).cast("bigint").alias("span")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).withColumn(
        "period", F.floor(F.col("first_ts") / period_ms).cast("bigint"))


def silent_checks(spans: DataFrame, reach_ms: int) -> DataFrame:
    """Checks without a reading at most ``reach_ms`` away, and each sensor's last reading per period (with no ``seq``).

    ``spans`` may hold several rows of a span.  ``last_ts`` of a check is the last reading
    before it in its own period; :func:`with_last_reading` looks further back.
    """
    spans = spans.groupBy("seq", "id", "vc", "span", "period").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    heard, checks = spans.where("seq is null"), spans.where("seq is not null")
    near = heard.select("id", F.explode(F.sequence(F.col("span") - 1, F.col("span") + 1)).alias("span"),
                        (F.col("first_ts") - reach_ms).alias("from_ts"), (F.col("last_ts") + reach_ms).alias("to_ts"))
    c, n = checks.alias("c"), near.alias("n")
    silent = c.join(n, (F.col("c.id") == F.col("n.id")) & (F.col("c.span") == F.col("n.span"))
                    & F.col("c.first_ts").between(F.col("n.from_ts"), F.col("n.to_ts")), "left_anti")
    # A period has few spans, so no sensor makes these windows large.
    before = Window.partitionBy("id", "period").orderBy("first_ts").rowsBetween(Window.unboundedPreceding, -1)
    reading = F.when(F.col("seq").isNull(), F.col("last_ts"))
    silent = silent.unionByName(heard).withColumn("last_ts", F.max(reading).over(before)).where("seq is not null")
    latest = heard.groupBy("id", "period").agg(F.max("last_ts").alias("last_ts"))
    nothing = F.lit(None)
    return silent.select("seq", "id", F.col("first_ts").alias("ts"), "vc", "last_ts", "period").unionByName(latest.select(
        nothing.cast("bigint").alias("seq"), "id", F.col("last_ts").alias("ts"), nothing.cast("int").alias("vc"), "last_ts", "period"))


def with_last_reading(found: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The checks of :func:`silent_checks` with ``last_ts`` from whichever earlier period has the sensor's last reading."""
    reading = F.when(F.col("seq").isNull(), F.col("last_ts"))
    rows = numeric_scan(found, ["id"], ["ts"], [Scan("_before", "max", reading)], rows_per_block=rows_per_block)
    return rows.where("seq is not null").select("seq", "id", "ts", "vc", F.greatest("last_ts", "_before").alias("last_ts"))
