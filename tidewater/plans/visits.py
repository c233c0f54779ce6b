"""Jobs over priced visits (``visit_log``) and metered traffic (``traffic_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text_forms import traffic_text
from tidewater.operators.routing import place_by_partition, with_modulo_partition
from tidewater.operators.scan import ROWS_PER_BLOCK, Scan, block_width, numeric_scan
from tidewater.session import job_folder
from tidewater.sinks import deliver_branches
from tidewater.sources.tables import read_table, table_path


def minute_number(ts) -> F.Column:
    """floor(epoch seconds / 60) of a timestamp, as BIGINT."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("long")


def pv_uv_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per dimension and minute: visits, price sum, max and min, and exact distinct users.

    The distinct count is planned as a two-level aggregate (per group and
    user first, map-side), so a crawler's many visits collapse before the
    final count.
    """
    v = read_table(spark, base, "visit_log").withColumn("minute", minute_number(F.col("row_time")))
    return v.groupBy("dim", "minute").agg(
        F.count(F.lit(1)).alias("pv"), F.sum("price").cast("long").alias("sum_price"),
        F.max("price").alias("max_price"), F.min("price").alias("min_price"),
        F.count_distinct("user_id").alias("uv"))


def traffic_per_city_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per city and minute: records, distinct users and total traffic (NULL and NaN left out of the total)."""
    t = read_table(spark, base, "traffic_records").withColumn(
        "minute", F.floor(F.col("traffic_time") / F.lit(60000)).cast("long"))
    usable = F.when(~F.isnan("traffic"), F.col("traffic"))
    return t.groupBy("city_id", "minute").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("user_id").alias("users"),
        F.sum(usable).alias("total_traffic"))


def city_flows(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per hour and pair of cities: how many moves users made, how many users, and the mean time between their records.

    A move is a record in another city than the user's record before it.  Records are reduced
    to distinct times and cities first; a device that reports without pause is split by time.
    """
    t = read_table(spark, base, "traffic_records").where("city_id is not null")
    width = block_width(t, F.col("traffic_time"), rows_per_block)
    before = Scan("before", "max", F.struct("traffic_time", "city_id"), inclusive=False)
    places = t.select("user_id", "traffic_time", "city_id").distinct()
    moves = numeric_scan(places, ["user_id"], ["traffic_time", "city_id"], [before], width=width).where("before.city_id <> city_id")
    return moves.groupBy(F.floor(F.col("traffic_time") / 3_600_000).cast("long").alias("hour"),
                         F.col("before.city_id").alias("from_city"), F.col("city_id").alias("to_city")).agg(
        F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"),
        F.avg(F.col("traffic_time") - F.col("before.traffic_time")).alias("mean_gap_ms"))


def traffic_topic_values(spark: SparkSession, base: str) -> DataFrame:
    """Each traffic record as one text message in its fixed text form, written to the output topic ``traffic``."""
    t = read_table(spark, base, "traffic_records")
    text = traffic_text(F.col("user_id"), F.col("city_id"), F.col("traffic_time"), F.col("traffic"))
    folder = job_folder(spark, "traffic_topic_values", table_path(base, "traffic_records"))
    return deliver_branches(t.select(F.lit("traffic").alias("topic"), text.alias("value")), "topic", folder).drop("topic")


def partition_by_modulo(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Every traffic record with part = user_id mod n (non-negative), placed in output partition ``part``."""
    t = with_modulo_partition(read_table(spark, base, "traffic_records"), "user_id", n)
    return place_by_partition(t, "part", n)


PV_UV_PER_MINUTE_SQL = """SELECT dim, CAST(floor(epoch_us(row_time) / 60000000) AS BIGINT) AS minute, count(*) AS pv,
  CAST(sum(price) AS BIGINT) AS sum_price, max(price) AS max_price, min(price) AS min_price,
  count(DISTINCT user_id) AS uv
FROM visit_log GROUP BY 1, 2"""

TRAFFIC_PER_CITY_MINUTE_SQL = """SELECT city_id, CAST(floor(traffic_time / 60000) AS BIGINT) AS minute, count(*) AS records,
  count(DISTINCT user_id) AS users, sum(CASE WHEN NOT isnan(traffic) THEN traffic END) AS total_traffic
FROM traffic_records GROUP BY 1, 2"""

PARTITION_BY_MODULO_SQL = """SELECT user_id, city_id, traffic_time, traffic, CAST(((user_id % 8) + 8) % 8 AS INTEGER) AS part
FROM traffic_records"""

CITY_FLOWS_SQL = """WITH p AS (SELECT DISTINCT user_id, traffic_time, city_id FROM traffic_records WHERE city_id IS NOT NULL),
m AS (SELECT *, lag(city_id) OVER w AS from_city, traffic_time - lag(traffic_time) OVER w AS gap FROM p
  WINDOW w AS (PARTITION BY user_id ORDER BY traffic_time, city_id))
SELECT CAST(floor(traffic_time / 3600000) AS BIGINT) AS hour, from_city, city_id AS to_city, count(*) AS moves,
  count(DISTINCT user_id) AS users, avg(gap) AS mean_gap_ms
FROM m WHERE from_city <> city_id GROUP BY 1, 2, 3"""
