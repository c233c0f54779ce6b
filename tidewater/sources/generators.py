"""Generated input: numbered rows, sensor readings and traffic records.

Rows are numbered by ``spark.range`` (split across tasks), and every field is
a pure function of the row number through ``xxhash64`` with a per-field
seed, so a retried or re-partitioned task produces the same rows.  The
streaming forms use the ``rate`` source, which numbers rows the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform_int(n: Column, seed: int, lo: int, hi: int) -> Column:
    """A repeatable integer in [lo, hi] derived from row number ``n``."""
    return (F.pmod(F.xxhash64(n, F.lit(seed)), F.lit(hi - lo + 1)) + F.lit(lo))


def uniform_double(n: Column, seed: int) -> Column:
    """A repeatable double in [0, 1) derived from row number ``n``."""
    return F.pmod(F.xxhash64(n, F.lit(seed)), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sequence_source(spark: SparkSession, count: int, partitions: int | None = None) -> DataFrame:
    """Rows 'Number:<i>' for i in [0, count), split across tasks."""
    return spark.range(0, count, numPartitions=partitions).select(
        F.concat(F.lit("Number:"), F.col("id").cast("string")).alias("value"))


def sensor_readings(numbers: DataFrame, start_ms: int, sensors: int = 100, seed: int = 7) -> DataFrame:
    """Readings from numbered rows: id 'id-1'..'id-<sensors>', ts = start + n ms, vc in [0, 1000]."""
    n = F.col("id")
    return numbers.select(
        n.alias("seq"),
        F.concat(F.lit("id-"), uniform_int(n, seed, 1, sensors).cast("string")).alias("sensor"),
        (F.lit(start_ms) + n).alias("ts"),
        uniform_int(n, seed + 1, 0, 1000).cast("int").alias("vc"),
    ).withColumnRenamed("sensor", "id")


def traffic_records(numbers: DataFrame, start_ms: int, users: int = 100, cities: int = 10, seed: int = 11) -> DataFrame:
    """Traffic from numbered rows: user 1..users, city 1..cities, time start + n ms, traffic in [0, 1)."""
    n = F.col("id")
    return numbers.select(
        uniform_int(n, seed, 1, users).alias("user_id"),
        uniform_int(n, seed + 1, 1, cities).cast("int").alias("city_id"),
        (F.lit(start_ms) + n).alias("traffic_time"),
        uniform_double(n, seed + 2).alias("traffic"),
    )


def rate_numbers(spark: SparkSession, rows_per_second: int) -> DataFrame:
    """A stream of numbered rows (column ``id``) at a fixed rate."""
    return (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
            .select(F.col("value").alias("id")))
