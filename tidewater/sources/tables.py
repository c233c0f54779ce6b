"""Typed readers for the monitoring tables.

Every table has a fixed schema; nothing is inferred from data.  Readers take
the folder holding ``<name>.parquet`` as an argument.  Column selection and
filters applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# Readings off a topic: record number, sensor id, event time in epoch ms,
# water level, broker append time.
READING = StructType([
    StructField("seq", LongType()),
    StructField("id", StringType()),
    StructField("ts", LongType()),
    StructField("vc", IntegerType()),
    StructField("pt", TimestampType()),
])

SCHEMAS: dict[str, StructType] = {
    "water_readings": READING,
    "gauge_checks": READING,
    "surge_readings": READING,
    "level_rules": StructType([
        StructField("rule_seq", LongType()),
        StructField("pt", TimestampType()),
        StructField("threshold", IntegerType()),
    ]),
    "sensor_registry": StructType([
        StructField("id", StringType()),
        StructField("site", StringType()),
        StructField("river", StringType()),
        StructField("registered_at", TimestampType()),
    ]),
    "sensor_lines": StructType([
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", StringType()),
    ]),
    "topic_log": StructType([
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("producer_id", LongType()),
        StructField("control", StringType()),
        StructField("msg_value", StringType()),
    ]),
    "text_lines": StructType([
        StructField("line_id", LongType()),
        StructField("path", StringType()),
        StructField("line", StringType()),
    ]),
    "traffic_records": StructType([
        StructField("user_id", LongType()),
        StructField("city_id", IntegerType()),
        StructField("traffic_time", LongType()),
        StructField("traffic", DoubleType()),
    ]),
    "visit_log": StructType([
        StructField("dim", StringType()),
        StructField("user_id", LongType()),
        StructField("price", LongType()),
        StructField("row_time", TimestampType()),
    ]),
    "wave_frames": StructType([
        StructField("frame_id", LongType()),
        StructField("channel", StringType()),
        StructField("captured", TimestampType()),
        StructField("width", IntegerType()),
        StructField("payload", BinaryType()),
    ]),
    "product_ratings": StructType([
        StructField("supplier_id", StringType()),
        StructField("product_id", StringType()),
        StructField("rating", IntegerType()),
    ]),
    "score_sheets": StructType([
        StructField("name", StringType()),
        StructField("score", IntegerType()),
        StructField("weight", IntegerType()),
    ]),
}

# Columns that name one record; rows equal on them are redeliveries.
RECORD_KEYS: dict[str, list[str]] = {
    "water_readings": ["seq"],
    "gauge_checks": ["seq"],
    "surge_readings": ["seq"],
    "sensor_lines": ["topic", "kafka_partition", "kafka_offset"],
    "topic_log": ["topic", "kafka_partition", "kafka_offset"],
    "wave_frames": ["frame_id"],
}


# Size of a micro-batch's files in bytes, for streams that go on from one micro-batch to the next.
# Their fixed costs are paid per micro-batch, so small files are taken together.  A session
# setting (BYTES_PER_TRIGGER_KEY) replaces this default without code changes.
BYTES_PER_TRIGGER = 256 << 20
BYTES_PER_TRIGGER_KEY = "spark.tidewater.bytesPerTrigger"


# Stored bytes of a table whose rows one task takes after a shuffle.
BYTES_PER_TASK = 4 << 20


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def shuffle_tasks(spark: SparkSession, base: str, name: str) -> int | None:
    """How many tasks a shuffle of a table's rows needs, so that a task's memory does not grow with the table.

    None if the session's own number is enough.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    tasks = size // BYTES_PER_TASK + 1
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns selected by name)."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(base, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files as a stream with the fixed schema.

    The table is a file ``<name>.parquet`` or a folder of that name holding part
    files.  Files added to that folder, and new files or folders named
    ``<name>*.parquet`` beside it, arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base.rstrip('/')}/{name}*.parquet")


def read_table_by_size(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Like :func:`read_table_stream`, in micro-batches of about ``BYTES_PER_TRIGGER`` bytes, however many files that is."""
    size = spark.conf.get(BYTES_PER_TRIGGER_KEY, str(BYTES_PER_TRIGGER))
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", size)
    return reader.parquet(f"{base.rstrip('/')}/{name}*.parquet")


def distinct_records(df: DataFrame, keys: list[str], identical_copies: bool = True) -> DataFrame:
    """One row per record.

    When copies of a record are identical rows (as the monitoring tables
    guarantee), ``distinct`` is exact and plans as a hash aggregate keyed on
    the whole row, with a map-side partial step that collapses copies before
    the shuffle; the shuffle is spread evenly because the record key is
    unique, not by a possibly hot sensor id.  Otherwise ``dropDuplicates`` on
    the record key keeps one arbitrary copy (a sort-based aggregate, since
    it carries string columns).
    """
    return df.distinct() if identical_copies else df.dropDuplicates(keys)


def readings(spark: SparkSession, base: str, name: str = "water_readings") -> DataFrame:
    """Readings, one row per record (redeliveries removed)."""
    rows, tasks = read_table(spark, base, name), shuffle_tasks(spark, base, name)
    if tasks:
        rows = rows.repartition(tasks, *RECORD_KEYS[name])
    return distinct_records(rows, RECORD_KEYS[name])
