"""Jobs over raw topic records (``sensor_lines``) and topic output encodings.

Records carry their coordinates (topic, kafka_partition, kafka_offset);
rows with equal coordinates are one record delivered twice.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidewater.operators.scan import ROWS_PER_BLOCK, Scan, block_width, numeric_scan
from tidewater.operators.tasks import map_with_resource
from tidewater.session import job_folder
from tidewater.sinks import deliver_branches
from tidewater.sources.tables import read_table, read_table_stream, table_path
from tidewater.sources.topics import COORDINATES, distinct_topic_records, parse_reading
from tidewater.streaming.continued import continued_stream, running_counts
from tidewater.streaming.runner import batch_outputs, once_per_record, read_batch_outputs, run_to_completion, with_trigger


def _records(spark: SparkSession, base: str) -> DataFrame:
    return distinct_topic_records(read_table(spark, base, "sensor_lines"))


# ----------------------------------------------------------- map with setup

INCREMENT_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()), StructField("next_vc", LongType()),
])

_INT_FIELD = re.compile(r"[+-]?[0-9]+")
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


class _LevelParser:
    """Per-task resource: the compiled field pattern and a count of parsed records."""

    def __init__(self) -> None:
        self.pattern = _INT_FIELD
        self.parsed = 0

    def close(self) -> None:
        self.pattern = None


def _third_field_plus_one(parser: _LevelParser, batch: pd.DataFrame) -> pd.DataFrame:
    parts = batch["msg_value"].str.split(",", n=3, regex=False)
    third = parts.map(lambda p: p[2].strip(" ") if isinstance(p, list) and len(p) >= 3 else None)
    ok = third.map(lambda s: s is not None and parser.pattern.fullmatch(s) is not None)
    values = third[ok].map(int)
    in_range = values.between(_INT_MIN, _INT_MAX)
    keep = values[in_range].index
    out = batch.loc[keep, ["topic", "kafka_partition", "kafka_offset"]].copy()
    out["next_vc"] = values[in_range].astype("int64") + 1
    parser.parsed += len(out)
    return out


def parse_and_increment(spark: SparkSession, base: str) -> DataFrame:
    """Parse the third comma field of each record as a 32-bit integer and add one, with a per-task parser."""
    recs = _records(spark, base).select(*COORDINATES, "msg_value")
    return map_with_resource(recs, _LevelParser, _third_field_plus_one, lambda p: p.close(), INCREMENT_SCHEMA)


# ----------------------------------------------------------------- encodings

def keyed_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Records written to a keyed topic: key = UTF-8 of the first comma field, value = UTF-8 of the line.

    The output has a folder per topic; :func:`write_to_topic` sends the same columns to a broker.
    """
    r = _records(spark, base).where(F.col("msg_value").isNotNull())
    r = r.select(*COORDINATES,
                 F.encode(F.substring_index("msg_value", ",", 1), "UTF-8").alias("key"),
                 F.encode("msg_value", "UTF-8").alias("value"))
    return deliver_branches(r, "topic", job_folder(spark, "keyed_topic_records", table_path(base, "sensor_lines")))


def write_to_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` columns to a Kafka topic (at-least-once; readers drop repeats by coordinates)."""
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


SHARD = ["topic", "kafka_partition"]
COUNTED_OUT = StructType([
    StructField("topic", StringType()), StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()), StructField("seen", LongType()),
])
def count_shards_stream(stream: DataFrame, folder: str, checkpoint: str, interval: str | None = None,
                        rows_per_block: int = ROWS_PER_BLOCK):
    """Number every record within its shard, going on from the counts that the micro-batch before stored.

    A shard's offsets must rise from one micro-batch to the next, as a topic delivers them.
    """
    records = once_per_record(stream.select(*COORDINATES, "kafka_ts"), COORDINATES, "kafka_ts").select(*COORDINATES)
    step = running_counts(SHARD, lambda rows, scan: numeric_scan(rows, SHARD, ["kafka_offset"], [scan], rows_per_block=rows_per_block))
    return continued_stream(records, folder, checkpoint, "topic string, kafka_partition int, before bigint", step, interval)


def running_count_per_shard(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every record, how many records its shard (topic, partition) has delivered up to its offset.

    The counts are kept across runs: a later run counts only what has arrived since.
    """
    folder = job_folder(spark, "running_count_per_shard", table_path(base, "sensor_lines"))
    run_to_completion(count_shards_stream(read_table_stream(spark, base, "sensor_lines"), f"{folder}/out",
                                          f"{folder}/checkpoint", rows_per_block=rows_per_block))
    return read_batch_outputs(spark, f"{folder}/out", "counted", COUNTED_OUT)


def committed_topic_reader(spark: SparkSession, base: str) -> DataFrame:
    """What a read-committed reader delivers from the recorded topic: each record once, in offset order per shard.

    Against a live broker, :func:`tidewater.sources.topics.read_topic` with
    ``committed=True`` sets ``kafka.isolation.level=read_committed`` so
    records of aborted or open transactions are never returned.
    """
    return _records(spark, base).select(*COORDINATES, "kafka_ts", "msg_key", "msg_value")


def committed_log_records(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The messages of a full topic log that a read-committed reader delivers.

    A message written in a transaction counts if its producer's next marker commits it;
    others always count.  As with a live broker, delivery stops in each partition at the
    first message of a transaction that is still open.  Markers are never delivered.
    """
    log = distinct_topic_records(read_table(spark, base, "topic_log"))
    in_transaction = F.col("producer_id").isNotNull()
    producer = [*SHARD, "producer_id"]
    ends = log.where("control is not null").groupBy(*producer).agg(F.max("kafka_offset").alias("_last"))
    unfinished = log.where(in_transaction & F.col("control").isNull()).join(ends, producer, "left").where(
        F.col("kafka_offset") > F.coalesce("_last", F.lit(-1)))
    stable = unfinished.groupBy(*SHARD).agg(F.min("kafka_offset").alias("_stop"))
    committed = _with_end(log, _offset_width(spark, base, rows_per_block)).where("_end.control = 'COMMIT'").drop("_end")
    found = committed.unionByName(log.where(~in_transaction & F.col("control").isNull())).join(stable, SHARD, "left")
    return found.where("_stop is null or kafka_offset < _stop").select(*COORDINATES, "kafka_ts", "producer_id", "msg_value")


def _offset_width(spark: SparkSession, base: str, rows_per_block: int) -> int:
    return block_width(read_table(spark, base, "topic_log"), F.col("kafka_offset"), rows_per_block)


def _with_end(log: DataFrame, width: int) -> DataFrame:
    """The messages written in transactions, each with the marker that ends its transaction (``_end``, NULL while open).

    Going backwards, the marker with the smallest offset so far is the next one after a message.
    """
    marker = F.when(F.col("control").isNotNull(), F.struct("kafka_offset", "control", "kafka_ts"))
    backwards = log.where("producer_id is not null").withColumn("_back", -F.col("kafka_offset"))
    return numeric_scan(backwards, [*SHARD, "producer_id"], ["_back"], [Scan("_end", "min", marker)], width=width).where(
        "control is null").drop("_back")


def topic_transactions(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every transaction of a topic log with its outcome, and what each open one keeps from committed readers.

    ``held_back`` counts the finished messages behind the start of an open transaction.  The
    transactions take part in one backward count over each partition's finished messages, so
    neither a busy partition nor many open transactions gather in one task.
    """
    log = distinct_topic_records(read_table(spark, base, "topic_log"))
    width = _offset_width(spark, base, rows_per_block)
    messages = _with_end(log, width)
    transactions = messages.groupBy(*SHARD, "producer_id", "_end").agg(
        F.min("kafka_offset").alias("first_offset"), F.count("*").alias("messages"),
        F.min_by("kafka_ts", "kafka_offset").alias("started"))
    finished = messages.where("_end.control = 'COMMIT'").select(*COORDINATES).unionByName(
        log.where("producer_id is null and control is null").select(*COORDINATES))
    both = transactions.withColumn("_back", -F.col("first_offset")).unionByName(
        finished.select(*SHARD, (-F.col("kafka_offset")).alias("_back")), allowMissingColumns=True)
    behind = Scan("_behind", "count", F.when(F.col("first_offset").isNull(), 1), inclusive=False)
    counted = numeric_scan(both, SHARD, ["_back"], [behind], width=width).where("first_offset is not null")
    is_open = F.col("_end").isNull()
    state = F.when(is_open, "open").when(F.col("_end.control") == "COMMIT", "committed").otherwise("aborted")
    return counted.select(*SHARD, "first_offset", "producer_id", state.alias("state"), "messages", "started",
                          F.col("_end.kafka_ts").alias("ended"), F.when(is_open, F.col("_behind")).otherwise(0).alias("held_back"))


# --------------------------------------------------------------- stream jobs

READING_OUT = StructType([
    StructField("topic", StringType()), StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()), StructField("id", StringType()),
    StructField("ts", LongType()), StructField("vc", IntegerType()),
])
REJECT_OUT = StructType([
    StructField("topic", StringType()), StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()), StructField("kafka_ts", TimestampType()),
    StructField("msg_value", StringType()), StructField("reject_reason", StringType()),
])


def ingest_lines_stream(stream: DataFrame, folder: str, checkpoint: str, interval: str | None = None,
                        forget_after: str | None = None):
    """Streaming ingest: drop redeliveries, parse, write typed readings and quarantine rejects.

    Every record counts, however late it comes, unless ``forget_after`` bounds the
    memory (see :func:`tidewater.streaming.runner.once_per_record`).  Readings and
    rejects are written per micro-batch, once.
    """
    parsed = parse_reading(once_per_record(stream, COORDINATES, "kafka_ts", forget_after))

    def good(b: DataFrame) -> DataFrame:
        return b.where(F.col("reject_reason").isNull()).select(*COORDINATES, "id", "ts", "vc")

    def bad(b: DataFrame) -> DataFrame:
        return b.where(F.col("reject_reason").isNotNull()).select(
            *COORDINATES, "kafka_ts", "msg_value", "reject_reason")

    writer = (parsed.writeStream.foreachBatch(batch_outputs(folder, {"readings": good, "rejects": bad}))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval)


def ingest_sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest job over the recorded topic and return the typed readings it wrote."""
    folder = job_folder(spark, "ingest_sensor_lines", table_path(base, "sensor_lines"))
    run_to_completion(ingest_lines_stream(read_table_stream(spark, base, "sensor_lines"), f"{folder}/out",
                                          f"{folder}/checkpoint"))
    return read_batch_outputs(spark, f"{folder}/out", "readings", READING_OUT)


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The reject table of :func:`ingest_sensor_lines`: coordinates, raw text and reason."""
    folder = job_folder(spark, "ingest_sensor_lines", table_path(base, "sensor_lines"))
    run_to_completion(ingest_lines_stream(read_table_stream(spark, base, "sensor_lines"), f"{folder}/out",
                                          f"{folder}/checkpoint"))
    return read_batch_outputs(spark, f"{folder}/out", "rejects", REJECT_OUT)


RELAY_OUT = StructType([
    StructField("src_topic", StringType()), StructField("src_partition", IntegerType()),
    StructField("src_offset", LongType()), StructField("msg_key", StringType()), StructField("msg_value", StringType()),
])


def relay_stream(stream: DataFrame, folder: str, checkpoint: str, interval: str | None = "5 seconds"):
    """Copy every record to the target, carrying its source coordinates for de-duplication on read.

    The target here is a topic-shaped Parquet folder written once per
    micro-batch; with the Kafka connector the same frame goes to
    ``format("kafka")`` with the coordinates as headers.  Keys stay binary
    (stored as base64 text in the folder so NULL and empty keys survive).
    """
    out = stream.select(F.col("topic").alias("src_topic"), F.col("kafka_partition").alias("src_partition"),
                        F.col("kafka_offset").alias("src_offset"), F.base64("msg_key").alias("msg_key"), "msg_value")
    writer = out.writeStream.foreachBatch(batch_outputs(folder, {"target": lambda b: b})).option(
        "checkpointLocation", checkpoint)
    return with_trigger(writer, interval)


def read_relayed(spark: SparkSession, folder: str) -> DataFrame:
    """The target as a committed reader sees it: one row per source record."""
    t = read_batch_outputs(spark, folder, "target", RELAY_OUT)
    return t.dropDuplicates(["src_topic", "src_partition", "src_offset"]).select(
        "src_topic", "src_partition", "src_offset", F.unbase64("msg_key").alias("msg_key"), "msg_value")


def exactly_once_relay(spark: SparkSession, base: str) -> DataFrame:
    """Relay the recorded topic and read the target back with repeats dropped by source coordinates."""
    folder = job_folder(spark, "exactly_once_relay", table_path(base, "sensor_lines"))
    run_to_completion(relay_stream(read_table_stream(spark, base, "sensor_lines"), f"{folder}/out",
                                   f"{folder}/checkpoint", interval=None))
    return read_relayed(spark, f"{folder}/out")


_DISTINCT = "WITH d AS (SELECT DISTINCT * FROM sensor_lines)\n"

KEYED_TOPIC_RECORDS_SQL = _DISTINCT + """SELECT topic, kafka_partition, kafka_offset,
  encode(split_part(msg_value, ',', 1)) AS key, encode(msg_value) AS value FROM d WHERE msg_value IS NOT NULL"""

RUNNING_COUNT_PER_SHARD_SQL = _DISTINCT + """SELECT topic, kafka_partition, kafka_offset,
  count(*) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset ROWS UNBOUNDED PRECEDING) AS seen FROM d"""

_FIELDS = _DISTINCT + """, f AS (SELECT *, string_split(msg_value, ',') AS p FROM d)
"""

PARSE_AND_INCREMENT_SQL = _FIELDS + """, t AS (SELECT topic, kafka_partition, kafka_offset, trim(p[3], ' ') AS v FROM f
  WHERE msg_value IS NOT NULL AND len(p) >= 3)
SELECT topic, kafka_partition, kafka_offset, CAST(v AS BIGINT) + 1 AS next_vc FROM t
WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL"""

INGEST_SENSOR_LINES_SQL = _FIELDS + """, t AS (SELECT topic, kafka_partition, kafka_offset, p[1] AS id,
  trim(p[2], ' ') AS a, trim(p[3], ' ') AS b FROM f WHERE msg_value IS NOT NULL AND len(p) >= 3)
SELECT topic, kafka_partition, kafka_offset, id, CAST(a AS BIGINT) AS ts, CAST(b AS INTEGER) AS vc FROM t
WHERE regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS INTEGER) IS NOT NULL"""

INGEST_REJECTS_SQL = _FIELDS + """, t AS (SELECT *, trim(p[2], ' ') AS a, trim(p[3], ' ') AS b FROM f)
SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_value,
  CASE WHEN msg_value IS NULL THEN 'null value' WHEN len(p) < 3 THEN 'too few fields'
       WHEN NOT regexp_full_match(a, '[+-]?[0-9]+') OR TRY_CAST(a AS BIGINT) IS NULL THEN 'bad ts'
       ELSE 'bad vc' END AS reject_reason
FROM t WHERE NOT (msg_value IS NOT NULL AND len(p) >= 3
  AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS INTEGER) IS NOT NULL)"""

EXACTLY_ONCE_RELAY_SQL = _DISTINCT + """SELECT topic AS src_topic, kafka_partition AS src_partition,
  kafka_offset AS src_offset, msg_key, msg_value FROM d"""

COMMITTED_LOG_RECORDS_SQL = """WITH d AS (SELECT DISTINCT * FROM topic_log),
t AS (SELECT *, first_value(control IGNORE NULLS) OVER (PARTITION BY topic, kafka_partition, producer_id
  ORDER BY kafka_offset ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS outcome FROM d),
s AS (SELECT topic, kafka_partition, min(kafka_offset) AS stop FROM t
  WHERE producer_id IS NOT NULL AND outcome IS NULL GROUP BY 1, 2)
SELECT topic, kafka_partition, kafka_offset, kafka_ts, producer_id, msg_value
FROM t LEFT JOIN s USING (topic, kafka_partition)
WHERE control IS NULL AND (producer_id IS NULL OR outcome = 'COMMIT') AND (stop IS NULL OR kafka_offset < stop)"""

COMMITTED_TOPIC_READER_SQL = _DISTINCT + "SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value FROM d"

TOPIC_TRANSACTIONS_SQL = """WITH l AS (SELECT DISTINCT * FROM topic_log),
m AS (SELECT *, count(control) OVER (PARTITION BY topic, kafka_partition, producer_id ORDER BY kafka_offset) AS run FROM l),
t AS (SELECT topic, kafka_partition, producer_id, run, min(kafka_offset) AS first_offset, count(*) AS messages,
  arg_min(kafka_ts, kafka_offset) AS started
  FROM m WHERE control IS NULL AND producer_id IS NOT NULL GROUP BY topic, kafka_partition, producer_id, run),
e AS (SELECT t.*, m.control, m.kafka_ts AS ended FROM t LEFT JOIN m ON m.control IS NOT NULL AND m.topic = t.topic
  AND m.kafka_partition = t.kafka_partition AND m.producer_id = t.producer_id AND m.run = t.run + 1),
f AS (SELECT topic, kafka_partition, kafka_offset FROM m WHERE control IS NULL AND producer_id IS NULL
  UNION ALL SELECT m.topic, m.kafka_partition, m.kafka_offset FROM m JOIN e USING (topic, kafka_partition, producer_id, run)
  WHERE m.control IS NULL AND e.control = 'COMMIT'),
h AS (SELECT e.topic, e.kafka_partition, e.first_offset, count(*) AS held FROM e JOIN f ON f.topic = e.topic
  AND f.kafka_partition = e.kafka_partition AND f.kafka_offset > e.first_offset WHERE e.control IS NULL GROUP BY ALL)
SELECT topic, kafka_partition, first_offset, producer_id,
  CASE control WHEN 'COMMIT' THEN 'committed' WHEN 'ABORT' THEN 'aborted' ELSE 'open' END AS state,
  messages, started, ended, coalesce(held, 0) AS held_back
FROM e LEFT JOIN h USING (topic, kafka_partition, first_offset)"""
