"""Topic input: Kafka readers and the parsing of comma-separated sensor records.

On a cluster with the Kafka connector, :func:`read_topic` and
:func:`read_topic_stream` read a topic directly.  A table with the same
columns as the Kafka source (topic, kafka_partition, kafka_offset, kafka_ts,
msg_key, msg_value) is handled by the same downstream code, which is how
recorded topic data is processed and tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import strict_int

COORDINATES = ["topic", "kafka_partition", "kafka_offset"]


def kafka_options(servers: str, topic: str, committed: bool = True, earliest: bool = True) -> dict[str, str]:
    """Reader options: subscribe to one topic; read only committed transactions when ``committed``."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest" if earliest else "latest",
    }
    if committed:
        opts["kafka.isolation.level"] = "read_committed"
    return opts


def as_topic_table(raw: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the topic-table layout used by the jobs."""
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"))


def read_topic(spark: SparkSession, servers: str, topic: str, committed: bool = True) -> DataFrame:
    """Batch read of a whole topic (earliest to latest), committed records only by default."""
    opts = kafka_options(servers, topic, committed)
    opts["endingOffsets"] = "latest"
    return as_topic_table(spark.read.format("kafka").options(**opts).load())


def read_topic_stream(spark: SparkSession, servers: str, topic: str, committed: bool = True,
                      earliest: bool = True) -> DataFrame:
    """Streaming read of a topic; progress is kept in the query's checkpoint."""
    opts = kafka_options(servers, topic, committed, earliest)
    return as_topic_table(spark.readStream.format("kafka").options(**opts).load())


def distinct_topic_records(df: DataFrame) -> DataFrame:
    """One row per record: redelivered copies share (topic, partition, offset)."""
    return df.dropDuplicates(COORDINATES)


def reading_fields(value: Column) -> Column:
    """The comma-separated fields of a record value (empty fields kept)."""
    return F.split(value, ",", -1)


def parse_reading(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``id``, ``ts``, ``vc`` and ``reject_reason`` parsed from 'id,ts,vc' text.

    A record is good when it has at least three fields, field 2 is a base-10
    integer fitting BIGINT and field 3 one fitting INT, each after removing
    surrounding spaces; later fields are ignored and field 1 is kept as is.
    """
    fields = reading_fields(F.col(value))
    n = F.size(fields)
    ts = strict_int(fields[1], "long")
    vc = strict_int(fields[2], "int")
    reason = (F.when(F.col(value).isNull(), F.lit("null value"))
              .when(n < 3, F.lit("too few fields"))
              .when(ts.isNull(), F.lit("bad ts"))
              .when(vc.isNull(), F.lit("bad vc")))
    good = reason.isNull()
    return df.withColumns({
        "id": F.when(good, fields[0]), "ts": F.when(good, ts), "vc": F.when(good, vc), "reject_reason": reason,
    })
