"""Generators, text forms, partitioning helpers, table functions and sinks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions.text_forms import format_millis, traffic_text
from tidewater.operators.routing import by_key, gather, rebalance
from tidewater.plans.text import register_split_function
from tidewater.sinks import insert_into
from tidewater.sources.generators import sensor_readings, sequence_source, traffic_records


def test_generated_rows_are_repeatable_and_in_range(spark):
    a = sensor_readings(spark.range(0, 500, numPartitions=3), 1_700_000_000_000)
    b = sensor_readings(spark.range(0, 500, numPartitions=7), 1_700_000_000_000)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("vc"), F.max("vc"), F.countDistinct("id")).first()
    assert 0 <= stats[0] and stats[1] <= 1000 and stats[2] <= 100
    t = traffic_records(spark.range(0, 200), 0).agg(F.min("traffic"), F.max("traffic"), F.max("city_id")).first()
    assert 0 <= t[0] and t[1] < 1 and t[2] <= 10
    assert sequence_source(spark, 3).collect()[2].value == "Number:2"


def test_time_text_in_named_zone(spark):
    df = spark.createDataFrame([(0,)], "ms long")
    got = df.select(format_millis(F.col("ms"), "yyyy-MM-dd HH:mm", "Asia/Shanghai")).first()[0]
    assert got == "1970-01-01 08:00"


def test_traffic_text_reads_back(spark):
    # Values made up for the test, including NULL and NaN fields.
    rows = [(7, 3, 1000, 0.1), (8, None, 2000, float("nan")), (9, 1, 3000, None)]
    df = spark.createDataFrame(rows, "user_id long, city_id int, traffic_time long, traffic double")
    got = [r[0] for r in df.select(traffic_text(*[F.col(c) for c in df.columns])).collect()]
    assert got[0] == "TrafficData{userId=7, cityId=3, trafficTime=1000, traffic=0.1}"
    assert got[1] == "TrafficData{userId=8, cityId=null, trafficTime=2000, traffic=NaN}"
    assert got[2].endswith("traffic=null}")


def test_strongest_oscillation_of_made_up_frames(spark, tmp_tables):
    import cmath
    import datetime as dt
    import math
    import struct
    from conftest import write_table
    from tidewater.plans.frames import waveform_dominant_frequency
    n = 24
    waves = {
        1: [5 + 3 * math.sin(2 * math.pi * 4 * i / n) + math.cos(2 * math.pi * 7 * i / n) for i in range(n)],
        2: [(i * i) % 7 - 1e3 for i in range(n - 1)],
        3: [2.5] * n,
        4: [1.0, float("nan"), 2.0],
        5: [8.0],
    }
    now = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    rows = [(k, "ch", now, 8, struct.pack(f"<{len(x)}d", *x)) for k, x in waves.items()]
    rows += [rows[0], (6, "ch", now, 8, b"short"), (7, "ch", now, 8, None), (8, "ch", now, 4, b"")]
    write_table(tmp_tables, "wave_frames", rows)
    got = {r.frame_id: (r.samples, r.cycles, r.amplitude) for r in waveform_dominant_frequency(spark, tmp_tables).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[3] == (n, None, 0.0) and got[5] == (1, None, 0.0)
    for k in (1, 2):
        x = waves[k]
        by_hand = [2 / len(x) * abs(sum(v * cmath.exp(-2j * math.pi * c * i / len(x)) for i, v in enumerate(x)))
                   for c in range(1, len(x) // 2 + 1)]
        assert got[k][:2] == (len(x), by_hand.index(max(by_hand)) + 1)
        assert math.isclose(got[k][2], max(by_hand), rel_tol=1e-9)


def test_partition_helpers(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 3)
    keyed = by_key(df, "k", 4)
    per_part = keyed.select("k", F.spark_partition_id().alias("p")).distinct().groupBy("k").count().collect()
    assert all(r["count"] == 1 for r in per_part)
    assert rebalance(df, 5).rdd.getNumPartitions() == 5
    assert gather(df).rdd.getNumPartitions() == 1


def test_split_table_function_in_sql(spark):
    name = register_split_function(spark)
    rows = spark.sql(f"SELECT * FROM VALUES ('a  b '), ('  ') AS t(line), LATERAL {name}(line)").collect()
    assert [(r.word, r.length) for r in rows] == [("a", 1), ("", 0), ("b", 1)]


def test_insert_into_catalog_table(spark, tmp_tables):
    spark.sql("CREATE DATABASE IF NOT EXISTS tidewater_test")
    spark.sql(f"CREATE TABLE IF NOT EXISTS tidewater_test.t (a BIGINT) USING parquet LOCATION '{tmp_tables}/t'")
    insert_into(spark.range(3).withColumnRenamed("id", "a"), "tidewater_test.t")
    assert spark.table("tidewater_test.t").count() == 3


def test_job_folders_are_stable_per_input(spark):
    from tidewater.session import checkpoint_root, job_folder
    root = checkpoint_root(spark)
    a = job_folder(spark, "some_job", "/data/x.parquet")
    assert a.startswith(root) and a == job_folder(spark, "some_job", "/data/x.parquet")
    assert a != job_folder(spark, "some_job", "/data/y.parquet")


def test_command_line_runs_a_job(spark, tmp_tables):
    import os
    from conftest import data_dir
    from tidewater.__main__ import find_job, main
    assert find_job("grouped_sum").__name__ == "grouped_sum"
    out = os.path.join(tmp_tables, "out")
    main(["grouped_sum", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() > 0


def test_text_files_read_as_lines(spark, tmp_tables):
    import os
    from tidewater.plans.text import count_words, read_text_files
    path = os.path.join(tmp_tables, "words.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a b\n\n  \na\tb a\n")  # made-up lines: plain, empty, only spaces, a tab
    lines = read_text_files(spark, path)
    assert lines.columns == ["value"]
    assert {r.word: r.cnt for r in count_words(lines, "value").collect()} == {"a": 2, "b": 1, "": 1, "a\tb": 1}


def test_topic_reader_options_and_stream_sources(spark):
    from tidewater.sources.generators import rate_numbers
    from tidewater.sources.topics import kafka_options
    opts = kafka_options("broker:9092", "water.level.raw")
    assert opts["kafka.isolation.level"] == "read_committed" and opts["startingOffsets"] == "earliest"
    assert "kafka.isolation.level" not in kafka_options("b:1", "t", committed=False)
    numbers = rate_numbers(spark, 10)
    assert numbers.isStreaming and numbers.columns == ["id"]
