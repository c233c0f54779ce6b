"""Small helpers of this package: reading a table and cutting lineage through shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder on shared storage for one run of a job."""
    return f"{checkpoint_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to shared storage and read back: computed once, and planned with its true size."""
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def cut(df: DataFrame) -> DataFrame:
    """``df`` through a reliable checkpoint, so that a lost executor never repeats what came before."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
