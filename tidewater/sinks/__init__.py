"""Sinks: console, table inserts (see also tidewater.plans.streams for the streaming sinks)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite) a query result into an existing catalog table, by column position."""
    df.write.insertInto(table, overwrite=overwrite)


def console_stream(df: DataFrame, label: str | None = None):
    """A streaming writer that prints each micro-batch, optionally under a label."""
    w = df.writeStream.format("console").option("truncate", "false")
    return w.queryName(label) if label else w


def deliver_branches(df: DataFrame, branch: str, folder: str) -> DataFrame:
    """Write every value of column ``branch`` as an output of its own, in one pass, and read them all back.

    The output of value ``v`` is the folder ``<folder>/run-.../<branch>=v``; each call writes a new run.
    """
    run = f"{folder}/run-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(branch).parquet(run)
    return df.sparkSession.read.schema(df.schema).parquet(run).select(*df.columns)


def deliver_outputs(df: DataFrame, outputs: dict[str, Column], folder: str) -> dict[str, DataFrame]:
    """Write the rows that meet each output's condition to a folder of its own, and return the outputs read back.

    A row may be in several outputs.  The first is written from ``df``; the others are taken from it, so their
    conditions must be part of the first.
    """
    run = f"{folder}/run-{uuid.uuid4().hex[:12]}"
    found: dict[str, DataFrame] = {}
    for name, condition in outputs.items():
        source = next(iter(found.values()), df)
        source.where(condition).write.parquet(f"{run}/{name}")
        found[name] = df.sparkSession.read.schema(df.schema).parquet(f"{run}/{name}")
    return found
