"""Per-task work: a resource opened once per task around a map, and user-written writers.

``mapInPandas`` hands each task an iterator over its Arrow batches, so a
resource (a connection, a parser, a client) is opened once per task, used
for every batch, and closed in ``finally`` even when the task fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_with_resource(df: DataFrame, open_resource: Callable[[], Any],
                      map_batch: Callable[[Any, pd.DataFrame], pd.DataFrame],
                      close_resource: Callable[[Any], None], schema: StructType | str) -> DataFrame:
    """Apply ``map_batch(resource, batch)`` to every batch of every task, with per-task setup and teardown."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield map_batch(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


class RowWriter:
    """A user-written sink: ``open`` once per task, ``process`` each row, ``close`` at the end.

    Subclass it and pass an instance to :func:`write_with` (batch) or to
    ``writeStream.foreach`` (streaming); Spark calls the same three methods.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error) -> None:
        return None


def write_with(df: DataFrame, writer: RowWriter) -> None:
    """Run a :class:`RowWriter` over a batch DataFrame, one ``open``/``close`` per task."""

    def run(rows) -> None:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        err = None
        if not writer.open(pid, 0):
            return
        try:
            for row in rows:
                writer.process(row)
        except Exception as e:
            err = e
            raise
        finally:
            writer.close(err)

    df.foreachPartition(run)
