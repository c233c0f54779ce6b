"""Connected components of a link table, without gathering it anywhere.

Two steps alternate.  Every node tells its larger neighbours about the smallest node it
knows, then every node tells its smaller neighbours.  Links turn into stars whose
centre is the smallest node of the component, in a number of rounds that grows with the
logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import cut

# A step runs in one task for so many links, and in LEAST_TASKS at least.  Each of its shuffles
# leaves files for every task, which for few links take far more disk than the links.
LINKS_PER_TASK = 200_000
LEAST_TASKS = 12


def _star(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Move links to the smallest neighbour.  ``edges`` are ``(a, b)`` with ``a > b``, each once."""
    known = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    # Minimum first and join after: a node with very many links is combined before the shuffle.
    least = known.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = known.where("b > a") if larger else known
    moved = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    moved = moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return moved.coalesce(tasks).distinct().coalesce(tasks)


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links`` (columns ``a`` and ``b``): the smallest node it reaches.

    Links may repeat, point either way or join a node to itself; nodes whose only link is
    to themselves are left out, as they have no other node to reach.
    """
    edges = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(sums) == state or not sums[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        state = tuple(sums)
        tasks = max(LEAST_TASKS, sums[0] // LINKS_PER_TASK + 1)
        edges = cut(_star(_star(edges.coalesce(tasks), True, tasks), False, tasks))
