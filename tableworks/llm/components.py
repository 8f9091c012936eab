"""Connected components of a graph given as an edge table.

Every pass moves each node's larger neighbours to its smallest one, then its smaller ones,
until nothing changes; the passes needed grow with the logarithm of the graph's size. A hub
is reduced by a combinable minimum and a join that adaptive execution can split, never
gathered in one task. Every pass is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.session import shared_folder


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to its smallest neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(least, "u")
    if larger:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return linked.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that the
    edges ``(u, v)`` link to a smaller one. Loops and repeated edges change nothing."""
    shared_folder(edges.sparkSession)
    edges = edges.select("u", "v").where("u <> v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
