"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Names the component of every node of ``edges`` (columns ``a``, ``b``, of one type).

    Returns one row (node, component) per node that has an edge to another
    node; ``component`` is the smallest node of the component.  Loops and null
    ends are ignored; no edges give no rows.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest one, then its smaller neighbours.  The number
    of steps grows with the logarithm of the longest chain, and the edge list
    never grows.  Minima are combined before the shuffle, so a node with very
    many neighbours does not gather them in one task.
    """
    graph = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    state = _state(graph)
    while state[0]:
        graph = stored(_point_smaller(_point_larger(graph)), "edges")
        before, state = state, _state(graph)
        if state == before:
            break
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        graph.select("b", "b").distinct()
    )


def _state(graph: DataFrame) -> tuple:
    """Row count and order-free checksum of the edge list."""
    row = graph.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], row["h"]


def _point_larger(graph: DataFrame) -> DataFrame:
    both = graph.union(graph.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _point_smaller(graph: DataFrame) -> DataFrame:
    graph = graph.distinct()
    lowest = graph.groupBy("a").agg(F.min("b").alias("m"))
    moved = graph.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()
