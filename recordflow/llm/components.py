"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has two columns of ids. In turns, every node hands its larger neighbours, then its
    smaller ones, over to the smallest of them, until all nodes point straight at the smallest of
    their component. That takes few rounds also for long chains, and no round has more links than
    nodes and links before it. Self-links and null ends are ignored.
    """
    a, b = links.columns
    edges = saved(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    state = fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select("other", "node"))
        large = with_smallest(both).where("other > node").select(
            F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        small = with_smallest(large)
        edges = saved(small.select("node", F.col("smallest").alias("other")).union(
            small.select("other", "smallest")).where("node != other").distinct())
        before, state = state, fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots.select("node", "node"))


def with_smallest(edges: DataFrame) -> DataFrame:
    """Add ``smallest``: the smallest of a node and its neighbours."""
    least = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    return edges.join(least, "node").withColumn("smallest", F.least("node", "smallest"))


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
