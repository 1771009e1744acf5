"""Connected components of an edge table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text import discard, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``edges``.

    ``edges`` has long columns ``a`` and ``b``. Each round links the neighbours of every node to
    the smallest of them, first the larger ones and then the smaller ones (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). The rounds grow with the logarithm
    of the longest chain, and each is written to the shared folder. Minima are combined before
    the shuffle, and a node with very many neighbours is joined, never gathered.
    """
    def linked(both: DataFrame, large: bool) -> DataFrame:
        # node -> neighbour; the target is the smallest of a node and its neighbours.
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        joined = both.join(least, "node")
        low = F.least("node", "least")
        if large:
            picked = joined.where(F.col("near") > F.col("node")).select(F.col("near").alias("x"), low.alias("y"))
        else:
            picked = joined.select(F.col("near").alias("x"), low.alias("y")).union(
                least.select(F.col("node").alias("x"), low.alias("y")))
        return picked.where("x <> y").select(
            F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()

    edges = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    while not _all_stars(edges):
        ways = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
        hooked = linked(ways.union(edges.select("b", "a")), large=True)
        before, edges = edges, stage(
            linked(hooked.select(F.col("a").alias("node"), F.col("b").alias("near")), large=False), "edges")
        discard(before)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either the smallest of its component or linked to that one alone."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("lower"), F.lit(0).alias("higher")).unionAll(
        edges.select("b", F.lit(0), F.lit(1)))
    found = ends.groupBy("node").agg(F.sum("lower").alias("lower"), F.max("higher").alias("higher"))
    return found.where((F.col("lower") > 1) | ((F.col("lower") == 1) & (F.col("higher") == 1))).count() == 0
