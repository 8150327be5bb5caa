"""Distributed union-find: connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.tables import shuffled, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that `links` (a, b) names, as rows (node, component), the
    component being its smallest node.

    Each round points every node at the neighbour (or itself) with the lowest random rank and
    contracts the links along these pointers, which leaves a fraction of the nodes, whatever the
    shape: long chains and huge stars take a logarithmic number of rounds. Minima are combined
    before they are shuffled, and joins on a node with very many links can be split by Spark.
    Each round is written to the folder that spark.checkpoint.dir names. Links with a null
    end or from a node to itself are ignored; repeated links change nothing."""
    ranked = [F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id")).alias(c)
              for c in ("a", "b")]
    edges = links.where("a <> b").select(*ranked).distinct().transform(stored)
    pointers: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        near = (both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                .select("node", F.least("node", "to").alias("to")).transform(stored))
        pointers.append(near)
        ends = [near.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to"))
                for c in ("a", "b")]
        edges = (edges.join(shuffled(ends[0]), "a").join(shuffled(ends[1]), "b").where("a_to <> b_to")
                 .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                 .distinct().transform(stored))
    if not pointers:
        return links.where("a <> b").select(F.col("a").alias("node"),
                                            F.col("a").alias("component"))
    roots = pointers.pop()
    while pointers:
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = (pointers.pop().join(shuffled(later), "to", "left")
                 .select("node", F.coalesce("root", "to").alias("to")))
    roots = roots.select(F.col("node.id").alias("node"), F.col("to.id").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(shuffled(smallest), "root").select("node", "component")
