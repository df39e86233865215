"""Connected components: which rows belong together, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import settle


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected graph whose edges are the rows ``(a, b)``.

    Returns ``(node, component)`` for every node that occurs in a link with another node;
    ``component`` is the smallest node of the component.  Each round hooks every node to the
    smallest node it sees among its neighbours and their parents, then halves the paths, so the
    number of rounds grows with the logarithm of the longest path.  Minima are pre-aggregated
    before each shuffle, so a node with very many links is no burden on one task.
    """
    edges = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    parents = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("parent"))
        # Follow parents to their roots: parents are never larger than their children.
        hooks = settle(hooks)
        while True:
            above = hooks.where("node <> parent").select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            jumped = settle(hooks.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")))
            hooks = jumped.select("node", "parent")
            if jumped.where("moved").isEmpty():
                break
        if parents is None:
            parents = hooks
        else:
            upper = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            parents = settle(parents.join(upper, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent")))
        # Contract every tree to its root; links between different roots remain.
        a = hooks.select(F.col("node").alias("a"), F.col("parent").alias("root_a"))
        b = hooks.select(F.col("node").alias("b"), F.col("parent").alias("root_b"))
        edges = settle(
            edges.join(a, "a").join(b, "b").where("root_a <> root_b")
            .select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct()
        )
    if parents is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return parents.select("node", F.col("parent").alias("component"))
