"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.storage import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``.

    ``edges`` has long columns ``a`` and ``b``; nodes without an edge to another
    node are absent from the result. Each step links the neighbours of every node
    to the smallest of them, first those above the node, then those below it. The
    steps never add edges, and the number of steps grows with the logarithm of the
    longest path. A node with very many neighbours costs one partial minimum per
    task and a join whose large partitions adaptive execution splits. Joins sort both
    sides, since stored edges take so few bytes that Spark would broadcast millions of them.
    """
    stars = work.save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "edges-0")
    step = 0
    while True:
        # every neighbour above a node is linked to the smallest neighbour (or the node itself)
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        above = stars.select(F.col("b").alias("a"), F.col("a").alias("up")).join(least.hint("merge"), "a")
        large = above.select(F.col("up").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        large = work.save(large, f"large-{step}")
        # every neighbour below a node, and the node, are linked to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        step += 1
        small = work.save(small, f"edges-{step}")
        # stars: no node is both above and below another one, and none has two below it
        middle = small.select("a").join(small.select(F.col("b").alias("a")).hint("merge"), "a", "left_semi").limit(1).count()
        work.drop(f"edges-{step - 1}")
        work.drop(f"large-{step - 1}")
        stars = small
        if not middle:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def local_forest(a, b):
    """Of the edges ``a[i], b[i]`` (numpy arrays), the positions of those that join two trees."""
    import numpy as np

    parent: dict[int, int] = {}
    keep = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        while (p := parent.get(x, x)) != x:
            parent[x] = x = parent.get(p, p)
        while (p := parent.get(y, y)) != y:
            parent[y] = y = parent.get(p, p)
        if x != y:
            parent[max(x, y)] = min(x, y)
            keep.append(i)
    return np.array(keep, dtype=np.int64)
