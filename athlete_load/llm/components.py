"""Connected components of a link table, without gathering any component.

``connected_components`` alternates two star operations (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014): every node's larger, then
its smaller neighbours are linked to the smallest node around it, until each
component is one star. Each round is a minimum per node and a join, both of
which Spark splits for a node with very many links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.storage import discard, stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` items over the links (a, b)."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
    return root


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger:
        both = both.union(links.select("b", "a"))
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    joined = both.join(least, "node")
    if larger:
        moved = joined.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        kept = least.where("least < node").select(F.col("node").alias("a"), F.col("least").alias("b"))
        moved = moved.union(kept)
    else:
        moved = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of long ids to ``(node, component)``, the smallest id reachable.

    Only nodes with a link to another node are returned. Nulls and self-links
    link nothing; an empty table gives an empty result.
    """
    spark = links.sparkSession
    links, path = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if tuple(found) == state or not found[0]:
            break
        state = tuple(found)
        new, new_path = stored(_star(_star(links, larger=True), larger=False))
        discard(spark, path)
        links, path = new, new_path
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
