"""Connected components of a link table.

Every round points each node at its smallest neighbour, follows those pointers to
their ends and contracts the graph to them, so at least half of the linked nodes
vanish per round. Once the remaining links fit one task by a fixed bound they are
solved there; the labels are the same either way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import saved

LINKS_IN_ONE_TASK = 400_000


class Forest:
    """Union-find over hashable nodes; the root of a set is its smallest node."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, x):
        up = self.parent
        top = x
        while up.get(top, top) != top:
            top = up[top]
        while up.get(x, x) != top:
            up[x], x = top, up[x]
        return top

    def join(self, a, b) -> bool:
        """Join two sets; False if they were one already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def _solve(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    forest, nodes = Forest(), set()
    for f in frames:
        for a, b in zip(f["a"].tolist(), f["b"].tolist()):
            forest.join(a, b)
            nodes.update((a, b))
    own = sorted(nodes)
    yield pd.DataFrame({"node": pd.Series(own, dtype="int64"), "component": pd.Series([forest.root(x) for x in own], dtype="int64")})


def components(links: DataFrame, in_one_task: int = LINKS_IN_ONE_TASK) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest linked node) for the nodes of ``links``.

    ``links`` has long columns ``a`` and ``b``; nulls and self-links are ignored, and
    a node without another link has no row.
    """
    a, b = F.col("a"), F.col("b")
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    levels = []
    while links.count() > in_one_task:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        up = saved(both.groupBy(a.alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")), "parents")
        while True:
            higher = up.select(F.col("node").alias("component"), F.col("component").alias("top"))
            up = saved(up.join(higher, "component").select("node", F.col("top").alias("component"), (F.col("top") != F.col("component")).alias("moved")), "parents")
            if up.where("moved").isEmpty():
                break
            up = up.drop("moved")
        up = up.drop("moved")
        levels.append(up)
        for end in ("a", "b"):
            links = links.join(up.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("component", end)
        links = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    found = saved(links.coalesce(1).mapInPandas(_solve, "node long, component long"), "components")
    for up in reversed(levels):
        higher = found.select(F.col("node").alias("component"), F.col("component").alias("top"))
        found = saved(up.join(higher, "component", "left").select("node", F.coalesce("top", "component").alias("component")), "components")
    return found
