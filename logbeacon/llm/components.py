"""Connected components of a link table too large for one machine.

Every round points each node at its smallest neighbour, follows the pointers
two steps further and then merges the nodes that share a target.  Links inside
a merged group vanish, so the table shrinks from round to round; a star of any
size is gone after one.  Rounds are written tables: no link or node reaches the
Spark driver, and a lost executor costs one round at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeacon.llm.frames import stored


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has a link; ``links`` has long columns ``a`` and ``b``."""
    links = stored(links.where("a <> b").select(*_ordered("a", "b")).distinct(), "links")
    roots = None
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("next")).union(links.select("b", "a"))
        up = stored(ends.groupBy("node").agg(F.min("next").alias("next")).select("node", F.least("node", "next").alias("next")), "pointers")
        far = up
        for _ in range(2):
            step = up.select(F.col("node").alias("next"), F.col("next").alias("further"))
            far = far.join(step, "next").select("node", F.col("further").alias("next"))
        far = stored(far, "pointers")
        if roots is None:
            roots = far.select("node", F.col("next").alias("root"))
        else:
            step = far.select(F.col("node").alias("root"), "next")
            newcomers = far.join(roots, "node", "left_anti").select("node", F.col("next").alias("root"))
            roots = stored(
                roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")).union(newcomers), "roots"
            )
        left = far.select(F.col("node").alias("a"), F.col("next").alias("to_a"))
        right = far.select(F.col("node").alias("b"), F.col("next").alias("to_b"))
        links = stored(
            links.join(left, "a").join(right, "b").where("to_a <> to_b").select(*_ordered("to_a", "to_b")).distinct(), "links"
        )
    return links.selectExpr("a AS node", "b AS root") if roots is None else roots


def smallest_members(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, top)``: the smallest ``first`` among all nodes that can be reached from each node.

    ``nodes`` has one row per node with columns ``node`` and ``first``.
    """
    members = stored(
        nodes.join(connected_components(links), "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")),
        "members",
    )
    tops = members.groupBy("root").agg(F.min("first").alias("top"))
    return stored(members.join(tops, "root").select("node", "top"), "tops")


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that can be reached from each of ``n`` indices along links ``a`` - ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        new = new[new[root]]
        if (new == root).all():
            return root
        root = new
