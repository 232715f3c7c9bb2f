"""Connected components of a graph whose links don't fit in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm.storage import stored, tidied


def _hook(links: DataFrame, node: str, other: str) -> DataFrame:
    """Link every ``other`` of a node, and the node, to the smallest among them."""
    least = links.groupBy(node).agg(F.min(other).alias("least")).select(F.col(node).alias("node"), F.least("node", "least").alias("least"))
    spread = links.select(F.col(node).alias("node"), F.col(other).alias("other")).join(least, "node")
    return spread.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a <> b")


@tidied
def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every linked node but the roots themselves.

    ``links`` has integer columns ``a`` and ``b`` in any order; repeats and
    self-links don't matter.  Each round links neighbours to the smallest node
    near them, first among larger and then among smaller neighbours, until
    every component is a star around its smallest node; the number of rounds
    grows with the logarithm of the largest distance.  A hub's links are
    aggregated before they are shuffled and joined back by a skew-splitting
    join, never gathered in one group.
    """
    down = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both, "a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        down = stored(_hook(large.distinct(), "a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        roots = down.select(F.col("b").alias("a")).distinct()
        if down.groupBy("a").count().where("count > 1").isEmpty() and down.join(roots, "a", "left_semi").isEmpty():
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
