"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.store import stored


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Links ``(node, root)`` with ``root < node``, both ends taken from ``links(a, b)``."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
            .distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``(node, root)``; roots themselves are left out.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction, repeats and loops do not
    matter, and links with a null end are ignored.  Each round hangs every node's larger neighbours, then
    its smaller ones, under the least node it knows.  Components become stars in a number of rounds that
    grows with the logarithm of their length.  A node with very many links is only ever a join key with a
    map-side combined minimum, never a collected group.
    """
    edges = stored(_toward_minimum(links.where("a IS NOT NULL AND b IS NOT NULL")), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (edges.select(F.col("root").alias("node"), F.col("node").alias("other"))
                  .join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")))
        # A node without smaller neighbours keeps no link of its own: its larger ones hold it.
        hung = _toward_minimum(larger)
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        smaller = hung.join(least, "node")
        edges = stored(_toward_minimum(
            smaller.select(F.col("root").alias("a"), F.col("least").alias("b"))
            .union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"),
                        F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
