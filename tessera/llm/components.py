"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint


def connected(links: DataFrame) -> DataFrame:
    """The smallest node (root) that each node of the links a, b is connected to.

    Links are moved until every node hangs on its root: first each node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones.  The
    number of links never grows, and the number of passes grows with the logarithm
    of the nodes.  Nodes without a link to another aren't returned.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before = checkpoint(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = links.select(F.col("root").alias("node"), F.col("node").alias("other"))
        tied = larger.join(least, "node").select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = tied.groupBy("node").agg(F.min("root").alias("least"))
        smaller = tied.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = checkpoint(smaller.union(least.select("node", F.col("least").alias("root"))).distinct())
