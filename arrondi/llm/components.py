"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root): one row per linked node; nodes share a root exactly if linked by a path.

    ``links`` has columns a and b of one type. In each round every node moves to the
    neighbour that comes first in a random order, and the graph shrinks to those
    neighbours, so the number of rounds follows the logarithm of the largest component.
    Each round is written to the shared checkpoint folder. Links with a null end and
    links of a node to itself join nothing. A node of very many links is one group of a
    minimum, which Spark aggregates before it shuffles.
    """
    links = links.select("a", "b").where("a is not null and b is not null and a <> b").distinct()
    moves = []
    while True:
        order = lambda c, salt=len(moves): F.struct(F.xxhash64(F.lit(salt), c).alias("h"), F.col(c).alias("n"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = cut_lineage(
            both.groupBy("a")
            .agg(F.min(order("b")).alias("m"))
            .select(F.col("a").alias("node"), F.least("m", order("a")).getField("n").alias("root")),
            "component-moves",
        )
        moves.append(step)
        links = cut_lineage(
            links.join(step.toDF("a", "ra"), "a")
            .join(step.toDF("b", "rb"), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct(),
            "component-links",
        )
        if links.isEmpty():
            break
    found = moves[0]
    for step in moves[1:]:
        found = found.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found
