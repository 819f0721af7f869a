"""Connected components of a link table, by randomised contraction.

In each round every node moves to the neighbour (or itself) with the smallest random
rank; links are renamed to the new nodes and links inside a node vanish. The number of
nodes falls by a constant factor a round whatever the shape of the graph, so long chains
take as few rounds as stars. Links and nodes stay distributed and are written each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.tables import kept


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b); nodes of one component share a root."""
    links = kept(links.where(F.col("a") != F.col("b")).distinct(), "links")
    roots, turn = None, 0
    while roots is None or not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a")).toDF("node", "next")
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("to"))
        moves = both.groupBy("node").agg(F.min(rank("next")).alias("best"))
        moves = kept(moves.select("node", F.least("best", rank("node"))["to"].alias("to")), "moves")
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            step = moves.withColumnRenamed("node", "root")
            roots = kept(roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        links = links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
        links = links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = kept(links.where(F.col("a") != F.col("b")).distinct(), "links")
    return roots
