"""Connected components of rows linked through shared key values.

The smallest row of a key stands for the key: every other row that holds the key is linked to
it. So only numbers go through the rounds of the component search, not the keys' texts; keys of
one row link nothing, and rows without others are left out. The smallest id of a component is
its label at the end.

A hot key (one value shared by a large share of rows) only meets aggregations
(``min``, merged map-side) and joins that AQE can split when skewed: it can because the
small aggregated side is checkpointed first and so needs no rows of a key together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.components import connected_components
from tablewash.workspace import checkpoint_root


def link_components(nodes: DataFrame, memberships: DataFrame, node: str = "row_id", key: str = "key") -> DataFrame:
    """``nodes`` (node ids) and ``memberships`` (node, key) -> (node, component)."""
    checkpoint_root(nodes.sparkSession)
    named = memberships.select(F.col(node).alias("_n"), F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    hubs = named.groupBy("_k").agg(F.min("_n").alias("_h"), F.max("_n").alias("_last")).where("_h <> _last").select("_k", "_h").checkpoint()
    links = named.join(hubs, "_k").select(F.col("_n").alias("a"), F.col("_h").alias("b"))
    roots = connected_components(links)
    firsts = roots.groupBy("root").agg(F.min("node").alias("component")).checkpoint()
    found = roots.join(firsts, "root").select(F.col("node").alias(node), "component")
    return nodes.select(node).join(found, node, "left").select(node, F.coalesce("component", node).alias("component"))


def component_sizes(components: DataFrame, node: str = "row_id") -> DataFrame:
    checkpoint_root(components.sparkSession)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return components.join(sizes, "component").select(node, "component", "size")
