"""Long, ordered lists of whole-cell changes, held as a table.

A changed cell may be changed again by a later entry. Instead of going through the list for each
cell, the list is composed first: each change is linked to the next one that takes up its result,
and the links are doubled until they lead to the last. One join then changes all cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.workspace import checkpoint_root

#: Places of the list in a block; no task orders more entries of one term at once.
BLOCK = 1_000_000


def _next_changes(changes: DataFrame) -> DataFrame:
    """``changes`` (place, term, result) with ``next``: the first later place whose term is the result."""
    place, block = F.col("place"), F.floor(F.col("place") / BLOCK).alias("block")
    terms = changes.select(F.col("term").alias("value"), "place", block, F.lit(True).alias("is_term"))
    results = changes.select(F.lower("result").alias("value"), "place", block, F.lit(False).alias("is_term"))
    results = results.join(terms.select("value").distinct(), "value", "left_semi")
    # Read backwards, the last term before a result is the next in the list; an entry never takes up its own result.
    backwards = Window.partitionBy("value", "block").orderBy(F.desc("place"), "is_term").rowsBetween(Window.unboundedPreceding, -1)
    near = results.union(terms).withColumn("near", F.last(F.when(F.col("is_term"), place), ignorenulls=True).over(backwards)).where("not is_term")
    later_blocks = Window.partitionBy("value").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = results.union(terms).groupBy("value", "block").agg(F.min(F.when(F.col("is_term"), place)).alias("first"))
    firsts = firsts.withColumn("far", F.last("first", ignorenulls=True).over(later_blocks)).drop("first")
    found = near.join(firsts, ["value", "block"]).select("place", F.coalesce("near", "far").alias("next"))
    return changes.join(found, "place", "left")


def compose_changes(changes: DataFrame) -> DataFrame:
    """(term, result) of an ordered list of changes taken as one; terms are lower-cased and distinct.

    ``changes`` has ``place`` (a whole number of its own for each entry), ``term`` and ``result``.
    Entries without a term or result are left out."""
    checkpoint_root(changes.sparkSession)
    changes = changes.where("place is not null and term is not null and result is not null")
    changes = _next_changes(changes.select(F.col("place").cast("long").alias("place"), F.lower("term").alias("term"), "result")).checkpoint()
    # Each round doubles how far ``last`` leads.
    reach = changes.select("place", F.coalesce("next", "place").alias("last"), F.col("next").isNotNull().alias("moved"))
    while not reach.where("moved").isEmpty():
        onward = reach.select(F.col("place").alias("last"), F.col("last").alias("further"))
        reach = reach.join(onward, "last").select("place", F.col("further").alias("last"), (F.col("further") != F.col("last")).alias("moved")).checkpoint()
    first = changes.groupBy("term").agg(F.min("place").alias("place"))
    ends = changes.select(F.col("place").alias("last"), "result")
    return first.join(reach, "place").join(ends, "last").select("term", "result")


def change_cells(df: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``df`` with the list of ``changes`` applied to ``column``, case ignored in matching.

    Cells that no change names stay exactly as they are; null stays null."""
    composed = compose_changes(changes).select(F.col("term").alias("_term"), F.col("result").alias("_result"))
    joined = df.join(composed, F.lower(F.col(column)) == F.col("_term"), "left")
    return joined.select(*[F.coalesce("_result", column).alias(column) if c == column else F.col(c) for c in df.columns])
