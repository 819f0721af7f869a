"""Mixing sources to target weights.

``source_targets`` fills the sources like vessels of limited height: each gets its share of
the total by weight, none more than ``most_epochs`` times its own size, and what is too
much for one is dealt again among the others. ``take`` then picks whole repetitions of
every document and a fractional one: documents in seeded order until the target is met.
The cut is found from sums over hash ranges, so that no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.llm.tables import kept, read_table

WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_EPOCHS = 2.0
SEED = 11
#: Hash ranges a source's documents are summed by; only those in the range of the cut are put in order.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE_OF_ALL, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with ``target``.

    Sources in code-point order, null last, take ``weights`` in turn. The targets add up to
    ``share`` of all sizes, or to less if all sources are full. A source of size zero gets zero.

    A source is full when the level (target per weight) reaches its limit per weight. Sorted by
    that limit, the level follows from running sums, so no repetition is needed."""
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    weighted = weighted.withColumn("limit", F.col("source_size") * F.lit(most_epochs)).withColumn("height", F.col("limit") / F.col("weight"))
    before = Window.orderBy("height", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weighted = weighted.select(
        "*",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))).alias("left"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("open_weight"),
    )
    # As sources fill up the level rises, and it would fall again if sources that aren't full counted as such.
    level = F.max(F.col("left") / F.col("open_weight")).over(everything)
    return weighted.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _measured(df: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """(id, source, size, order, part) per row; documents are taken by ``order``, and ``part`` is its range."""
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), order.alias("order"))
    return rows.withColumn("part", _part(F.col("order")))


def _part(order: Column) -> Column:
    """The range of an order: 0 for the smallest, up to ``RANGES`` - 1."""
    return (F.shiftright(order, 64 - RANGES.bit_length() + 1) + RANGES // 2).cast("int")


def _plan(rows: DataFrame) -> DataFrame:
    """Per source and part: ``whole`` repetitions of all documents, and the words ``still`` needed when the part begins."""
    parts = kept(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "range-sizes")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long"))
    targets = targets.withColumn("extra", F.round(F.col("target")).cast("long") - F.col("whole") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    plan = parts.join(targets, parts["source"].eqNullSafe(targets["source"])).select(
        parts["source"], "part", "part_size", "source_size", "target", "whole", (F.col("extra") - F.col("earlier")).alias("still")
    )
    return kept(plan, "mix-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnsRenamed({"source": "in_source", "part": "in_part"})
    return rows.join(plan, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("in_source")))


def _need() -> Column:
    """Words still needed when a document's turn comes."""
    ordered = Window.partitionBy("source", "part").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    return F.col("still") - F.coalesce(F.sum("size").over(ordered), F.lit(0))


def take(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """One row per input row: id, size, source_size, target (its source's) and taken (words, repeats counted).

    The document at the cut gives just the words still needed, so every source meets its target to
    the word. Null sources are one source; texts without words are taken zero times; repeated rows count each."""
    rows = kept(_measured(df, id_col, text_col, source_col, seed), "document-sizes")
    joined = _with_plan(rows, _plan(rows))
    at_cut = (F.col("still") > 0) & (F.col("still") < F.col("part_size"))
    simple = joined.where(~at_cut).withColumn("again", F.when(F.col("still") > 0, F.col("size")).otherwise(F.lit(0)))
    cut = joined.where(at_cut).withColumn("need", _need()).withColumn("again", F.greatest(F.lit(0), F.least("size", "need"))).drop("need")
    return simple.unionByName(cut).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("again")).cast("long").alias("taken")
    )


def mixed(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """``df`` with each row as often as the mix takes it, whole documents only; columns unchanged.

    A source repeats all its documents ``whole`` times, and those before its cut once more. The cut
    is one number a source, so rows find their repetitions by themselves, whatever their ids, and
    texts aren't shuffled. Rows without words are left out, as the mix takes nothing of them."""
    rows = kept(_measured(df, id_col, text_col, source_col, seed), "document-sizes")
    plan = _plan(rows)
    # The first part that isn't taken as a whole, and in it the first document that would leave its source further from the target.
    first = F.min(F.when(F.col("still") < F.col("part_size"), F.struct("part", "still"))).alias("first")
    sources = plan.groupBy("source").agg(F.min("whole").alias("whole"), first)
    cuts = sources.where("first is not null").select(F.col("source").alias("in_source"), F.col("first.part").alias("in_part"), F.col("first.still").alias("still"))
    near = rows.where("size > 0").join(cuts, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("in_source")))
    ends = near.withColumn("need", _need()).where("2 * need <= size").groupBy("source").agg(F.min("order").alias("end"))
    # Without such a document in the part, everything up to the next part is taken.
    ends = ends.withColumnRenamed("source", "end_source")
    joined = sources.join(ends, sources["source"].eqNullSafe(ends["end_source"]), "left")
    past = F.when(F.col("first.part") < RANGES - 1, (F.col("first.part") + 1 - RANGES // 2).cast("long") * (2**64 // RANGES))
    joined = kept(joined.select(F.col("source").alias("_source"), F.col("whole").alias("_whole"), F.coalesce("end", past).alias("_end")), "mix-cuts")
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    again = (F.col("_end").isNull() | (order < F.col("_end"))).cast("int")
    times = F.when(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.col("_whole").cast("int") + again).otherwise(F.lit(0))
    repeated = df.join(joined, F.col(source_col).eqNullSafe(F.col("_source")))
    return repeated.select(*[F.col(f"`{c}`") for c in df.columns], F.explode(F.array_repeat(F.lit(0), times)).alias("_copy")).drop("_copy")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes of it."""
    return take(read_table(spark, base_dir, "documents"))
