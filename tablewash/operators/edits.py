"""Keyed edits from an edits table: save, skip, remove, insert.

Edits arrive as rows ``(edit_id, <key>, action, cell_values array<struct<field,
new_value>>, …)``. Identical rows count once; the action is compared lower-cased
and stripped. An edit is rejected, first reason that applies, when its key names
no row ('unknown_row'), when another, different edit targets the same key
('conflict'), or when its action is unknown ('unknown_action').

Accepted edits are at most one per key, so applying them is one left join of
the table with the accepted edits on the key (AQE broadcasts the edits when they
are small and splits a skewed key otherwise); inserted rows come from the same
joined rows through an ``explode``, not a second join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.text import strip_ws
from tablewash.workspace import checkpoint_root

ACTIONS = ("save", "skip", "remove", "insert")


def _last_value(cell_values: Column, field: str) -> Column:
    hits = F.filter(cell_values, lambda x: x["field"] == F.lit(field))
    return F.element_at(hits, -1)["new_value"]


def _sets(cell_values: Column, field: str) -> Column:
    return F.coalesce(F.exists(cell_values, lambda x: x["field"] == F.lit(field)), F.lit(False))


def last_wins(cell_values: Column) -> Column:
    """The (field, new_value) pairs with repeated fields reduced to their last entry."""
    return F.filter(
        cell_values,
        lambda x, i: ~F.exists(F.slice(cell_values, i + 2, F.greatest(F.size(cell_values), F.lit(1))), lambda y: y["field"] == x["field"]),
    )


def classify_edits(table: DataFrame, edits: DataFrame, key: str = "row_id") -> DataFrame:
    """Distinct edits with ``act`` (normalised action) and ``reason`` (null = accepted).

    The result is checkpointed: it is as small as the edits, and every output of an edit job
    starts from it. Of the table, only keys that an edit names are looked at."""
    checkpoint_root(table.sparkSession)
    distinct = edits.dropDuplicates()
    act = F.lower(strip_ws("action"))
    named = edits.select(F.col(key).alias("_k")).distinct()
    keys = table.select(F.col(key).alias("_k")).join(named, "_k", "left_semi").distinct().withColumn("_known", F.lit(True))
    per_key = Window.partitionBy(key)
    tagged = (
        distinct.withColumn("act", act)
        .join(keys, distinct[key] == keys["_k"], "left")
        .drop("_k")
        .withColumn("_n", F.count(F.lit(1)).over(per_key))
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_row"))
        .when(F.col("_n") > 1, F.lit("conflict"))
        .when(~F.col("act").isin(*ACTIONS), F.lit("unknown_action"))
    )
    return tagged.withColumn("reason", reason).drop("_known", "_n").checkpoint()


class EditResult(NamedTuple):
    result: DataFrame
    removed: DataFrame
    rejected: DataFrame
    inserts: DataFrame


def apply_edits(
    table: DataFrame,
    edits: DataFrame,
    key: str = "row_id",
    columns=None,
    extra_columns=(),
    origin_col: str = "origin",
    edit_col: str = "edit_id",
    classified: DataFrame | None = None,
) -> EditResult:
    """Apply accepted edits to ``columns`` (default: all but the key) plus
    ``extra_columns`` (fields the table lacks, '' where not set).
    ``classified`` is what ``classify_edits`` gave for the same edits, if already at hand.

    ``result`` holds one row per surviving or inserted row with ``origin``
    ('kept', 'edited' or 'inserted') and the applied ``edit_id``."""
    columns = [c for c in (columns or table.columns) if c != key]
    extra = [c for c in extra_columns if c not in table.columns]
    if classified is None:
        classified = classify_edits(table, edits, key)
    accepted = classified.where(F.col("reason").isNull()).select(
        F.col(key).alias("_ek"), F.col("edit_id").alias("_eid"), F.col("act").alias("_act"),
        F.coalesce(F.col("cell_values"), F.array()).alias("_cv"),
    )
    joined = table.join(accepted, table[key] == accepted["_ek"], "left").drop("_ek")
    act = F.col("_act")
    cv = F.col("_cv")
    # variant 0: the row itself; variant 1: the copy an insert adds
    variants = F.explode(F.when(act == "insert", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    rows = joined.where(F.coalesce(act, F.lit("")) != "remove").withColumn("_variant", variants)
    changes = ((act == "save") & (F.col("_variant") == 0)) | (F.col("_variant") == 1)
    out = [F.col(key)]
    origin = (
        F.when(F.col("_variant") == 1, F.lit("inserted"))
        .when(act == "save", F.lit("edited"))
        .otherwise(F.lit("kept"))
    )
    out.append(origin.alias(origin_col))
    out.append(F.when(changes, F.col("_eid")).alias(edit_col))
    for c in columns:
        out.append(F.when(changes & _sets(cv, c), _last_value(cv, c)).otherwise(F.col(c)).alias(c))
    for c in extra:
        out.append(F.when(changes & _sets(cv, c), _last_value(cv, c)).otherwise(F.lit("")).alias(c))
    result = rows.select(*out)
    removed = joined.where(act == "remove").select(*table.columns, F.col("_eid").alias(edit_col))
    inserts = result.where(F.col(origin_col) == "inserted").drop(origin_col)
    rejected = classified.where(F.col("reason").isNotNull()).select("edit_id", key, "reason")
    return EditResult(result, removed, rejected, inserts)


def edit_report(table: DataFrame, edits: DataFrame, key: str = "row_id", classified: DataFrame | None = None) -> DataFrame:
    """Cell-level report: every really changed cell of a save (null read as ''),
    every (field, value) of an insert (old value null), one row per removal."""
    if classified is None:
        classified = classify_edits(table, edits, key)
    classified = classified.where(F.col("reason").isNull())
    cells = F.create_map(*[x for c in table.columns for x in (F.lit(c), F.col(c).cast("string"))])
    joined = classified.select(
        "edit_id", key, "act", last_wins(F.coalesce(F.col("cell_values"), F.array())).alias("_cv")
    ).join(table.select(F.col(key).alias("_k"), cells.alias("_cells")), F.col(key) == F.col("_k")).drop("_k")
    act, nothing = F.col("act"), F.lit(None).cast("string")

    def entry(field, old, new):
        return F.struct(field.alias("col_name"), old.alias("old_value"), new.alias("new_value"))

    def before(field):
        return F.coalesce(F.try_element_at("_cells", field), F.lit(""))

    changed = F.filter("_cv", lambda x: before(x["field"]) != F.coalesce(x["new_value"], F.lit("")))
    entries = (
        F.when(act == "save", F.transform(changed, lambda x: entry(x["field"], before(x["field"]), x["new_value"])))
        .when(act == "insert", F.transform("_cv", lambda x: entry(x["field"], nothing, x["new_value"])))
        .when(act == "remove", F.array(entry(F.lit(""), nothing, nothing)))
    )
    return joined.select("edit_id", key, act.alias("action"), F.inline(entries))
