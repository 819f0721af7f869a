"""Merging duplicate groups under reviewer decisions.

A decisions table gives, per group key, an action: accept (merge), edit (merge,
then override values), add (as edit, plus extra rows based on the merged row),
skip (keep the group's rows as they are), remove (drop the group) or stop (this
group and every later one, by group number, are skipped). A group without a
decision is accepted; of several decisions for one key the latest counts.

Plan: the small per-group table (sizes, numbers, decisions) is joined to the
rows once and the result is written, as all outputs are made from it; untouched, skipped and merged rows are three filters of that one
annotated table, and merged rows come from one ``squash`` aggregation. An
unknown action merges, as accept does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import strip_ws
from tablewash.operators.squash import duplicate_groups, squash
from tablewash.workspace import checkpoint_root, work_dir

DECISIONS = ("accept", "edit", "add", "skip", "remove", "stop")


def latest_decisions(decisions: DataFrame, key: str = "email") -> DataFrame:
    """One decision per key: the latest ``decided_at``, ties to the larger id.
    ``max_by`` aggregates map-side, so a key with many decisions costs nothing extra."""
    order = F.struct("decided_at", "decision_id")
    payload = F.struct("decision_id", "action", "overrides", "new_rows")
    d = decisions.groupBy(key).agg(F.max_by(payload, order).alias("_d"))
    return d.select(
        key,
        F.col("_d.decision_id").alias("decision_id"),
        F.lower(strip_ws(F.col("_d.action"))).alias("action"),
        F.col("_d.overrides").alias("overrides"),
        F.col("_d.new_rows").alias("new_rows"),
    )


def _apply_pairs(pairs: Column, columns, current: dict) -> dict:
    """New values for ``columns`` after (field, new_value) pairs; the last pair wins."""
    out = {}
    for c in columns:
        hits = F.filter(F.coalesce(pairs, F.array()), lambda x: x["field"] == F.lit(c))
        out[c] = F.when(F.size(hits) > 0, F.element_at(hits, -1)["new_value"]).otherwise(current[c])
    return out


def decided_groups(df: DataFrame, decisions: DataFrame, key: str, order_by: str = "row_id") -> DataFrame:
    """Each group of several rows, numbered by first appearance, with what happens to it:
    ``effective`` is merge, skip or remove. The table is small and checkpointed for its many uses."""
    checkpoint_root(df.sparkSession)
    groups = duplicate_groups(df, [key], order_by)
    dec = latest_decisions(decisions, key)
    g = groups.join(dec, key, "left").withColumn("action", F.coalesce(F.col("action"), F.lit("accept"))).checkpoint()
    stop_first = g.where(F.col("action") == "stop").agg(F.min("group_num")).scalar()
    effective = (
        F.when(stop_first.isNotNull() & (F.col("group_num") >= stop_first), F.lit("skip"))
        .when(F.col("action").isin("skip", "remove"), F.col("action"))
        .otherwise(F.lit("merge"))
    )
    return g.withColumn("effective", effective).checkpoint()


def with_fates(df: DataFrame, groups: DataFrame, key: str, staying=None) -> DataFrame:
    """The rows, written with ``group_num`` and ``effective`` of their group; both are null outside groups.

    Only merged and removed rows are wanted whole later. Of the others just the columns ``staying`` are
    written, if given; the rest are null."""
    path = work_dir(df.sparkSession, "decided-rows")
    # Hashing the short table of groups spares sorting the rows, which would spill.
    joined = df.join(groups.select(key, "group_num", "effective").hint("shuffle_hash"), key, "left")
    whole = F.col("effective").isin("merge", "remove")
    columns = [F.col(c) if staying is None or c in staying else F.when(whole, F.col(c)).alias(c) for c in df.columns]
    joined.select(*columns, "group_num", "effective").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def decision_originals(fated: DataFrame, effective: str) -> DataFrame:
    """The unchanged rows of all groups with this fate, each with its group's number."""
    rows = fated.where(F.col("effective") == effective).drop("effective")
    return rows.select("group_num", *[c for c in rows.columns if c != "group_num"])


def decision_report(result: DataFrame, groups: DataFrame, key: str, order_by: str = "row_id") -> DataFrame:
    """One row per merged group: number, identity, original and added rows, merged values."""
    merged = result.where(F.col("origin") == "merged").drop("origin", "seq")
    added = F.when(F.col("action") == "add", F.coalesce(F.size("new_rows"), F.lit(0))).otherwise(F.lit(0))
    facts = groups.where(F.col("effective") == "merge").select(
        "group_num", F.concat(F.lit(f"{key}="), F.col(key)).alias("id_desc"), "n_rows",
        F.greatest(added, F.lit(0)).cast("bigint").alias("n_added"), F.col("first_row_id").alias(order_by),
    )
    return facts.join(merged, order_by).drop(order_by)


def squash_with_decisions(
    df: DataFrame,
    decisions: DataFrame,
    key: str,
    value_columns,
    extra_columns=(),
    order_by: str = "row_id",
    groups: DataFrame | None = None,
    fated: DataFrame | None = None,
) -> DataFrame:
    """Rows with ``origin`` ('untouched', 'skipped', 'merged', 'added') and ``seq``.

    ``groups`` and ``fated`` are the results of ``decided_groups`` and ``with_fates``, if at hand."""
    value_columns = list(value_columns)
    extra = list(extra_columns)
    out_cols = [key] + value_columns + extra
    info = decided_groups(df, decisions, key, order_by) if groups is None else groups
    annotated = with_fates(df.select(order_by, key, *value_columns), info, key) if fated is None else fated
    info = info.select(key, "action", "overrides", "new_rows")

    passthrough = annotated.where(F.col("effective").isNull() | (F.col("effective") == "skip")).select(
        F.col(order_by),
        F.when(F.col("effective").isNull(), F.lit("untouched")).otherwise(F.lit("skipped")).alias("origin"),
        F.lit(0).alias("seq"),
        *[F.col(c) for c in [key] + value_columns],
        *[F.lit("").alias(c) for c in extra],
    )
    to_merge = annotated.where(F.col("effective") == "merge")
    merged = squash(to_merge, [key], {c: "majority" for c in value_columns}, order_by)
    merged = merged.join(info, key)
    base = {c: F.col(c) for c in [key] + value_columns}
    base.update({c: F.lit("") for c in extra})
    editing = F.col("action").isin("edit", "add")
    overridden = _apply_pairs(F.when(editing, F.col("overrides")), out_cols, base)
    staged = merged.select(
        F.col(order_by), *[overridden[c].alias(c) for c in out_cols],
        F.when(F.col("action") == "add", F.coalesce(F.col("new_rows"), F.array())).otherwise(F.array()).alias("_extra"),
    )
    # Each merged group gives its merged row (seq 0) and one row per added row (seq 1..).
    variants = F.concat(
        F.array(F.struct(F.lit(0).alias("seq"), F.lit(None).cast("array<struct<field:string,new_value:string>>").alias("pairs"))),
        F.transform("_extra", lambda x, i: F.struct((i + 1).alias("seq"), x.alias("pairs"))),
    )
    rows_out = staged.select(F.col(order_by), *out_cols, F.explode(variants).alias("_v"))
    values = _apply_pairs(F.col("_v.pairs"), out_cols, {c: F.col(c) for c in out_cols})
    merged_out = rows_out.select(
        F.col(order_by),
        F.when(F.col("_v.seq") == 0, F.lit("merged")).otherwise(F.lit("added")).alias("origin"),
        F.col("_v.seq").cast("int").alias("seq"),
        *[values[c].alias(c) for c in out_cols],
    )
    return passthrough.unionByName(merged_out)

