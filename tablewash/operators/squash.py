"""Squash: merge rows that share key values into one row, with a strategy per column.

Rows of one group meet in one task, which merges them in a single aggregation: each row
is shuffled once. Groups of more than ``LARGE`` rows are spread over many tasks instead, in
two aggregations (no per-group Python):

1. Every row is unpivoted into ``(group, column, value)`` entries and those are
   aggregated to ``(group, column, value) -> count, first order, last order``.
   Map-side partial aggregation collapses repeats before the shuffle, and a hot
   key is spread over its distinct values instead of landing in one task.
2. One ``groupBy(group)`` picks per column: the most frequent value (``min`` of
   ``struct(-count, value)``: ties go to the smallest text), the first/last row's
   value (``min``/``max`` of ``struct(order, value)``), or the ordered list of
   distinct values for concatenation. All but concatenation keep constant state.

A group of one row keeps its own values (nulls included); in larger groups null
and '' count as missing and an empty result is ''. Rows whose key holds a null
are never merged (``null_keys='keep'``) or left out (``'drop'``).
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewash.operators.columns import rename_columns
from tablewash.operators.order import with_position
from tablewash.workspace import checkpoint_root

#: Rows of a group that one task merges at most.
LARGE = 10_000
#: Order keys whose rows are concatenated by one task at most.
ORDER_RANGE = 100_000

STRATEGIES = ("majority", "first", "last", "concatenate", "remove")


@dataclass(frozen=True)
class Strategy:
    kind: str = "majority"
    delimiter: str = ", "
    deduplicate: bool = False

    def __post_init__(self):
        if self.kind not in STRATEGIES:
            raise ValueError(f"unknown strategy {self.kind!r}; expected one of {STRATEGIES}")


def as_strategy(s) -> Strategy:
    return s if isinstance(s, Strategy) else Strategy(s)


def _present(v: Column) -> Column:
    return v.isNotNull() & (v != "")


def with_apart(df: DataFrame, keys, order_by: str = "row_id", null_keys: str = "keep", never_merge: Column | None = None) -> DataFrame:
    """``df`` with ``_apart``: null, or the order key of a row that is never merged."""
    if null_keys not in ("keep", "drop"):
        raise ValueError("null_keys must be 'keep' or 'drop'")
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    if null_keys == "drop":
        df = df.where(~any_null)
        apart = F.lit(False)
    else:
        apart = any_null
    if never_merge is not None:
        apart = apart | never_merge
    # Rows that must stay alone get their own order value as an extra group key.
    return df.withColumn("_apart", F.when(apart, F.col(order_by)))


def squash(
    df: DataFrame,
    keys,
    strategies: dict,
    order_by: str = "row_id",
    renames: dict | None = None,
    null_keys: str = "keep",
    never_merge: Column | None = None,
    count_col: str = "n_rows",
) -> DataFrame:
    """One output row per group: the key columns, the group's smallest ``order_by``,
    ``count_col`` and one column per strategy (in the order given)."""
    keys = list(keys)
    strategies = {c: as_strategy(s) for c, s in strategies.items()}
    if renames:
        df = rename_columns(df, renames, protected=keys + [order_by])
    bad = [c for c in strategies if c in keys or c == order_by]
    if bad:
        raise ValueError(f"key and order columns take no strategy: {bad}")
    cols = [c for c, s in strategies.items() if s.kind != "remove"]
    base = with_apart(df, keys, order_by, null_keys, never_merge)
    group = keys + ["_apart"]
    if not cols:
        sizes = base.groupBy(*group).agg(F.count(F.lit(1)).alias(count_col), F.min(order_by).alias(order_by))
        return sizes.select(order_by, *keys, count_col)

    joined = [c for c in cols if strategies[c].kind == "concatenate" and not strategies[c].deduplicate]
    if joined and isinstance(df.schema[order_by].dataType, IntegralType):
        out = _concatenated(base, keys, group, {c: strategies[c] for c in joined}, order_by, count_col)
        others = {c: strategies[c] for c in cols if c not in joined}
        if others:
            # A group's smallest order key is its own, so the two halves meet by it.
            merged = squash(df, keys, others, order_by, None, null_keys, never_merge, count_col)
            out = merged.join(out.select(order_by, *joined), order_by)
        return out.select(order_by, *keys, count_col, *cols)

    if all(strategies[c].kind in ("first", "last") for c in cols):
        return _first_last(base, keys, group, {c: strategies[c].kind for c in cols}, order_by, count_col)

    large = _large_groups(base, keys)
    if large is None:
        return _merged_at_once(base, keys, strategies, order_by, count_col)
    marked = base.join(F.broadcast(large), keys, "left")
    spread = F.col("_large").isNotNull() & F.col("_apart").isNull()
    small = _merged_at_once(marked.where(~spread), keys, strategies, order_by, count_col)
    counted = count_values(marked.where(spread), keys, strategies, order_by)
    return small.unionByName(merge_values(counted, keys, strategies, order_by, count_col))


def _large_groups(base: DataFrame, keys) -> DataFrame | None:
    """The keys of groups with more than ``LARGE`` rows, marked by ``_large``; None if there are none."""
    checkpoint_root(base.sparkSession)
    sizes = base.where(F.col("_apart").isNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_large"))
    large = sizes.where(F.col("_large") > LARGE).checkpoint()
    return None if large.isEmpty() else large


def _merged_at_once(base: DataFrame, keys, strategies: dict, order_by: str, count_col: str) -> DataFrame:
    """``squash`` for groups whose rows fit one task."""
    group = [*keys, "_apart"]
    cols = [c for c, s in strategies.items() if s.kind != "remove"]
    texts = base.select(*group, F.col(order_by).alias("_o"), *[F.col(c).cast("string").alias(f"_v{i}") for i, c in enumerate(cols)])
    aggs, values = [F.count(F.lit(1)).alias("_n"), F.min("_o").alias("_first")], []
    for i, c in enumerate(cols):
        s, v = strategies[c], F.col(f"_v{i}")
        placed = F.struct(F.col("_o").alias("o"), v.alias("v"))
        if s.kind == "majority":
            merged = F.mode(F.when(_present(v), v), True)
        elif s.kind in ("first", "last"):
            merged = (F.min if s.kind == "first" else F.max)(placed)["v"]
        else:
            items = F.transform(F.array_sort(F.collect_list(F.when(_present(v), placed))), lambda x: x["v"])
            items = F.array_distinct(items) if s.deduplicate else items
            merged = F.when(F.size(items) > 0, F.array_join(items, s.delimiter))
        # A row that stays alone keeps its null or ''.
        aggs += [merged.alias(f"_merged{i}"), F.bool_or(v == "").alias(f"_blank{i}")]
        values.append(F.coalesce(f"_merged{i}", F.when((F.col("_n") > 1) | F.col(f"_blank{i}"), "")).alias(c))
    merged_groups = texts.repartition(*group).groupBy(*group).agg(*aggs)
    return merged_groups.select(F.col("_first").alias(order_by), *keys, F.col("_n").alias(count_col), *values)


def count_values(base: DataFrame, keys, strategies: dict, order_by: str = "row_id") -> DataFrame:
    """Per group, column and value: how many rows hold it, and its first and last order key.

    Counts of parts of a table can be merged, so this also runs on a stream. ``base`` has the
    column ``_apart``: null, or a value of its own for each row that stays unmerged."""
    cols = [c for c, s in strategies.items() if s.kind != "remove"]
    group = [*keys, "_apart"]
    entries = F.explode(
        F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)])
    )
    long = base.select(*group, F.col(order_by).alias("_o"), entries.alias("_e")).select(
        *group, "_o", F.col("_e.c").alias("_c"), F.col("_e.v").alias("_v")
    )
    stage1_aggs = [F.count(F.lit(1)).alias("_n"), F.min("_o").alias("_lo"), F.max("_o").alias("_hi")]
    repeat_cols = [i for i, c in enumerate(cols) if strategies[c].kind == "concatenate" and not strategies[c].deduplicate]
    if repeat_cols:
        # Concatenation with repeats needs every position of a value.
        stage1_aggs.append(
            F.collect_list(F.when(F.col("_c").isin(repeat_cols) & _present(F.col("_v")), F.col("_o"))).alias("_all")
        )
    return long.groupBy(*group, "_c", "_v").agg(*stage1_aggs)


def merge_values(counted: DataFrame, keys, strategies: dict, order_by: str = "row_id", count_col: str = "n_rows") -> DataFrame:
    """One row per group from the result of ``count_values``."""
    cols = [c for c, s in strategies.items() if s.kind != "remove"]
    group = [*keys, "_apart"]
    aggs = [
        # every row has exactly one entry for column 0, so its counts add up to the group size
        F.sum(F.when(F.col("_c") == 0, F.col("_n"))).alias(count_col),
        F.min("_lo").alias(order_by),
    ]
    out_cols = []
    for i, c in enumerate(cols):
        s = strategies[c]
        mine = F.col("_c") == i
        aggs.append(F.min(F.when(mine, F.struct(F.col("_lo").alias("o"), F.col("_v").alias("v")))).alias(f"_first{i}"))
        if s.kind == "majority":
            merged = F.min(F.when(mine & _present(F.col("_v")), F.struct((-F.col("_n")).alias("n"), F.col("_v").alias("v"))))["v"]
        elif s.kind == "first":
            merged = None
        elif s.kind == "last":
            merged = F.max(F.when(mine, F.struct(F.col("_hi").alias("o"), F.col("_v").alias("v"))))["v"]
        elif s.deduplicate:
            items = F.array_sort(F.collect_list(F.when(mine & _present(F.col("_v")), F.struct(F.col("_lo").alias("o"), F.col("_v").alias("v")))))
            merged = F.array_join(F.transform(items, lambda x: x["v"]), s.delimiter)
        else:
            pairs = F.flatten(
                F.collect_list(
                    F.when(mine & _present(F.col("_v")), F.transform(F.col("_all"), lambda o: F.struct(o.alias("o"), F.col("_v").alias("v"))))
                )
            )
            merged = F.array_join(F.transform(F.array_sort(pairs), lambda x: x["v"]), s.delimiter)
        if merged is not None:
            aggs.append(merged.alias(f"_merged{i}"))
        out_cols.append((i, c, s))
    merged_groups = counted.groupBy(*group).agg(*aggs)

    select = [F.col(order_by), *[F.col(k) for k in keys], F.col(count_col)]
    for i, c, s in out_cols:
        own = F.col(f"_first{i}")["v"]
        merged = own if s.kind == "first" else F.col(f"_merged{i}")
        select.append(F.when(F.col(count_col) > 1, F.coalesce(merged, F.lit(""))).otherwise(own).alias(c))
    return merged_groups.select(*select)


def _first_last(base: DataFrame, keys, group, kinds: dict, order_by: str, count_col: str) -> DataFrame:
    """``squash`` for first and last values only: one aggregation that compares order keys."""
    def side(kind):
        return F.struct(F.col(order_by).alias("o"), *[F.col(c).cast("string").alias(c) for c, k in kinds.items() if k == kind])

    merged = base.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(side("first")).alias("_first"), F.max(side("last")).alias("_last")
    )
    values = {c: F.col(f"_{kind}")[c] for c, kind in kinds.items()}
    return merged.select(
        F.col("_first.o").alias(order_by), *keys, F.col("_n").alias(count_col),
        *[F.when(F.col("_n") > 1, F.coalesce(v, F.lit(""))).otherwise(v).alias(c) for c, v in values.items()],
    )


def _concatenated(base: DataFrame, keys, group, strategies: dict, order_by: str, count_col: str) -> DataFrame:
    """``squash`` for concatenation with repeats: values are joined in order by ranges of the order
    key first, so that a group of any size is sorted by many tasks and its last one only joins pieces."""
    def in_order(place: Column, value: Column, delimiter: str) -> Column:
        items = F.array_sort(F.collect_list(F.when(_present(value), F.struct(place.alias("o"), value.alias("v")))))
        return F.array_join(F.transform(items, lambda x: x["v"]), delimiter)

    texts = {c: F.col(c).cast("string") for c in strategies}
    own = F.min(F.struct(F.col(order_by).alias("o"), *[t.alias(c) for c, t in texts.items()])).alias("_own")
    pieces = base.groupBy(*group, F.floor(F.col(order_by) / ORDER_RANGE).alias("_range")).agg(
        F.count(F.lit(1)).alias("_n"), own, *[in_order(F.col(order_by), t, strategies[c].delimiter).alias(f"_piece_{c}") for c, t in texts.items()]
    )
    whole = pieces.groupBy(*group).agg(
        F.sum("_n").alias("_n"), F.min("_own").alias("_own"), *[in_order(F.col("_range"), F.col(f"_piece_{c}"), s.delimiter).alias(f"_whole_{c}") for c, s in strategies.items()]
    )
    values = [F.when(F.col("_n") > 1, F.col(f"_whole_{c}")).otherwise(F.col("_own")[c]).alias(c) for c in strategies]
    return whole.select(F.col("_own.o").alias(order_by), *keys, F.col("_n").alias(count_col), *values)


def group_sizes(df: DataFrame, keys, order_by: str = "row_id") -> DataFrame:
    """Per key group (no null key): its size and first order value."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.min(order_by).alias("first_row_id"))


def duplicate_groups(df: DataFrame, keys, order_by: str = "row_id") -> DataFrame:
    """Groups with more than one row, numbered 1.. in order of first appearance."""
    checkpoint_root(df.sparkSession)
    # Numbering reads the groups several times; the rows are counted once.
    groups = group_sizes(df, keys, order_by).where(F.col("n_rows") > 1).checkpoint()
    return with_position(groups, "first_row_id", "group_num")


def squash_originals(df: DataFrame, keys, order_by: str = "row_id") -> DataFrame:
    """The unchanged rows of every group that a merge collapses (size > 1).

    A left-semi join on the keys. The list of keys is checkpointed first: joined straight from
    its aggregation it would keep AQE from splitting a hot key on the row side."""
    checkpoint_root(df.sparkSession)
    dup = group_sizes(df, keys, order_by).where(F.col("n_rows") > 1).select(*keys).checkpoint()
    return df.join(dup, list(keys), "left_semi").select(*df.columns)


def differing_columns(df: DataFrame, keys, columns, order_by: str = "row_id") -> DataFrame:
    """Per duplicate group, the columns (in the given order) whose text differs
    inside the group, null read as ''. ``min != max`` needs no distinct."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        t = F.coalesce(F.col(c).cast("string"), F.lit(""))
        aggs.append((F.min(t) != F.max(t)).alias(f"_d{i}"))
    g = df.where(cond).groupBy(*keys).agg(*aggs).where(F.col("_n") > 1)
    names = F.array(*[F.when(F.col(f"_d{i}"), F.lit(c)) for i, c in enumerate(columns)])
    return g.select(*keys, F.filter(names, lambda x: x.isNotNull()).alias("columns"))


def squash_report(df: DataFrame, keys, name_col: str | None = None, order_by: str = "row_id") -> DataFrame:
    """One audit entry per merged group: number, ``k=v`` identity text, size,
    the group's order keys ascending, and optionally the merged value of one column."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    groups = df.where(cond).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(order_by).alias("first_row_id"), F.array_sort(F.collect_list(order_by)).alias("row_ids")
    )
    checkpoint_root(df.sparkSession)
    groups = with_position(groups.where(F.col("n_rows") > 1).checkpoint(), "first_row_id", "group_num")
    desc = F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit(""))) for k in keys])
    out = groups.withColumn("id_desc", desc)
    if name_col:
        merged = squash(df.where(cond), keys, {name_col: "majority"}, order_by)
        out = out.join(merged.select(*keys, F.col(name_col).alias("merged_" + name_col)), keys)
    return out
