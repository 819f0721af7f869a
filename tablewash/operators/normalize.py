"""Batch normalisers over a column list, with their change metrics.

Each batch operator rewrites all its columns in one ``select`` (never a loop of
``withColumn``), so the whole chain stays one projection under codegen.
Counting changed cells is a separate aggregate over before/after, or an
``observe`` on the written result, so no second scan of the source is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.currency import normalize_currency_expr
from tablewash.functions.phones import normalize_phone
from tablewash.functions.split import split_parts
from tablewash.operators.columns import resolve_columns


def _rewrite(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def normalize_text(df: DataFrame, mode: str, columns=None) -> DataFrame:
    """Lower/upper/title case, strip, or spaces to underscores on each column."""
    from tablewash.functions.text import normalize_text_expr

    cols = [c for c in resolve_columns(df, columns) if c in df.columns]
    return _rewrite(df, {c: normalize_text_expr(c, mode) for c in cols})


def normalize_currency(df: DataFrame, mode: str, columns=None) -> DataFrame:
    cols = resolve_columns(df, columns)
    return _rewrite(df, {c: normalize_currency_expr(c, mode) for c in cols})


def normalize_phones(df: DataFrame, mode: str, columns=None, error_col: str | None = None) -> DataFrame:
    """Phone formatting on each column; invalid values are kept. With ``error_col``
    a boolean column tells whether any of the row's phones was an error."""
    cols = resolve_columns(df, columns)
    results = {c: normalize_phone(c, mode) for c in cols}
    out = [results[c]["value"].alias(c) if c in results else F.col(c) for c in df.columns]
    if error_col:
        any_error = reduce(lambda a, b: a | b, [F.coalesce(results[c]["error"], F.lit(False)) for c in cols], F.lit(False))
        out.append(any_error.alias(error_col))
    return df.select(*out)


def changed_counts(df: DataFrame, pairs: dict, total: bool = False) -> DataFrame:
    """Changed-cell counts from ``{name: (before_col, after_col)}`` over one table."""
    return _changed_long(df, [(n, b, a) for n, (b, a) in pairs.items()], total)


def _changed_long(df: DataFrame, triples, total: bool) -> DataFrame:
    aggs = [F.count_if(~b.eqNullSafe(a)).alias(f"_c{i}") for i, (_, b, a) in enumerate(triples)]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("col_name"), F.col(f"_c{i}").alias("changed")) for i, (n, _, _) in enumerate(triples)]))
    long = one.select(stack.alias("_s")).select("_s.*")
    if total:
        tot = one.select(F.lit(None).cast("string").alias("col_name"), reduce(lambda x, y: x + y, [F.col(f"_c{i}") for i in range(len(triples))]).alias("changed"))
        long = long.unionByName(tot)
    return long


def split_column(df: DataFrame, column: str, separators, names, flag: str | None = None) -> DataFrame:
    """Split ``column`` into the named new columns placed right after it.

    A row with more parts than names is untouched (new columns ''); otherwise the
    parts fill the new columns from the left (the rest '') and the source becomes ''.
    A null cell counts as split. ``flag`` adds a boolean column telling which."""
    names = list(names)
    if not names:
        raise ValueError("at least one new column name is required")
    clash = [n for n in names if n in df.columns]
    if clash or len(set(names)) != len(names):
        raise ValueError(f"new column names clash: {clash or names}")
    parts = split_parts(column, separators)
    fits = parts.isNull() | (F.size(parts) <= len(names))
    out = []
    for c in df.columns:
        if c == column:
            out.append(F.when(fits, F.lit("")).otherwise(F.col(c).cast("string")).alias(c))
            for i, n in enumerate(names):
                out.append(F.when(fits, F.coalesce(F.get(parts, i), F.lit(""))).otherwise(F.lit("")).alias(n))
        else:
            out.append(F.col(c))
    if flag:
        out.append(fits.alias(flag))
    return df.select(*out)
