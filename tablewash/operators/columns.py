"""Column selection, removal, renaming, insertion and conforming (all ``select``s)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_columns(df: DataFrame, columns=None, strict: bool = False) -> list[str]:
    """Names picked in the given order; unknown names are skipped (or raise with
    ``strict``); no valid pick means all columns."""
    if not columns:
        return list(df.columns)
    picked = []
    for c in columns:
        if c in df.columns:
            if c not in picked:
                picked.append(c)
        elif strict:
            raise ValueError(f"unknown column {c!r}")
    return picked or list(df.columns)


def select_columns(df: DataFrame, columns=None, strict: bool = False) -> DataFrame:
    return df.select(*resolve_columns(df, columns, strict))


def remove_columns(df: DataFrame, columns) -> DataFrame:
    """Drop the named columns, keeping the order of the rest; dropping all fails."""
    drop = set(columns)
    rest = [c for c in df.columns if c not in drop]
    if not rest:
        raise ValueError("cannot remove every column of a table")
    return df.select(*rest)


def rename_columns(df: DataFrame, mapping: dict, protected=()) -> DataFrame:
    """Rename old -> new in place. A new name that clashes with a column that
    stays, two columns renamed alike, or renaming a protected column fails."""
    mapping = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    bad = [k for k in mapping if k in set(protected)]
    if bad:
        raise ValueError(f"cannot rename key columns {bad}")
    final = [mapping.get(c, c) for c in df.columns]
    if len(set(final)) != len(final):
        raise ValueError(f"renaming {mapping} gives repeated column names")
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def insert_columns(df: DataFrame, after: str, names, default: str = "") -> DataFrame:
    """Insert new text columns, filled with ``default``, right after ``after``."""
    if after not in df.columns:
        raise ValueError(f"unknown column {after!r}")
    names = list(names)
    clash = [n for n in names if n in df.columns] or [n for n in names if names.count(n) > 1]
    if clash:
        raise ValueError(f"columns already exist: {sorted(set(clash))}")
    out = []
    for c in df.columns:
        out.append(F.col(c))
        if c == after:
            out.extend(F.lit(default).cast("string").alias(n) for n in names)
    return df.select(*out)


def conform(df: DataFrame, columns, fill: str = "") -> DataFrame:
    """Reorder to ``columns``; missing ones are text filled with ``fill``, the rest dropped."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(fill).cast("string").alias(c) for c in columns])
