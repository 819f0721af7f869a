"""Boolean row-condition trees compiled to one Spark ``Column``.

A leaf looks at ``v(c)``: the cell as text, null read as '', stripped of Unicode
white space at both ends. A column the table lacks reads as ''. The comparison
value is taken as given (not stripped). Every compiled condition is null-free,
so Catalyst may reorder and simplify freely and ``~p`` is the exact complement.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import strip_ws, text, word_count

OPERATORS = ("not_empty", "equals", "not_equals", "contains", "word_count", "alpha_only")
_WORD_COUNT = re.compile(r"^(gt|lt|eq):(-?\d+)$")


@dataclass(frozen=True)
class Condition:
    """One leaf: ``column op value``. ``word_count`` takes values like ``'gt:5'``."""

    column: str
    op: str
    value: str | None = None

    def __post_init__(self):
        if self.op not in OPERATORS:
            raise ValueError(f"unknown condition operator {self.op!r}; expected one of {OPERATORS}")


@dataclass(frozen=True)
class And:
    children: tuple = field(default_factory=tuple)

    def __init__(self, *children):
        object.__setattr__(self, "children", tuple(children))


@dataclass(frozen=True)
class Or:
    children: tuple = field(default_factory=tuple)

    def __init__(self, *children):
        object.__setattr__(self, "children", tuple(children))


@dataclass(frozen=True)
class Not:
    child: object = None


def all_of(conditions) -> And:
    """A flat condition list means AND; an empty list is always true."""
    return And(*conditions)


def normalise(expr):
    """Discard empty AND/OR groups and NOT groups whose child is empty.

    Returns None when nothing is left (a tree without leaves)."""
    if isinstance(expr, Condition):
        return expr
    if isinstance(expr, (And, Or)):
        kids = [k for k in (normalise(c) for c in expr.children) if k is not None]
        if not kids:
            return None
        return type(expr)(*kids)
    if isinstance(expr, Not):
        kid = normalise(expr.child)
        return None if kid is None else Not(kid)
    raise TypeError(f"not a condition tree node: {expr!r}")


def has_leaves(expr) -> bool:
    return normalise(expr) is not None


def cell_value(column: str, columns) -> Column:
    """``v(c)``: text with null as '', stripped; a missing column reads as ''."""
    if columns is not None and column not in columns:
        return F.lit("")
    return strip_ws(text(column))


def _leaf(cond: Condition, columns) -> Column:
    v = cell_value(cond.column, columns)
    value = "" if cond.value is None else str(cond.value)
    if cond.op == "not_empty":
        return v != F.lit("")
    if cond.op == "equals":
        return v == F.lit(value)
    if cond.op == "not_equals":
        return v != F.lit(value)
    if cond.op == "contains":
        return v.contains(F.lit(value))
    if cond.op == "alpha_only":
        return v.rlike(r"\A[\p{L} ]+\z")
    words = F.lit(0) if columns is not None and cond.column not in columns else word_count(cond.column)
    return word_count_test(words, value)


def word_count_test(words: Column, spec: str) -> Column:
    """``'gt:N'``, ``'lt:N'`` or ``'eq:N'`` on a word count; a malformed spec is false."""
    m = _WORD_COUNT.match((spec or "").strip())
    if not m:
        return F.lit(False)
    n = int(m.group(2))
    return {"gt": words > n, "lt": words < n, "eq": words == n}[m.group(1)]


def _compile(expr, columns) -> Column:
    if isinstance(expr, Condition):
        return _leaf(expr, columns)
    if isinstance(expr, And):
        return reduce(lambda a, b: a & b, (_compile(c, columns) for c in expr.children), F.lit(True))
    if isinstance(expr, Or):
        return reduce(lambda a, b: a | b, (_compile(c, columns) for c in expr.children), F.lit(False))
    if isinstance(expr, Not):
        return ~_compile(expr.child, columns)
    raise TypeError(f"not a condition tree node: {expr!r}")


def _implied(expr, types: dict, negated: bool = False) -> Column | None:
    """A plain test of raw cells that holds wherever ``expr`` does (or does not, if ``negated``), so that
    Parquet can skip data; None if there is none.

    A stripped cell that equals or contains v comes from a cell that contains v, and one that
    isn't empty from a cell that isn't null. An OR needs such a test of every part, an AND of any."""
    if isinstance(expr, Not):
        return _implied(expr.child, types, not negated)
    if isinstance(expr, (And, Or)):
        tests = [_implied(c, types, negated) for c in expr.children]
        if isinstance(expr, And) != negated:
            tests = [t for t in tests if t is not None]
            return reduce(lambda a, b: a & b, tests) if tests else None
        return None if any(t is None for t in tests) else reduce(lambda a, b: a | b, tests)
    if expr.column not in types:
        return None
    cell, value = F.col(expr.column), "" if expr.value is None else str(expr.value)
    op = {"equals": "not_equals", "not_equals": "equals"}.get(expr.op) if negated else expr.op
    if op in ("equals", "contains") and value:
        return cell.contains(F.lit(value)) if types[expr.column] == "string" else cell.isNotNull()
    words = _WORD_COUNT.match(value.strip()) if op == "word_count" else None
    some_words = words and (words[1] == "gt" and int(words[2]) >= 0 or words[1] == "eq" and int(words[2]) > 0)
    if op in ("not_empty", "alpha_only") or op == "not_equals" and not value or some_words:
        return cell.isNotNull()
    return None


def compile_condition(expr, df=None) -> Column:
    """Compile a condition tree to one null-free boolean Column.

    The tree is normalised first; a tree with no leaves is an empty AND (true).
    With ``df`` given, columns the table lacks read as ''."""
    norm = normalise(expr)
    if norm is None:
        return F.lit(True)
    columns = set(df.columns) if df is not None else None
    pred = _compile(norm, columns)
    implied = _implied(norm, {f.name: f.dataType.typeName() for f in df.schema.fields}) if df is not None else None
    # A null test is no hindrance: the condition itself is false then.
    return pred if implied is None else pred & implied


def describe(expr) -> str:
    """Readable text of a condition tree, for audit log details."""
    if isinstance(expr, Condition):
        return f"{expr.column} {expr.op}" + ("" if expr.value is None else f" {expr.value!r}")
    if isinstance(expr, And):
        return "AND(" + ", ".join(describe(c) for c in expr.children) + ")"
    if isinstance(expr, Or):
        return "OR(" + ", ".join(describe(c) for c in expr.children) + ")"
    if isinstance(expr, Not):
        return "NOT(" + describe(expr.child) + ")"
    return repr(expr)
