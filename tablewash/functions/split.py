"""Splitting a text cell by several literal separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import as_text, quote_regex, strip_ws


def split_parts(c: Column | str, separators) -> Column:
    """Split by any of the literal separators, earlier separators preferred where
    several start at one position; parts are stripped, empty parts kept.
    '' gives [''], null gives null."""
    seps = list(separators)
    if not seps:
        raise ValueError("at least one separator is required")
    if any(s == "" for s in seps):
        raise ValueError("an empty separator is not allowed")
    pattern = "|".join(quote_regex(s) for s in seps)
    return F.transform(F.split(as_text(c), pattern, -1), lambda p: strip_ws(p))
