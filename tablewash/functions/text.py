"""Text expressions with Python string semantics, built from native Spark functions.

Cells are compared and transformed as text. A missing cell (null) and an empty
cell ('') are the same value to every predicate: ``text(c)`` maps null to ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters of Python's str.isspace / str.strip, in code-point order:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f "
    "\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class body.
WS_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Python's "cased" characters: Lowercase, Uppercase and Titlecase letters.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

TEXT_MODES = ("lowercase", "uppercase", "title", "strip", "underscores")


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """The cell rendered as text; null stays null."""
    return as_col(c).cast("string")


def text(c: Column | str) -> Column:
    """The cell as text with null read as '' (null and '' are one value)."""
    return F.coalesce(as_text(c), F.lit(""))


def strip_ws(c: Column | str) -> Column:
    """Python ``str.strip()``: remove Unicode white space at both ends."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Python ``str.title()``: every run of cased letters starts in title case and
    continues in lower case ("o'neil" -> "O'Neil", 'ßa' -> 'Ssa'); other
    characters are left as they are."""
    runs = F.regexp_extract_all(as_col(c), F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    return F.when(as_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda w: F.initcap(w)), "")
    )


def normalize_text_expr(c: Column | str, mode: str) -> Column:
    """One text normalisation of a column; the result is a string column and null stays null."""
    t = as_text(c)
    if mode == "lowercase":
        return F.lower(t)
    if mode == "uppercase":
        return F.upper(t)
    if mode == "title":
        return title_case(t)
    if mode == "strip":
        return strip_ws(t)
    if mode == "underscores":
        return F.translate(t, " ", "_")
    raise ValueError(f"unknown text mode {mode!r}; expected one of {TEXT_MODES}")


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for an empty or null
    cell (counted in place: no array of words is built)."""
    return F.regexp_count(text(c), F.lit(f"[^{WS_CLASS}]+"))


def quote_regex(s: str) -> str:
    """Quote a literal for a Java regex (``\\Q…\\E``), splitting a literal ``\\E``."""
    return r"\Q" + s.replace(r"\E", r"\E\\E\Q") + r"\E"


def quote_replacement(s: str) -> str:
    """Quote a literal replacement for Java's ``Matcher.appendReplacement``."""
    return s.replace("\\", "\\\\").replace("$", "\\$")
