"""Phone text validation and formatting as one native expression.

Rules, in order, for a text value p:
  * null, '', blank, or 'nan' in any case: unchanged, no error;
  * digits followed by '.0' (a number that went through a float): drop the '.0';
  * c = p without '(', ')', '-' and white space (dots, '+' and letters stay);
  * c empty: p unchanged, no error;
  * c not all Unicode decimal digits: p unchanged, error;
  * 11 digits starting with '1': drop the country code;
  * fewer than 10 digits: p unchanged, error;
  * otherwise the digits are formatted, no error (more than 10 digits pass).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import WS_CLASS, as_text, strip_ws

PHONE_MODES = ("digits_only", "parens", "dashes", "e164")


def _format(d: Column, mode: str) -> Column:
    if mode == "digits_only":
        return d
    if mode == "parens":
        return F.regexp_replace(d, r"^(.{3})(.{3})(.*)$", "($1) $2-$3")
    if mode == "dashes":
        return F.regexp_replace(d, r"^(.{3})(.{3})(.*)$", "$1-$2-$3")
    if mode == "e164":
        return F.concat(F.lit("+1"), d)
    raise ValueError(f"unknown phone mode {mode!r}; expected one of {PHONE_MODES}")


def normalize_phone(c: Column | str, mode: str) -> Column:
    """``struct(value string, error boolean)`` for one phone cell."""
    p = as_text(c)
    passthrough = p.isNull() | (strip_ws(p) == "") | (F.lower(p) == "nan")
    cut = F.when(p.rlike(r"\A\p{Nd}+\.0\z"), F.regexp_replace(p, r"\.0\z", "")).otherwise(p)
    cleaned = F.regexp_replace(cut, f"[()\\-{WS_CLASS}]", "")
    digits = F.when((F.length(cleaned) == 11) & cleaned.startswith("1"), F.substring(cleaned, 2, 10)).otherwise(cleaned)
    value = (
        F.when(passthrough, p)
        .when(cleaned == "", cut)
        .when(~cleaned.rlike(r"\A\p{Nd}+\z"), cut)
        .when(F.length(digits) < 10, cut)
        .otherwise(_format(digits, mode))
    )
    error = (
        F.when(passthrough | (cleaned == ""), F.lit(False))
        .when(~cleaned.rlike(r"\A\p{Nd}+\z"), F.lit(True))
        .when(F.length(digits) < 10, F.lit(True))
        .otherwise(F.lit(False))
    )
    return F.struct(value.alias("value"), error.alias("error"))


def phone_digits(c: Column | str) -> Column:
    """The validated digits of a phone, null where the value is not a valid phone."""
    r = normalize_phone(c, "digits_only")
    return F.when(~r["error"] & r["value"].rlike(r"\A\p{Nd}+\z"), r["value"])
