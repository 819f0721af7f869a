"""Literal find-and-replace, folded into one expression per column.

Terms and replacements are plain text: '.', '$1', '\\', '\\E' and '\\g<0>' carry no
pattern meaning. Substring replacement scans left to right without overlaps.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import as_text, quote_regex, quote_replacement


@dataclass(frozen=True)
class SearchTerm:
    term: str
    case_sensitive: bool = True
    full_match: bool = False
    replacement: str | None = None


def replace_one(c: Column, term: str, replacement: str, case_sensitive: bool, full_match: bool) -> Column:
    if full_match:
        hit = (c == F.lit(term)) if case_sensitive else (F.lower(c) == F.lower(F.lit(term)))
        return F.when(hit, F.lit(replacement)).otherwise(c)
    if case_sensitive:
        return F.replace(c, F.lit(term), F.lit(replacement))
    return F.regexp_replace(c, "(?iu)" + quote_regex(term), quote_replacement(replacement))


def compose_whole(terms, replacement: str = "") -> tuple[dict, dict]:
    """What ordered whole-cell terms do to a cell taken together: two maps from a term, exact and
    lower-cased, to (its place, the text that stands there after all terms).

    From the last term to the first, each one's replacement is looked up among the later ones."""
    exact, folded = {}, {}
    for i, t in reversed(list(enumerate(terms))):
        out = replacement if t.replacement is None else t.replacement
        later = [m[k] for m, k in ((exact, out), (folded, out.lower())) if k in m]
        term = t.term.strip()
        (exact if t.case_sensitive else folded)[term if t.case_sensitive else term.lower()] = (i, min(later)[1] if later else out)
    return exact, folded


def _lookup(value: Column, entries: dict) -> Column:
    """``struct(place, text)`` of ``value`` in ``entries``, null if it isn't there.

    Spark searches a map entry by entry, so the entries are dealt by checksum over many small maps."""
    maps = [{} for _ in range(len(entries))]
    for term, (place, text) in entries.items():
        maps[zlib.crc32(term.encode()) % len(maps)][term] = {"place": place, "text": text}
    table = F.from_json(F.lit(json.dumps(maps)), "array<map<string,struct<place:int,text:string>>>")
    return F.try_element_at(F.get(table, (F.crc32(value.cast("binary")) % len(maps)).cast("int")), value)


def replace_whole(c: Column, terms, replacement: str = "") -> Column:
    """Apply ordered whole-cell terms by one lookup, however many there are."""
    exact, folded = compose_whole(terms, replacement)

    def replaced(value: Column) -> Column:
        hits = [_lookup(v, entries) for v, entries in ((value, exact), (F.lower(value), folded)) if entries]
        first = F.least(*hits) if len(hits) == 2 else hits[0]
        return F.coalesce(first["text"], value)

    # As an array element the cell is worked out once, though the lookup names it several times.
    return F.get(F.transform(F.array(c), replaced), 0)


def replace_terms(c: Column | str, terms, replacement: str = "") -> Column:
    """Apply terms in order, each on the previous output. Terms are stripped of
    surrounding white space and empty ones are skipped. A term's own
    ``replacement`` wins over the shared one."""
    out = as_text(c)
    terms = [SearchTerm(t) if isinstance(t, str) else t for t in terms]
    for whole, run in groupby((t for t in terms if t.term.strip()), key=lambda t: t.full_match):
        run = list(run)
        if whole and len(terms) > 1:
            out = replace_whole(out, run, replacement)
            continue
        for t in run:
            out = replace_one(out, t.term.strip(), replacement if t.replacement is None else t.replacement, t.case_sensitive, t.full_match)
    return out
