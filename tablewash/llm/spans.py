"""Where a pattern matches in a text, by Spark's own functions.

Positions count code points; ends are exclusive. Spark returns matches without
positions, so they are summed up from the pieces between the matches: work that
grows with the text, done only for texts that match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,hit:string,before:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and not overlapping. Select this under a name before calling ``locate``."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def locate(text: Column, hits: Column, pattern: str, context: int = 0) -> Column:
    """``hits`` (the column ``matches`` gave) with start, end and the last ``context`` characters before each."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    before = (lambda gap: F.right(gap, F.lit(context))) if context else (lambda gap: F.lit(""))
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("skip"), F.length(hit).alias("size"), hit.alias("hit"), before(gap).alias("before")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["skip"]
        span = F.struct(start.alias("start"), (start + pair["size"]).alias("end"), pair["hit"].alias("hit"), pair["before"].alias("before"))
        return F.struct((start + pair["size"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    empty = F.array().cast(SPANS)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(hits) > 0, spans).otherwise(empty)


def labelled(spans: Column, kind: str, order: int) -> Column:
    """Spans of one kind, sortable by start and then by the order of kinds."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind_order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["hit"].alias("text")))


def clear_of(spans: Column, taken: Column) -> Column:
    """Those of ``spans`` that overlap none of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
