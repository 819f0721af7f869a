"""Row templating ("split-join"): one input row becomes 0..K output rows.

Each template maps output headers to input columns and may carry a condition
list (AND). Common mappings apply to every template and win over it. Unmapped
headers and null cells give ''. Output order is input row, then template.
Plan: one ``posexplode`` over an array of per-template structs, null for a
template whose condition fails; no join, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.predicates import all_of, compile_condition


@dataclass(frozen=True)
class Template:
    mapping: dict = field(default_factory=dict)
    conditions: tuple = ()


def split_join(df: DataFrame, headers, common: dict | None = None, templates=None, keep=(), template_col: str | None = "template") -> DataFrame:
    headers = list(headers)
    if not headers or any(not h for h in headers):
        raise ValueError("headers must be non-empty names")
    if len(set(headers)) != len(headers):
        raise ValueError("headers must not repeat")
    common = dict(common or {})
    templates = list(templates or [Template()])
    for h in list(common) + [h for t in templates for h in t.mapping]:
        if h not in headers:
            raise ValueError(f"unknown output header {h!r}")
    # Conditions and source texts are computed in a projection first (where
    # repeated subexpressions are shared), then exploded from plain columns.
    sources = sorted({s for s in list(common.values()) + [s for t in templates for s in t.mapping.values()]})
    staged = df.select(
        *keep,
        *[F.coalesce(F.col(s).cast("string"), F.lit("")).alias(f"_src{i}") for i, s in enumerate(sources)],
        *[(compile_condition(all_of(t.conditions), df) if t.conditions else F.lit(True)).alias(f"_cond{k}")
          for k, t in enumerate(templates)],
    )
    src_col = {s: F.col(f"_src{i}") for i, s in enumerate(sources)}
    items = []
    for k, t in enumerate(templates):
        fields = [F.lit(k + 1).alias("_t")]
        for h in headers:
            src = common.get(h, t.mapping.get(h))
            fields.append((src_col[src] if src else F.lit("")).alias(h))
        items.append(F.when(F.col(f"_cond{k}"), F.struct(*fields)))
    arr = F.filter(F.array(*items), lambda x: x.isNotNull())
    exploded = staged.select(*keep, F.explode(arr).alias("_r"))
    out = [F.col(c) for c in keep]
    if template_col:
        out.append(F.col("_r._t").cast("int").alias(template_col))
    out.extend(F.col(f"_r.{h}").alias(h) for h in headers)
    return exploded.select(*out)
