"""What a column holds, judged by its cells.

A cell is described by its words and by its shape, in which letters become ``a`` and
digits ``9``. From columns whose field is known, each field learns how often it has which
feature. A column is as like a field as its cells share the field's usual features, both in
words and in shapes. It belongs to the field that it is most like, or to none if it is
clearly less like it than the field's own cells are.

Features rarer than ``RAREST`` tell nothing. So a field keeps at most 1 / ``RAREST`` of
each kind, whatever the size of the table it learns from, and one rare word weighs no more
in a large table than in a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import strip_ws

RAREST = 1e-4
#: Share of the mean evidence in a field's own cells that a column must reach, in words and in shapes.
LEAST_LIKENESS = 0.75


def _features(cell: Column) -> Column:
    """(kind, feature) of each word and of the whole cell; features are hashed, as a shape may be long."""
    plain = F.regexp_replace(F.lower(strip_ws(cell)), "[0-9]", "9")
    words = F.filter(F.split(plain, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    letters = F.regexp_replace(F.regexp_replace(plain, r"[\p{L}\p{M}]+", "a"), r"\s+", " ")
    shape = F.regexp_replace(letters, "(?<=a a) a", "")  # two words or more look alike
    of_kind = lambda kind, value: F.struct(F.lit(kind).alias("kind"), F.xxhash64(value).alias("feature"))
    return F.concat(F.transform(words, lambda w: of_kind("word", w)), F.array(of_kind("shape", shape)))


def _shares(cells: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, kind, feature, share): how often a column has each feature, by kind."""
    counts = cells.where(F.col(value).isNotNull()).select(*keys, F.inline(_features(F.col(value)))).groupBy(*keys, "kind", "feature").agg(F.count("*").alias("n"))
    totals = counts.groupBy(*keys, "kind").agg(F.sum("n").alias("total"))
    return counts.join(totals, [*keys, "kind"]).select(*keys, "kind", "feature", (F.col("n") / F.col("total")).alias("share"))


def learn_fields(table: DataFrame, fields: list[str]) -> DataFrame:
    """(field, kind, feature, evidence, own): what each column of ``table`` named in ``fields`` tells.

    ``own`` is the mean evidence in the field's own cells. The result is checkpointed; it holds at
    most 2 / ``RAREST`` rows a field."""
    cells = table.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("cell")) for f in fields])).alias("c")).select("c.*")
    known = _shares(cells, ["field"], "cell").where(F.col("share") > RAREST).withColumn("evidence", F.log(F.col("share") / RAREST)).checkpoint()
    own = known.groupBy("field", "kind").agg(F.sum(F.col("share") * F.col("evidence")).alias("own"))
    return known.join(own, ["field", "kind"]).select("field", "kind", "feature", "evidence", "own")


def recognise(cells: DataFrame, learned: DataFrame, keys: list[str], value: str = "cell_value") -> DataFrame:
    """(keys, field, confidence) of each column with a cell that isn't null.

    ``field`` is null for a column like none of the learned ones. ``confidence`` is the likeness to
    the best field, or what lacks of it where there is none; ties go to the first field by name."""
    shares = _shares(cells, keys, value)
    # At most 2 / RAREST short rows a field, so every task can hold them.
    shared = shares.join(F.broadcast(learned), ["kind", "feature"])
    by_kind = shared.groupBy(*keys, "field", "kind").agg((F.sum(F.col("share") * F.col("evidence")) / F.first("own")).alias("likeness"))
    both = by_kind.groupBy(*keys, "field").agg(F.when(F.count("*") == 2, F.least(F.min("likeness"), F.lit(1.0))).otherwise(0.0).alias("likeness"))
    best = both.groupBy(*keys).agg(F.min(F.struct((-F.col("likeness")).alias("unlike"), "field")).alias("best")).select(*keys, "best.field", (-F.col("best.unlike")).alias("likeness"))
    columns = shares.select(*keys).distinct().join(best, keys, "left").fillna(0.0, ["likeness"])
    alike = F.col("likeness") >= LEAST_LIKENESS
    return columns.select(*keys, F.when(alike, F.col("field")).alias("field"), F.when(alike, F.col("likeness")).otherwise(1 - F.col("likeness")).alias("confidence"))
