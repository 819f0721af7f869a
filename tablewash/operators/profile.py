"""Profiles for choosing keys and spotting dirty data on large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column: one pass of HLL sketches
    (2^lg_k buckets, relative standard error about 1.04 / 2^(lg_k/2): 0.8% at 14),
    merged map-side; each sketch is one compact object per task.

    Values are prefixed with one fixed character so that '' counts as a value
    (the sketch ignores empty input) without merging any two values."""
    one = df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), lg_k)).alias(f"_d{i}")
        for i, c in enumerate(columns)
    ])
    pairs = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(f"_d{i}").cast("double").alias("estimate")) for i, c in enumerate(columns)])
    return one.select(F.explode(pairs).alias("_p")).select("_p.*")


def frequent_values(df: DataFrame, columns, min_share: float = 0.015, support: float = 0.005) -> DataFrame:
    """Values whose share of all rows is at least ``min_share``, per column.

    Pass 1 finds candidates with ``freqItems`` (a bounded summary of at most
    1/``support`` items per column, never all distinct values). Pass 2 counts
    exactly the candidates, so the reported share is exact."""
    if support > min_share:
        raise ValueError("support must not exceed min_share")
    cand_row = df.select(*columns).freqItems(list(columns), support).first()
    candidates = {c: [v for v in (cand_row[f"{c}_freqItems"] or []) if v is not None] for c in columns}
    total = df.agg(F.count(F.lit(1))).scalar()
    # One scan: each row contributes its candidate values only.
    entries = F.filter(
        F.array(*[
            F.when(F.col(c).isin(candidates[c]), F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("cell_value")))
            for c in columns if candidates[c]
        ] or [F.lit(None).cast("struct<col_name:string,cell_value:string>")]),
        lambda x: x.isNotNull(),
    )
    counts = df.select(F.explode(entries).alias("_e")).groupBy("_e.col_name", "_e.cell_value").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("col_name", "cell_value", (F.col("_n") / total).alias("est_share")).where(
        F.col("est_share") >= min_share
    )
