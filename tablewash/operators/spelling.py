"""Spellings of one term, and names that are one character apart.

Both work on the table of distinct values, which is aggregated first: a value held by a
large share of the rows counts as one entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.text import WS_CLASS, strip_ws
from tablewash.workspace import checkpoint_root


def folded(value: Column) -> Column:
    """A stripped cell lower-cased, each run of white space as one space."""
    return F.regexp_replace(F.lower(value), f"[{WS_CLASS}]+", " ")


def spelling_rules(df: DataFrame, columns) -> DataFrame:
    """(column, found, chosen, n_rows): stripped cells that aren't their term's most frequent spelling.

    Spellings are of one term if they differ only in case and white space. Of equally
    frequent ones the smallest text is chosen."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), strip_ws(c).alias("found")) for c in columns]))
    counts = df.select(cells).where(F.col("found").isNotNull()).groupBy("column", "found").agg(F.count(F.lit(1)).alias("n_rows"))
    by_use = Window.partitionBy("column", folded(F.col("found"))).orderBy(F.desc("n_rows"), "found")
    return counts.select("column", "found", F.first("found").over(by_use).alias("chosen"), "n_rows").where("found != chosen")


def apply_spellings(df: DataFrame, rules: DataFrame, columns) -> DataFrame:
    """``df`` with ``columns`` stripped and each spelling replaced by the chosen one.

    ``rules`` should be read from storage: joins then split a spelling that many rows share."""
    for c in columns:
        own = rules.where(F.col("column") == c).select(F.col("found").alias("_found"), F.col("chosen").alias("_chosen"))
        df = df.withColumn(c, strip_ws(c)).join(own, F.col(c) == F.col("_found"), "left")
        df = df.withColumn(c, F.coalesce("_chosen", c)).drop("_found", "_chosen")
    return df


def one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """(name_a, name_b, rows_a, rows_b): names that one inserted, deleted or replaced character tells apart.

    Each name is hashed once without each of its characters. Two names differ by a
    replacement if they agree without the character at the same place, and by an insertion if
    one equals the other without a character. So only names one edit apart meet, apart from
    equal hashes of other texts, which the edit distance sorts out."""
    checkpoint_root(df.sparkSession)
    name = folded(strip_ws(column))
    names = df.select(name.alias("n")).where("n != ''").groupBy("n").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    n, size = F.col("n"), F.char_length("n")
    rest = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.concat(n.substr(F.lit(1), i - 1), n.substr(i + 1, size))).alias("rest")
    ))
    cut = names.select("n", "rows", F.inline(rest))
    a, b = (cut.select("at", "rest", F.col("n").alias(f"name_{x}"), F.col("rows").alias(f"rows_{x}")) for x in "ab")
    replaced = a.join(b, ["at", "rest"]).where("name_a < name_b").drop("at", "rest")
    whole = names.select(F.xxhash64("n").alias("rest"), F.col("n").alias("short"), F.col("rows").alias("short_rows"))
    inserted = cut.drop("at").distinct().join(whole, "rest")
    first = F.col("short") < F.col("n")
    inserted = inserted.select(
        F.least("short", "n").alias("name_a"), F.greatest("short", "n").alias("name_b"),
        F.when(first, F.col("short_rows")).otherwise(F.col("rows")).alias("rows_a"),
        F.when(first, F.col("rows")).otherwise(F.col("short_rows")).alias("rows_b"),
    )
    # A name of one character leaves the empty text, which is no name, so both kinds stay apart.
    pairs = replaced.select("name_a", "name_b", "rows_a", "rows_b").unionByName(inserted)
    return pairs.where(F.levenshtein("name_a", "name_b", 1) == 1)
