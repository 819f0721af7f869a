"""A deduplicated table brought up to date from the rows that changed.

A changed row can only alter the result for the content it had and the content it has
now. So all rows of those contents are deduplicated again, and all other results stay as
they are: the large table is read, but neither cleaned nor shuffled.

Contents are looked up by hash. Rows of another content with an equal hash are treated
like changed ones, which gives the same result for them as before.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_of_each(rows: DataFrame, content: list[str], order: list) -> DataFrame:
    """The first row by ``order`` of each content; null equals null."""
    rank = F.row_number().over(Window.partitionBy(*content).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def content_hash(content: list[str]) -> Column:
    return F.xxhash64(*content)


class Refreshed(NamedTuple):
    table: DataFrame
    before: DataFrame
    after: DataFrame


def refresh_first_rows(saved: DataFrame, rows: DataFrame, old: DataFrame, new: DataFrame, key: str, content: list[str], order: list) -> Refreshed:
    """``saved`` as ``first_of_each`` would give it if ``rows`` held ``new`` in place of ``old``.

    ``saved`` is what it gave for ``rows``. All four have the same columns. ``before`` and
    ``after`` are the parts of the old and new table in which all differences lie."""
    touched = old.unionByName(new).select(content_hash(content).alias("_hash")).distinct()

    def part(df, how):
        return df.withColumn("_hash", content_hash(content)).join(touched, "_hash", how).select(df.columns)

    unchanged = part(rows, "left_semi").join(old.select(key), key, "left_anti").select(rows.columns)
    after = first_of_each(unchanged.unionByName(new), content, order)
    return Refreshed(part(saved, "left_anti").unionByName(after), part(saved, "left_semi"), after)


def count_changes(before: DataFrame, after: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row with the number of rows ``added``, ``changed`` and ``removed`` between two tables."""
    sides = [df.select(*key, F.struct(*columns).alias(name)) for df, name in ((before, "_old"), (after, "_new"))]
    both = sides[0].join(sides[1], key, "full")
    old, new = F.col("_old"), F.col("_new")
    return both.agg(
        F.count_if(old.isNull()).alias("added"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed"),
        F.count_if(new.isNull()).alias("removed"),
    )
