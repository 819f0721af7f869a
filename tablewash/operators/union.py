"""Union of tables by column name, as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_columns(dfs) -> list[str]:
    """All column names in first-seen order over the tables."""
    seen: list[str] = []
    for df in dfs:
        for c in df.columns:
            if c not in seen:
                seen.append(c)
    return seen


def as_text_table(df: DataFrame) -> DataFrame:
    """Every column cast to string (numbers in plain decimal digits)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def union_tables(dfs, fill: str = "", source_col: str | None = None) -> DataFrame:
    """Bag union by column name: cast to text first (so int and string never
    widen), stack, then every gap and every null becomes ``fill``.
    ``source_col`` adds the 0-based index of the input each row came from."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to union")
    cols = union_columns(dfs)
    parts = []
    for i, df in enumerate(dfs):
        t = as_text_table(df)
        if source_col:
            t = t.withColumn(source_col, F.lit(i))
        parts.append(t)
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    ordered = cols + ([source_col] if source_col else [])
    return out.select(*ordered).fillna(fill, subset=cols)


def union_summary(dfs, names=None) -> tuple[DataFrame, DataFrame]:
    """Per table: rows and columns; per union column: 'all files' (in the first
    table and some later one), 'current only' or 'queued only'.
    Row counts come from one aggregation over the tagged union."""
    dfs = list(dfs)
    names = list(names) if names else [str(i) for i in range(len(dfs))]
    spark = dfs[0].sparkSession
    tagged = union_tables([df.select(*df.columns) for df in dfs], source_col="_src")
    counts = tagged.groupBy("_src").agg(F.count(F.lit(1)).alias("n_rows"))
    info = spark.createDataFrame(
        [(i, names[i], len(df.columns)) for i, df in enumerate(dfs)], "_src int, table_name string, n_columns int"
    )
    per_table = info.join(counts, "_src", "left").fillna(0, ["n_rows"]).orderBy("_src").drop("_src")
    rows = []
    for pos, c in enumerate(union_columns(dfs), start=1):
        cur = c in dfs[0].columns
        queued = any(c in df.columns for df in dfs[1:])
        membership = "all files" if cur and queued else ("current only" if cur else "queued only")
        rows.append((pos, c, membership, sum(c in df.columns for df in dfs)))
    per_column = spark.createDataFrame(rows, "col_pos int, col_name string, membership string, n_files bigint")
    return per_table, per_column
