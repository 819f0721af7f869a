"""Row order: global positions, sorting, preview.

DataFrames carry no order, so order-sensitive operators take an explicit order
key (usually ``row_id``). Global positions never use a window without
``partitionBy`` (that puts every row in one task): rows are split into ranges,
numbered inside each range, and shifted by the sizes of the earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

#: Sampled rows for each range of positions.
SAMPLED = 64


def _sort_columns(order_by) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(c).asc() if isinstance(c, str) else c for c in order_by]


def _bucket_count(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


def _position_by_numeric_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Positions for a single numeric order key.

    The range bounds are computed once (a small array of percentiles) and used as
    literals, so counting the ranges and numbering the rows see the same split."""
    n = _bucket_count(df)
    bounds = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        row = df.select(F.percentile_approx(F.col(key), probs, 10000).alias("b")).first()
        bounds = sorted(set(x for x in (row["b"] or []) if x is not None))
    if bounds:
        # Binary search over the bounds (JVM-side), not one comparison per bound.
        from pyspark.ml.feature import Bucketizer

        splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
        splits = sorted(set(splits))
        keyed = df.withColumn("_key_d", F.col(key).cast("double"))
        bucketizer = Bucketizer(splits=splits, inputCol="_key_d", outputCol="_b", handleInvalid="keep")
        tagged = bucketizer.transform(keyed).withColumn(
            "_bucket", F.when(F.col(key).isNull(), F.lit(len(splits))).otherwise(F.col("_b").cast("int"))
        ).drop("_key_d", "_b")
    else:
        tagged = df.withColumn("_bucket", F.lit(0))
    return _number_in_buckets(tagged, [F.col(key).asc_nulls_last()], name)


def _number_in_buckets(tagged: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Positions for rows whose ``_bucket`` follows ``order``: numbered inside it, then shifted by the earlier ones."""
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The size table has at most len(bounds) + 2 rows: one task is fine here.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = tagged.withColumn("_rn", F.row_number().over(w))
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_off", "_rn")
    )


def _position_by_sort(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Positions for any sort order: range-partitioned sort, a per-partition index,
    and offsets from the partition sizes. The sorted, indexed rows are
    checkpointed to reliable storage once so both uses read the same split."""
    from tablewash.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    ranged = (
        df.sort(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_pid",
        "_first",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"),
    ).fillna(0, ["_off"])
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_off")
    )


def _before(bound: Column, columns: dict[str, bool]) -> Column:
    """Whether ``bound`` (a struct of order columns) precedes the row; nulls come last both ways."""
    test = F.lit(False)
    for c, ascending in reversed(columns.items()):
        there, here = bound[c], F.col(c)
        precedes = F.coalesce(there < here if ascending else there > here, there.isNotNull() & here.isNull())
        test = precedes | (there.eqNullSafe(here) & test)
    return test


def _position_by_bounds(df: DataFrame, columns: dict[str, bool], name: str) -> DataFrame:
    """Positions for an order by any columns (name: ascending) that tells all rows apart.

    The bounds come from a sample: the rows with the smallest hashes, the same ones each time.
    A value that many rows share is cut by the columns after it."""
    n = _bucket_count(df)
    order = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in columns.items()]
    sample = df.select(*columns).orderBy(F.xxhash64(*columns)).limit(n * SAMPLED)
    cuts = sample.orderBy(*order).collect()[SAMPLED::SAMPLED] if n > 1 else []
    bucket = F.lit(0)
    if cuts:
        types = {c: df.schema[c].dataType for c in columns}
        bounds = F.array(*[F.struct(*[F.lit(r[c]).cast(t).alias(c) for c, t in types.items()]) for r in cuts])
        # Binary search: each step skips its number of bounds if the last of them precedes the row.
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
        bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.coalesce(_before(F.get(bounds, at + step - 1), columns), F.lit(False)) & (at + step <= len(cuts)), at + step).otherwise(at))
    return _number_in_buckets(df.withColumn("_bucket", bucket), order, name)


def with_position(df: DataFrame, order_by, name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in the total order ``order_by``.

    ``order_by`` is a column name or a list of names / sort Columns; it should end
    in a unique key so the order is total."""
    if isinstance(order_by, str) and isinstance(df.schema[order_by].dataType, NumericType):
        return _position_by_numeric_key(df, order_by, name)
    names = [order_by] if isinstance(order_by, str) else order_by
    if all(isinstance(c, str) for c in names):
        return _position_by_bounds(df, dict.fromkeys(names, True), name)
    return _position_by_sort(df, _sort_columns(order_by), name)


def sort_rows(df: DataFrame, column: str, ascending: bool = True, order_by: str | None = "row_id") -> DataFrame:
    """Sort by one column, nulls last both ways, ties broken by the order key.

    Strings compare by code point (Spark's UTF-8 byte order), numbers by value."""
    key = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    keys = [key] + ([F.col(order_by).asc()] if order_by else [])
    return df.sort(*keys)


def sorted_positions(df: DataFrame, column: str, ascending: bool = True, order_by: str = "row_id", name: str = "pos") -> DataFrame:
    """Each row with its 1-based place in ``sort_rows`` order."""
    return _position_by_bounds(df, {column: ascending, order_by: True}, name)


def preview(df: DataFrame, order_by, n: int = 5, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in order with their position, the total row count and
    whether more rows exist. The first rows come from a top-k (no full sort)."""
    cols = _sort_columns(order_by)
    head = df.sort(*cols).limit(n)
    total = df.agg(F.count(F.lit(1))).scalar()
    w = Window.orderBy(*cols)
    # ``head`` holds at most n rows, so an unpartitioned window over it is bounded.
    return head.withColumn(name, F.row_number().over(w)).withColumn("total_rows", total).withColumn(
        "more", F.col("total_rows") > F.lit(n)
    )
