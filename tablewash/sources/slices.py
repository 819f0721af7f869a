"""Tables stored in slices of a whole-number key, so that a job on few keys reads few files.

A slice is a partition folder with the rows of ``width`` consecutive keys, sorted by key. Jobs
name the slices they need and Spark lists only those. Inside a slice, Parquet skips row groups
by their smallest and largest key and by a Bloom filter of their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.sources.steps import Files

#: Keys in a slice.
WIDTH = 1_000_000
#: Keys that are named to Parquet one by one, at most; a longer list costs more than it skips.
NAMED_KEYS = 500

_SLICE = "slice"
_NO_KEY = "__HIVE_DEFAULT_PARTITION__"


def slice_of(key: str, width: int = WIDTH) -> Column:
    return F.floor(F.col(key) / width).cast("long")


def write_slices(df: DataFrame, path: str, key: str, width: int = WIDTH, mode: str = "append") -> None:
    """Write or append ``df``. Small slices share a task; Spark splits those that are too large for one."""
    cut = df.withColumn(_SLICE, slice_of(key, width)).hint("rebalance", F.col(_SLICE)).sortWithinPartitions(_SLICE, key)
    options = {f"parquet.bloom.filter.enabled#{key}": "true", f"parquet.bloom.filter.expected.ndv#{key}": str(width)}
    cut.write.mode(mode).partitionBy(_SLICE).options(**options).parquet(path)


def read_slices(spark: SparkSession, path: str, schema: T.StructType, slices) -> DataFrame:
    """The rows in the given slices (numbers; None for rows without a key). Absent slices hold none."""
    files = Files(spark)
    folders = [f"{path}/{_SLICE}={_NO_KEY if s is None else s}" for s in slices]
    folders = [f for f in folders if files.exists(f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def slices_of_keys(keys: DataFrame, key: str, width: int = WIDTH) -> list[int | None]:
    """The slices that hold the rows of ``keys``: one number for each slice, not for each key."""
    return sorted((r[0] for r in keys.select(slice_of(key, width)).distinct().collect()), key=lambda s: (s is None, s))


def rows_of_keys(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame, key: str, slices) -> DataFrame:
    """The rows of a sliced table whose key is in ``keys`` (one column, distinct), from ``slices`` alone."""
    rows = read_slices(spark, path, schema, slices)
    few = [r[0] for r in keys.limit(NAMED_KEYS + 1).collect()]
    if len(few) <= NAMED_KEYS:
        rows = rows.where(F.col(key).isin(few))
    return rows.join(keys, key, "left_semi")
