"""One merged row per key, kept up to date while rows arrive in any order.

The stream counts, per key, column and value, the rows that hold the value and its first and
last order key. Spark keeps these counts as state, so arrival order, stops and restarts don't
matter. Each batch appends the counts that it changed; readers take the newest of each and
merge them like a whole table's. A batch that runs twice appends equal counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.squash import as_strategy, count_values, merge_values, with_apart


def start_merge(stream: DataFrame, path: str, checkpoint: str, keys, strategies: dict, order_by: str = "row_id"):
    strategies = {c: as_strategy(s) for c, s in strategies.items()}
    counts = count_values(with_apart(stream, keys, order_by), keys, strategies, order_by)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return counts.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)


def merged_rows(spark: SparkSession, path: str, keys, strategies: dict, order_by: str = "row_id") -> DataFrame:
    """The merged table after all rows seen so far."""
    strategies = {c: as_strategy(s) for c, s in strategies.items()}
    counts = spark.read.parquet(path)
    own = [*keys, "_apart", "_c", "_v"]
    newest = counts.groupBy(*own).agg(F.max(F.struct("_batch", *[c for c in counts.columns if c not in (*own, "_batch")])).alias("_s"))
    return merge_values(newest.select(*own, "_s.*").drop("_batch"), keys, strategies, order_by)
