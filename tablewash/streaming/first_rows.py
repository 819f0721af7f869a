"""The first row of every key, reported once, however long ago the key was last seen.

Spark's aggregation state remembers each key for good; there is no watermark after which a key
would count as new again. A key is reported by the batch in which all its rows so far arrived.
Rows of one batch are reduced to one a key before they are shuffled, so a key that many rows
share costs no more than others. For very many keys, let the session keep its state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def start_first_rows(stream: DataFrame, path: str, checkpoint: str, key: Column, columns, order_by: str = "row_id"):
    """Append each new key's first row by ``order_by``, which must rise from batch to batch. Rows whose key is null or '' are left out."""
    rows = stream.select(key.alias("_key"), F.struct(order_by, *columns).alias("_row"), F.current_timestamp().alias("_arrived")).where("_key <> ''")
    firsts = rows.groupBy("_key").agg(F.min("_row").alias("_row"), (F.min("_arrived") == F.max("_arrived")).alias("_new"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.where("_new").select("_key", "_row").write.mode("append").parquet(path)

    return firsts.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)


def first_rows(spark: SparkSession, path: str, name: str = "key") -> DataFrame:
    """The rows reported so far, with the key as ``name``. A batch that ran twice appended equal rows; they count once."""
    return spark.read.parquet(path).distinct().select("_row.*", F.col("_key").alias(name))
