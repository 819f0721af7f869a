"""Keyed edits upserted into a table as they arrive.

The table is stored in slices of its key, and so are the edits and their results. A batch reads
and writes only the slices that its edits name, however large the table is.

Whether an edit applies depends on every edit of its key (a later, different edit rejects both),
so all edits seen so far are kept. Each batch appends its edits, works out the rows of just the
keys it names, and appends one entry per key: the key, the batch number and all the key's rows. A
key without rows left has an empty entry. The edits of these keys that can't be applied are
appended to a quarantine, complete and with the reason. Readers take what each key's newest batch
says, and every other row from the base table.

A batch that runs twice appends equal entries, of which one is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.edits import apply_edits, classify_edits
from tablewash.sources.slices import WIDTH, rows_of_keys, slices_of_keys, write_slices
from tablewash.sources.steps import Files


def store_base(base: DataFrame, folder: str, key: str, width: int = WIDTH) -> DataFrame:
    """``base`` stored in slices, as the table to edit; one that is there already is kept.

    What a write that broke off left behind is refused: take another folder then."""
    spark, path = base.sparkSession, f"{folder}/base"
    if not Files(spark).exists(f"{path}/_SUCCESS"):
        write_slices(base, path, key, width, "errorifexists")
    return spark.read.schema(base.schema).parquet(path)


def upsert_batch(base: DataFrame, folder: str, key: str, columns, extra_columns, width: int = WIDTH):
    """The function that applies one micro-batch of edits to ``base``, which ``store_base`` gave."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = F.lit(batch_id).cast("bigint").alias("batch")
        slices = slices_of_keys(batch, key, width)
        write_slices(batch, f"{folder}/edits", key, width)
        touched = batch.select(key).distinct()
        edits = rows_of_keys(spark, f"{folder}/edits", batch.schema, touched, key, slices)
        table = rows_of_keys(spark, f"{folder}/base", base.schema, touched, key, slices)
        classified = classify_edits(table, edits, key)
        result = apply_edits(table, edits, key, columns, extra_columns, classified=classified).result
        rejected = classified.where(F.col("reason").isNotNull()).select("reason", *batch.columns, number)
        write_slices(rejected, f"{folder}/rejected", key, width)
        # At most two rows a key: the edited row and an inserted copy.
        packed = result.groupBy(key).agg(F.collect_list(F.struct(*result.columns)).alias("rows"))
        entries = touched.join(packed, key, "left").select(key, number, F.coalesce("rows", F.array()).alias("rows"))
        write_slices(entries, f"{folder}/changes", key, width)

    return run


def _newest(spark: SparkSession, folder: str, key: str, *more) -> DataFrame:
    changes = spark.read.parquet(f"{folder}/changes")
    return changes.groupBy(key).agg(F.max("batch").alias("batch"), *more)


def current_rows(base: DataFrame, folder: str, key: str, columns, extra_columns) -> DataFrame:
    """The table after all edits applied so far."""
    spark = base.sparkSession
    newest = _newest(spark, folder, key, F.max_by("rows", "batch").alias("rows"))
    no_edits = spark.read.parquet(f"{folder}/edits").limit(0)
    untouched = apply_edits(base.join(newest.select(key), key, "left_anti"), no_edits, key, columns, extra_columns).result
    return untouched.unionByName(newest.select(F.inline("rows")))


def rejected_edits(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The quarantine: each distinct edit that can't be applied, as delivered, with the reason."""
    rejected = spark.read.parquet(f"{folder}/rejected").drop("slice")
    return rejected.join(_newest(spark, folder, key), [key, "batch"], "left_semi").drop("batch").distinct()


def start_upserts(stream: DataFrame, base: DataFrame, folder: str, checkpoint: str, key: str, columns, extra_columns, width: int = WIDTH):
    return stream.writeStream.foreachBatch(upsert_batch(base, folder, key, columns, extra_columns, width)).option("checkpointLocation", checkpoint)
