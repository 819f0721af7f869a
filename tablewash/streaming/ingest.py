"""Continuous ingest of inbox listings into one long table.

Each micro-batch of file rows becomes rows of one table, told apart by ``kind``:
'cell' (one per kept record and header column), 'long' (a quarantined record
with its values) and 'skipped' (a file that is not parsed, with the reason).
Spark's Parquet file sink with a checkpoint writes each batch exactly once,
across stops and restarts, without rewriting or deleting earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.sources import csv_text

_ROW = "struct<kind:string,row_no:bigint,col_pos:int,col_name:string,cell_value:string,values:array<string>,reason:string>"


def ingest_rows(files: DataFrame) -> DataFrame:
    """The long ingest table of a set of listed files (batch or stream)."""
    parsed = csv_text.parsed_files(files, keep=("file_id",))
    recs = csv_text.each_record(parsed)
    r = F.col("_r")
    long_row = F.array(F.struct(
        F.lit("long").alias("kind"), r["row_no"].alias("row_no"), F.lit(None).cast("int").alias("col_pos"),
        F.lit(None).cast("string").alias("col_name"), F.lit(None).cast("string").alias("cell_value"),
        r["values"].alias("values"), F.lit(None).cast("string").alias("reason"),
    ))
    cells = F.transform("columns", lambda name, i: F.struct(
        F.lit("cell").alias("kind"), r["row_no"].alias("row_no"), (i + 1).cast("int").alias("col_pos"),
        name.alias("col_name"), csv_text.na_to_null(F.get(r["values"], i)).alias("cell_value"),
        F.lit(None).cast("array<string>").alias("values"), F.lit(None).cast("string").alias("reason"),
    ))
    rows = recs.select("file_id", F.explode(F.when(r["is_long"], long_row).otherwise(cells)).alias("_o"))
    status = csv_text.file_status(files)
    skipped = files.where(status != "ok").select(
        "file_id",
        F.struct(
            F.lit("skipped").alias("kind"), F.lit(None).cast("bigint").alias("row_no"), F.lit(None).cast("int").alias("col_pos"),
            F.lit(None).cast("string").alias("col_name"), F.lit(None).cast("string").alias("cell_value"),
            F.lit(None).cast("array<string>").alias("values"), status.alias("reason"),
        ).alias("_o"),
    )
    return rows.unionByName(skipped).select("file_id", "_o.*")


def start_ingest(stream: DataFrame, sink: str, checkpoint: str):
    return (
        ingest_rows(stream).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    )


def cells_of(table: DataFrame) -> DataFrame:
    return table.where(F.col("kind") == "cell").select("file_id", "row_no", "col_pos", "col_name", "cell_value")


def quarantine_of(table: DataFrame) -> DataFrame:
    return table.where(F.col("kind") == "long").select("file_id", "row_no", "values")


def skipped_of(table: DataFrame) -> DataFrame:
    return table.where(F.col("kind") == "skipped").select("file_id", "reason")
