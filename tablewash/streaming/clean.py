"""Continuous cleaning of contact rows into an append-only clean table.

The transformation is row-local (strip, title case, drop rows without email),
so any split of the input into batches gives the same rows. The Parquet file
sink with a checkpoint gives exactly-once output across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import normalize_text_expr, strip_ws

OUTPUT = ["row_id", "name", "phone", "city", "email", "company", "updated_at"]


def clean_contacts(df: DataFrame) -> DataFrame:
    stripped = {c: strip_ws(c) for c in ["name", "city", "company", "email"]}
    out = df.select(*[stripped[c].alias(c) if c in stripped else F.col(c) for c in df.columns])
    out = out.withColumn("city", normalize_text_expr("city", "title"))
    return out.where(F.col("email").isNotNull() & (F.col("email") != "")).select(*OUTPUT)


def start_clean_contacts(stream: DataFrame, sink: str, checkpoint: str):
    return (
        clean_contacts(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
