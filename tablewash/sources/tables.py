"""Reading the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "contact_rows")


def partners(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "partner_rows")
