"""Spelling jobs over ``contact_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.spelling import apply_spellings, one_edit_pairs, spelling_rules
from tablewash.sources.tables import contacts
from tablewash.workspace import work_dir

TERMS = ["city", "company", "status"]


def standardise_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities, companies and states in their most frequent spelling.

    The replacement rules are saved for review before they are applied."""
    df = contacts(spark, base_dir).select("row_id", *TERMS)
    path = f"{work_dir(spark, 'spelling')}/rules"
    spelling_rules(df, TERMS).write.parquet(path)
    return apply_spellings(df, spark.read.parquet(path), TERMS).select("row_id", *TERMS)


def near_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names one character apart: probable typing errors to settle before merging by name."""
    return one_edit_pairs(contacts(spark, base_dir), "name")
