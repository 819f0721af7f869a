"""Keyed-edit jobs: ``row_edits`` applied to ``contact_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.edits import apply_edits, classify_edits, edit_report
from tablewash.sources.tables import contacts, read_table

EDITED_COLUMNS = ["name", "phone", "amount", "city", "email", "company", "status", "tags", "note"]
NEW_FIELDS = ["region"]


def _inputs(spark, base_dir):
    return contacts(spark, base_dir), read_table(spark, base_dir, "row_edits")


def _applied(spark: SparkSession, base_dir: str):
    table, edits = _inputs(spark, base_dir)
    return apply_edits(table, edits, "row_id", EDITED_COLUMNS, NEW_FIELDS)


def edited_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contact table after all accepted edits (the step ``apply_edits_step`` saves)."""
    return _applied(spark, base_dir).result


def edit_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _applied(spark, base_dir).inserts.select(
        "row_id", "edit_id", "name", "phone", "city", "email", "status", "region"
    )


def edits_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _applied(spark, base_dir).removed.select("row_id", "edit_id", *EDITED_COLUMNS)


def edit_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    table, edits = _inputs(spark, base_dir)
    return classify_edits(table, edits).where(F.col("reason").isNotNull()).select("edit_id", "row_id", "reason")


def edits_report(spark: SparkSession, base_dir: str) -> DataFrame:
    table, edits = _inputs(spark, base_dir)
    return edit_report(table, edits).select("edit_id", "row_id", "action", "col_name", "old_value", "new_value")


def edit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows edited (a save that changes a cell), added, removed; edits rejected."""
    table, edits = _inputs(spark, base_dir)
    classified = classify_edits(table, edits)
    report = edit_report(table, edits, classified=classified)
    edited = report.where(F.col("action") == "save").agg(F.count_distinct("edit_id")).scalar()
    counts = classified.agg(
        F.count_if(F.col("reason").isNull() & (F.col("act") == "insert")).alias("added"),
        F.count_if(F.col("reason").isNull() & (F.col("act") == "remove")).alias("removed"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return counts.select(edited.alias("edited"), "added", "removed", "rejected")
