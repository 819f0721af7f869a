"""A saved clean contact table kept up to date with edits of the raw one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.edits import apply_edits, classify_edits
from tablewash.operators.refresh import count_changes, first_of_each, refresh_first_rows
from tablewash.plans.edits import EDITED_COLUMNS, NEW_FIELDS
from tablewash.plans.steps import CLEANING, REWRITES, start
from tablewash.sources.steps import StepStore
from tablewash.sources.tables import read_table

CONTENT = [*EDITED_COLUMNS, *NEW_FIELDS]


def clean_rows(df: DataFrame) -> DataFrame:
    """The usual cleaning of each row by itself; rows without an email are left out."""
    for _, parameters in CLEANING:
        if "rewrite" in parameters:
            df = df.withColumns({c: REWRITES[parameters["rewrite"]](c) for c in parameters["columns"]})
    return df.where(F.col("email") != "").select("row_id", "origin", *CONTENT)


def _order() -> list:
    """By row; a base row comes before the copy inserted from it."""
    return [F.col("row_id"), F.col("origin") == "inserted"]


def save_clean_table(store: StepStore) -> DataFrame:
    """Two more steps of a session: its rows cleaned, then the first row of each content."""
    rows = F.count(F.lit(1)).alias("rows")
    cleaned, first = Observation("cleaned"), Observation("first")
    raw = store.current().withColumns({"origin": F.lit("kept"), **{c: F.lit("") for c in NEW_FIELDS}})
    table = store.save(clean_rows(raw).observe(cleaned, rows), "Clean Rows", metrics=lambda: {"rows_after": cleaned.get["rows"]})
    return store.save(
        first_of_each(table, CONTENT, _order()).observe(first, rows), "Remove Duplicates",
        metrics=lambda: {"rows_before": cleaned.get["rows"], "rows_after": first.get["rows"]},
    )


def refresh_after_edits(store: StepStore, edits: DataFrame) -> DataFrame:
    """Bring the table of ``save_clean_table`` up to date with edits of the session's first table.

    Only edited rows are cleaned. Rejected edits and the old and new form of the edited rows are
    written beside the new step. For a later delivery, jump back to the clean table and pass all
    edits so far: the work grows with the edits, not with the table."""
    raw, rows, saved = (store.spark.read.parquet(store.path(name)) for name in (store.manifest["history"][0], *store.manifest["history"][-2:]))
    classified = classify_edits(raw, edits)
    accepted = classified.where(F.col("reason").isNull() & (F.col("act") != "skip"))
    edited = raw.join(accepted.select("row_id"), "row_id", "left_semi")
    result = apply_edits(edited, edits, "row_id", EDITED_COLUMNS, NEW_FIELDS, classified=classified)
    old = edited.withColumns({"origin": F.lit("kept"), **{c: F.lit("") for c in NEW_FIELDS}})
    sides = store.write_sides({"rejected_edits": result.rejected, "edited_rows_before": clean_rows(old), "edited_rows_after": clean_rows(result.result)})
    new = refresh_first_rows(saved, rows, sides["edited_rows_before"], sides["edited_rows_after"], "row_id", CONTENT, _order())

    def changes():
        inserted = (F.col("origin") == "inserted").alias("inserted")
        before, after = (df.select("*", inserted) for df in (new.before, new.after))
        return {**count_changes(before, after, ["row_id", "inserted"], ["origin", *CONTENT]).first().asDict(), "rejected": sides["rejected_edits"].count()}

    return store.save(new.table, "Refresh After Edits", {"key": "row_id"}, changes)


def refresh_clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean contact table, saved before the edits arrived and then brought up to date with them."""
    store = start(spark, base_dir)
    save_clean_table(store)
    return refresh_after_edits(store, read_table(spark, base_dir, "row_edits"))
