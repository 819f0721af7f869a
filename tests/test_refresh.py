"""The refreshed clean table against one cleaned anew from the edited rows."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tablewash.operators.refresh import first_of_each, refresh_first_rows
from tablewash.plans import refresh, steps
from tablewash.sources.steps import StepStore


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_refresh_equals_cleaning_anew(spark, folder, monkeypatch):
    logged = {}
    monkeypatch.setattr(StepStore, "log", lambda self, action, details, metrics=None: logged.update({action: metrics}))
    base_dir = os.path.join(data_root(), folder)
    got = refresh.refresh_clean_table(spark, base_dir)
    anew = first_of_each(refresh.clean_rows(steps.apply_edits_step(spark, base_dir)), refresh.CONTENT, [F.col("row_id"), F.col("origin") == "inserted"])
    assert got.columns == ["row_id", "origin", *refresh.CONTENT]
    assert got.exceptAll(anew).count() == 0 and anew.exceptAll(got).count() == 0
    counts = logged["Refresh After Edits"]
    assert got.count() == logged["Remove Duplicates"]["rows_after"] + counts["added"] - counts["removed"]
    assert counts["changed"] > 0 or folder != "sf0.01"


def test_copies_come_back_and_edited_rows_become_copies(spark):
    schema, order = "id long, a string, b string", [F.col("id")]
    rows = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "y", ""), (4, "z", "")], schema)
    saved = first_of_each(rows, ["a", "b"], order)
    old = spark.createDataFrame([(1, "x", None), (4, "z", "")], schema)
    new = spark.createDataFrame([(1, "y", ""), (5, None, None)], schema)
    got = refresh_first_rows(saved, rows, old, new, "id", ["a", "b"], order)
    assert sorted(map(tuple, got.table.collect())) == [(1, "y", ""), (2, "x", None), (5, None, None)]
    none = refresh_first_rows(saved, rows, old.limit(0), new.limit(0), "id", ["a", "b"], order)
    assert sorted(map(tuple, none.table.collect())) == sorted(map(tuple, saved.collect())) and none.after.count() == 0
