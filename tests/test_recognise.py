"""Columns recognised by their cells alone."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tablewash.operators.recognise import learn_fields, recognise
from tablewash.plans import inbox

MEANING = {"full name": "name", "mobile": "phone", "total": "amount", "town": "city", "notes": "note", **{f: f for f in inbox.CONTACT_FIELDS}}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_inbox_columns(spark, scale):
    base_dir = os.path.join(data_root(), scale)
    found = {(r["file_id"], r["col_pos"]): r for r in inbox.recognise_columns(spark, base_dir).collect()}
    files = inbox.inbox(spark, base_dir)
    assert len(found) == inbox.header_columns(files).count() and all(0 <= r["confidence"] <= 1 for r in found.values())
    cells = inbox.ingest_files(files).cells.groupBy("file_id", "col_pos").agg(F.count("cell_value").alias("n")).collect()
    full = [found[r["file_id"], r["col_pos"]] for r in cells if r["n"] >= 20]
    known = [MEANING[r["col_name"].lower()] == r["field"] for r in full if r["col_name"].lower() in MEANING]
    other = [r["field"] is None for r in full if r["col_name"].lower() in ("region", "code")]
    assert sum(known) >= 0.95 * len(known) and sum(other) >= 0.7 * len(other)
    assert all(found[r["file_id"], r["col_pos"]]["field"] is None for r in cells if r["n"] == 0)


def test_odd_columns(spark):
    table = spark.createDataFrame([(f"{i % 50 + 10} kg", "red" if i % 3 else "blue", None) for i in range(300)], "weight string, colour string, empty string")
    learned = learn_fields(table, ["weight", "colour", "empty"])
    columns = {1: ["12 kg", "99 kg", None], 2: ["Blue", " red"], 3: ["oak", "elm"], 4: [None], 5: ["", "  "], 6: ["red " * 5000]}
    cells = spark.createDataFrame([(c, v) for c, values in columns.items() for v in values], "col long, cell_value string")
    got = {r["col"]: r["field"] for r in recognise(cells, learned, ["col"]).collect()}
    assert got == {1: "weight", 2: "colour", 3: None, 5: None, 6: None}
    assert recognise(cells.limit(0), learned, ["col"]).collect() == []
