import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from tablewash.sources.slices import rows_of_keys, slices_of_keys, write_slices
from tablewash.streaming.edits import current_rows, rejected_edits, store_base, upsert_batch
from tablewash.plans import edits, inbox, steps
from tablewash.sources.csv_files import read_csv, write_csv
from tablewash.sources import steps as step_tables
from tablewash.sources.steps import StepStore


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_step_store_chain(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "row_id long, v string")
    store = StepStore.create(df, str(tmp_path), "My Session", "/in/my file.csv")
    assert os.path.basename(store.folder).startswith("my_session_")
    assert store.current_name == "01_original_my file"
    store.save(df.where("row_id > 1"), "Remove Rows")
    store.save(df.where("row_id > 2"), "Sort By City")
    assert store.step == 3 and store.current_name == "03_sort_by_city"
    assert store.history() == ["01_original_my file", "02_remove_rows"]
    store.jump_to(0)
    assert store.step == 1 and store.current().count() == 3
    assert not os.path.exists(os.path.join(store.folder, "02_remove_rows"))
    store.save(df.where("row_id = 1"), "Again")
    reopened = StepStore.open(spark, store.folder)
    assert reopened.current_name == "02_again" and reopened.current().count() == 1
    manifest = json.loads(open(os.path.join(store.folder, ".session.json")).read())
    assert manifest["history"] == ["01_original_my file", "02_again"]
    actions = [r["action"] for r in reopened.audit().orderBy("ts").collect()]
    assert actions[0] == "Session started" and actions[-1] == "Session Resumed"


def test_step_store_open_refuses(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "row_id long, v string")
    store = StepStore.create(df, str(tmp_path), "s", "/in/x.csv")
    path = os.path.join(store.folder, ".session.json")
    m = json.loads(open(path).read())
    del m["history"]
    store._fs.write_text(path, json.dumps(m))
    with pytest.raises(ValueError, match="missing_key:history"):
        StepStore.open(spark, store.folder)
    m["history"] = ["01_original_x"]
    m["current_file"] = "09_gone"
    store._fs.write_text(path, json.dumps(m))
    with pytest.raises(ValueError, match="missing_current_file"):
        StepStore.open(spark, store.folder)


def test_csv_round_trip_is_exact(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    df = spark.read.parquet(os.path.join(base, "contact_rows.parquet")).drop("updated_at")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, columns=df.columns, na_tokens=[])
    text = df.select(*[F.when(F.col(c).cast("string") == "", None).otherwise(F.col(c).cast("string")).alias(c) for c in df.columns])
    assert _rows(back, "row_id") == _rows(text, "row_id")
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert header.rstrip("\n").split(",") == df.columns


def test_clean_chain_steps(spark):
    base = os.path.join(data_root(), "sf0.01")
    out = steps.clean_contacts_chain(spark, base)
    assert out.where(F.col("email").isNull() | (F.col("email") == "")).count() == 0
    content = [c for c in out.columns if c not in ("row_id", "source_file", "line_no")]
    assert out.count() == out.select(*content).distinct().count()


def _split_table(spark, base, name, out_dir, order, parts):
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    # a small test table: one ordered window to cut it into consecutive parts
    w = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        part = w.where(F.col("_part") == i).drop("_part").coalesce(1)
        part.write.mode("append").parquet(os.path.join(out_dir, f"{name}.parquet"))


def test_clean_chain_audit(spark):
    base = os.path.join(data_root(), "sf0.01")
    audit = {r["step"]: r for r in steps.clean_chain_audit(spark, base).collect()}
    assert audit[1]["action"] == "Session started" and audit[1]["rows_after"] is None
    assert [audit[s]["action"] for s in range(2, 9)] == [
        "Normalize Cols Strip", "Normalize Cols Title", "Normalize Cols Lowercase", "Normalize Phones Dashes",
        "Normalize Currency Round 2dp", "Remove Rows", "Remove Duplicates",
    ]
    for s in range(3, 9):
        assert audit[s]["rows_before"] == audit[s - 1]["rows_after"]
    total = spark.read.parquet(os.path.join(base, "contact_rows.parquet")).count()
    assert audit[2]["rows_before"] == total
    assert audit[8]["rows_after"] == steps.clean_contacts_chain(spark, base).count()


def test_edit_batches_replays_and_removals(spark, tmp_path):
    # Made-up contacts and edits: a save, the removal of a key's only row, then a conflicting edit.
    folder, fields = str(tmp_path / "edits"), (["name"], ["region"])
    base = store_base(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (25, "d")], "row_id long, name string"), folder, "row_id", 10)
    run = upsert_batch(base, folder, "row_id", *fields, width=10)
    schema = "edit_id long, row_id long, action string, cell_values array<struct<field:string,new_value:string>>, edited_at timestamp_ntz, editor string"
    rows = lambda: {(r["row_id"], r["origin"]): r["name"] for r in current_rows(base, folder, "row_id", *fields).collect()}
    first = spark.createDataFrame([(10, 1, "save", [("name", "A")], None, "x"), (12, 3, "remove", None, None, "x"), (13, 99, "skip", None, None, "x")], schema)
    run(first, 0)
    run(first, 0)
    assert rows() == {(1, "edited"): "A", (2, "kept"): "b", (25, "kept"): "d"}
    assert [r["reason"] for r in rejected_edits(spark, folder, "row_id").collect()] == ["unknown_row"]
    run(spark.createDataFrame([(11, 1, "remove", None, None, "y")], schema), 1)
    assert rows() == {(1, "kept"): "a", (2, "kept"): "b", (25, "kept"): "d"}
    rejects = {r["edit_id"]: r for r in rejected_edits(spark, folder, "row_id").collect()}
    assert {i: r["reason"] for i, r in rejects.items()} == {10: "conflict", 11: "conflict", 13: "unknown_row"}
    assert rejects[10]["cell_values"] == [("name", "A")] and rejects[11]["editor"] == "y"
    entries = spark.read.parquet(folder + "/changes")
    assert {r["row_id"] for r in entries.where("batch = 1").collect()} == {1}


def test_few_keys_read_few_files(spark, tmp_path):
    path = str(tmp_path / "table")
    table = spark.range(10_000).select(F.col("id").alias("row_id"), F.lit("x").alias("name"))
    write_slices(table, path, "row_id", 100)
    keys = spark.createDataFrame([(7,), (9,), (4242,), (99_999,)], "row_id long")
    slices = slices_of_keys(keys, "row_id", 100)
    assert slices == [0, 42, 999]
    found = rows_of_keys(spark, path, table.schema, keys, "row_id", slices)
    assert {f.rsplit("/", 2)[-2] for f in found.inputFiles()} == {"slice=0", "slice=42"}
    assert sorted(r["row_id"] for r in found.collect()) == [7, 9, 4242]
    assert "In(row_id" in found._jdf.queryExecution().toString()
    assert rows_of_keys(spark, path, table.schema, keys.limit(0), "row_id", []).collect() == []


def test_save_many_keeps_step_order(spark, tmp_path):
    df = spark.createDataFrame([(1, " a "), (2, "b")], "row_id long, v string")
    store = StepStore.create(df, str(tmp_path), "s", "/in/x.csv")
    one = store.current().withColumn("v", F.btrim("v"))
    two = one.withColumn("v", F.upper("v"))
    last = store.save_many([(one, "Strip", {}, {"n": 1}), (two, "Upper", {}, lambda: {"n": 2})])
    assert store.history() == ["01_original_x", "02_strip"] and store.current_name == "03_upper"
    assert sorted(r["v"] for r in last.collect()) == ["A", "B"]
    assert [r["action"] for r in store.audit().orderBy("ts").collect()] == ["Session started", "Strip", "Upper"]


def test_write_sides(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "row_id long, v string")
    store = StepStore.create(df, str(tmp_path), "s", "/in/x.csv")
    out = store.write_sides({"removed rows": df.where("row_id = 1"), "report": df.where("row_id = 2")})
    assert {k: v.count() for k, v in out.items()} == {"removed rows": 1, "report": 1}
    assert os.path.isdir(os.path.join(store.folder, "01_removed_rows"))


def test_jump_back_after_reopening_deletes_only_tables_of_this_run(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "row_id long, v string")
    store = StepStore.create(df, str(tmp_path), "s", "/in/x.csv")
    store.save(df, "Two")
    store.save(df, "Three")
    # As if step 2 had been written by an earlier run.
    step_tables._MADE.discard(store.path("02_two"))
    reopened = StepStore.open(spark, store.folder)
    reopened.jump_to(0)
    assert reopened.step == 1 and reopened.history() == []
    assert os.path.isdir(os.path.join(store.folder, "02_two")) and not os.path.exists(os.path.join(store.folder, "03_three"))
    with pytest.raises(ValueError):
        reopened.jump_to(0)
