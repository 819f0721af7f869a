"""Inputs at the edges: long numbers, odd CSV headers, long records, files without rows."""

import pytest
from pyspark.sql import functions as F
from tablewash.operators.sessions import jump_back
from tablewash.plans import inbox
from tablewash.sources.csv_files import read_csv_table


def test_header_is_the_first_record(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text('\n"full\nname",city\nAnn,Rome\n')
    assert read_csv_table(spark, str(path), row_id=None).collect() == [("Ann", "Rome")]
    assert read_csv_table(spark, str(path), row_id=None).columns == ["full\nname", "city"]


def test_long_record_fails(spark, tmp_path):
    path = tmp_path / "b.csv"
    path.write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv_table(spark, str(path)).select("b").collect()


def test_header_only_file_has_types(spark, tmp_path):
    schema = "file_id long, folder string, file_name string, modified_at timestamp_ntz, content string"
    spark.createDataFrame([(1, "in", "x.csv", None, "a,b\n"), (2, "in", "y.csv", None, "n\n7\n")], schema).write.parquet(str(tmp_path / "csv_files.parquet"))
    got = {(r["file_id"], r["col_name"]): r["inferred_type"] for r in inbox.infer_types(spark, str(tmp_path)).collect()}
    assert got == {(1, "a"): "double", (1, "b"): "double", (2, "n"): "bigint"}


def test_jump_back_with_an_empty_history(spark):
    # A made-up manifest that claims two steps and lists none.
    manifest = '{"original_path": "x", "step": 2, "current_file": "f", "history": []}'
    df = spark.createDataFrame([(1, manifest, ["f"])], "session_id long, manifest string, listing array<string>")
    assert jump_back(df).select("new_current", F.size("history").alias("n")).collect() == [(None, 0)]
