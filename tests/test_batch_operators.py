import pytest
from pyspark.sql import functions as F

from tablewash.operators.columns import conform, insert_columns, remove_columns, rename_columns, select_columns
from tablewash.operators.normalize import changed_counts, normalize_currency, normalize_phones, normalize_text
from tablewash.operators.union import union_columns, union_summary, union_tables

# Made-up rows for the batch operators.
ROWS = [(1, " Ann ", "(555) 123-4567", "$1,234.50", 7), (2, None, "555.987.6543", "12-34", None), (3, "o'neil", "", None, 3)]
SCHEMA = "row_id long, name string, phone string, amount string, n int"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_normalize_text_batch(df):
    out = normalize_text(df, "title", ["name", "missing"]).orderBy("row_id").collect()
    assert [r["name"] for r in out] == [" Ann ", None, "O'Neil"]
    out = normalize_text(df, "strip", ["name"]).orderBy("row_id").collect()
    assert [r["name"] for r in out] == ["Ann", None, "o'neil"]
    assert normalize_text(df, "uppercase", ["n"]).schema["n"].dataType.simpleString() == "string"


def test_normalize_currency_and_phones_batch(df):
    out = normalize_currency(df, "round_2dp", ["amount"]).orderBy("row_id").collect()
    assert [r["amount"] for r in out] == ["1234.50", "12-34", None]
    out = normalize_phones(df, "dashes", ["phone"], error_col="phone_error").orderBy("row_id").collect()
    assert [(r["phone"], r["phone_error"]) for r in out] == [("555-123-4567", False), ("555.987.6543", True), ("", False)]


def test_changed_counts(df):
    out = changed_counts(df, {"name": (F.col("name"), F.btrim("name"))}, total=True).collect()
    assert sorted((r["col_name"] or "", r["changed"]) for r in out) == [("", 1), ("name", 1)]


def test_column_operators(df):
    assert select_columns(df, ["phone", "nope", "name"]).columns == ["phone", "name"]
    assert select_columns(df, ["nope"]).columns == df.columns
    assert remove_columns(df, ["n", "phone"]).columns == ["row_id", "name", "amount"]
    with pytest.raises(ValueError):
        remove_columns(df, df.columns)
    assert rename_columns(df, {"n": "count"}).columns[-1] == "count"
    with pytest.raises(ValueError):
        rename_columns(df, {"n": "name"})
    assert insert_columns(df, "name", ["first", "last"]).columns[:4] == ["row_id", "name", "first", "last"]
    with pytest.raises(ValueError):
        insert_columns(df, "name", ["phone"])
    c = conform(df, ["name", "city"])
    assert c.columns == ["name", "city"] and {r["city"] for r in c.collect()} == {""}


def test_union_text_and_summary(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([("2", None, "z")], "id string, name string, extra string")
    out = union_tables([a, b]).collect()
    assert union_columns([a, b]) == ["id", "name", "extra"]
    assert sorted(tuple(r) for r in out) == [("1", "x", ""), ("2", "", "z")]
    per_table, per_column = union_summary([a, b], ["a", "b"])
    assert [tuple(r) for r in per_table.collect()] == [("a", 2, 1), ("b", 3, 1)]
    assert [tuple(r) for r in per_column.orderBy("col_pos").collect()] == [
        (1, "id", "all files", 2), (2, "name", "all files", 2), (3, "extra", "queued only", 1)]
