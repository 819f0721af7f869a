"""Expected results on a five-row contact list, worked out by hand."""

import pytest
from pyspark.sql import functions as F
from tablewash.operators.normalize import changed_counts, normalize_currency, normalize_phones, normalize_text, split_column
from tablewash.operators.squash import squash

# Made-up contacts: padded and mixed-case text, four phone styles, amounts with
# 0-3 decimals, and one exact repeat (rows 1 and 4).
ROWS = [
    (1, "John Smith", "(555) 123-4567", "$1234.50", "new york"),
    (2, "Jane Doe", "555.987.6543", "$987.654", "LOS ANGELES"),
    (3, "  Bob Johnson  ", "1-555-222-3333", "$45.1", "  chicago"),
    (4, "John Smith", "(555) 123-4567", "$1234.50", "new york"),
    (5, "Alice Williams", "555 444 5555", "$10000", "san francisco"),
]


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(ROWS, "row_id long, Name string, Phone string, Amount string, City string")


def _col(df, c):
    return [r[c] for r in df.orderBy("row_id").collect()]


def test_phones_dashes(sample):
    out = normalize_phones(sample, "dashes", ["Phone"], error_col="err")
    assert _col(out, "Phone") == ["555-123-4567", "555.987.6543", "555-222-3333", "555-123-4567", "555-444-5555"]
    assert sum(_col(out, "err")) == 1
    both = sample.join(out.select("row_id", F.col("Phone").alias("after")), "row_id")
    assert changed_counts(both, {"Phone": (F.col("Phone"), F.col("after"))}).first()["changed"] == 4


def test_currency(sample):
    out = normalize_currency(sample, "round_2dp", ["Amount"])
    assert _col(out, "Amount") == ["1234.50", "987.65", "45.10", "1234.50", "10000.00"]
    out = normalize_currency(sample, "plain_number", ["Amount"])
    assert _col(out, "Amount") == ["1234.5", "987.654", "45.1", "1234.5", "10000.0"]


def test_title_city(sample):
    out = normalize_text(sample, "title", ["City"])
    assert _col(out, "City") == ["New York", "Los Angeles", "  Chicago", "New York", "San Francisco"]


def test_split_name(sample):
    out = split_column(sample, "Name", [" "], ["First", "Last"], flag="split")
    assert out.columns[:4] == ["row_id", "Name", "First", "Last"]
    assert _col(out, "split") == [True, True, False, True, True]
    assert _col(out, "First") == ["John", "Jane", "", "John", "Alice"]
    assert _col(out, "Name") == ["", "", "  Bob Johnson  ", "", ""]


def test_squash_by_name(sample):
    out = squash(sample, ["Name"], {"Phone": "first", "Amount": "majority", "City": "majority"})
    sizes = sorted(r["n_rows"] for r in out.collect())
    assert sizes == [1, 1, 1, 2]
