"""Sessions reopened, replayed, reviewed, and started from CSV files."""

import json
import os

import pytest

from conftest import data_root
from tablewash.plans import inbox

CONTENT = ["name", "phone", "amount", "city", "email", "company", "status", "tags", "note", "updated_at"]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_inbox_files_with_other_headers_make_one_table(spark, tmp_path):
    schema = "file_id long, folder string, file_name string, modified_at timestamp_ntz, content string"
    files = [
        (1, "in", "a.csv", None, "Name,Phone,City,Email\nann,5551234567, rome ,A@x.test\nbob,,,\n,,,\nann,1,2,3,4\n"),
        (2, "in", "b.CSV", None, "Full Name,Name,Mobile,Town,EMAIL\nNA,ANN,(555) 123-4567,Rome,a@X.test \n"),
        (3, "in", "c.txt", None, "Name\nzed\n"),
    ]
    spark.createDataFrame(files, schema).write.parquet(str(tmp_path / "csv_files.parquet"))
    got = sorted(tuple(r) for r in inbox.consolidate_inbox_contacts(spark, str(tmp_path)).collect())
    assert got == [(1, 1, "Ann", "555-123-4567", None, "Rome", "a@x.test", 2), (1, 2, "Bob", None, None, None, None, 1)]
