import os

import pytest

from plain_csv import cells as plain_cells
from tablewash.plans.inbox import check_files, ingest_files
from tablewash.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_parser(spark, folder):
    from conftest import data_root

    files = read_table(spark, os.path.join(data_root(), folder), "csv_files")
    got = sorted(tuple(r) for r in ingest_files(files).cells.collect())
    want = []
    for r in files.collect():
        if r["content"] is None or not r["file_name"].lower().endswith(".csv"):
            continue
        want.extend(plain_cells(r["file_id"], r["content"]))
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_tricky_text(spark):
    # Made-up file texts exercising the parsing rules.
    texts = [
        (1, "a.csv", '﻿Name,,Name,\r\n"x, ""y""",2,3,4\n\nshort\nlong,1,2,3,4,5\n"multi\nline",NA,nan,NAN'),
        (2, "b.CSV", "\n\n"),
        (3, "c.txt", "a,b\n1,2"),
        (4, "d.csv", None),
        (5, "e.csv", 'h\n"unterminated\n007'),
    ]
    files = spark.createDataFrame(
        [(i, "f", n, t) for i, n, t in texts], "file_id long, folder string, file_name string, content string"
    )
    got = sorted(tuple(r) for r in ingest_files(files).cells.collect())
    want = sorted(c for i, n, t in texts if t is not None and n.lower().endswith(".csv") for c in plain_cells(i, t))
    assert got == want
    checks = {r["file_id"]: r for r in check_files(files).collect()}
    assert checks[1]["status"] == "ok"
    assert checks[1]["columns"] == ["Name", "Unnamed: 1", "Name.1", "Unnamed: 3"]
    assert checks[1]["n_records"] == 4 and checks[1]["n_long"] == 1
    assert checks[2]["status"] == "empty"
    assert checks[3]["status"] == "not_csv"
    assert checks[4]["status"] == "unreadable"
    assert checks[4]["columns"] is None
