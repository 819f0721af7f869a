"""Many ordered whole-cell replacements against applying them one by one."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tablewash.functions.replace import SearchTerm, replace_terms
from tablewash.operators import changes


def _one_by_one(cell, terms):
    for t in terms:
        if cell is None or not t.term.strip():
            continue
        term = t.term.strip()
        if t.full_match:
            same = cell == term if t.case_sensitive else cell.lower() == term.lower()
            cell = t.replacement if same else cell
        else:
            cell = cell.replace(term, t.replacement)
    return cell


@pytest.mark.parametrize("whole_only", [True, False])
def test_five_thousand_rules_equal_one_by_one(spark, whole_only):
    rng = random.Random(8)
    word = lambda: rng.choice(["Ab", "aB", "ß", "É"]) + str(rng.randint(0, 3000))
    terms = [SearchTerm(word(), rng.random() < 0.5, True, word()) for _ in range(5000)]
    if not whole_only:
        terms = [t for k in range(20) for t in (*terms[k * 40 : k * 40 + 40], SearchTerm(str(k), True, False, f"{k + 1}"))]
    cells = [word() for _ in range(2000)] + [None, "", " Ab1"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i long, c string")
    began = time.monotonic()
    got = {r["i"]: r["c"] for r in df.select("i", replace_terms("c", terms).alias("c")).collect()}
    assert time.monotonic() - began < 20
    assert got == {i: _one_by_one(c, terms) for i, c in enumerate(cells)}


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_change_table_equals_one_by_one(spark, monkeypatch, block):
    monkeypatch.setattr(changes, "BLOCK", block)
    rng = random.Random(9)
    # One term in three is the same; changes form long chains and circles.
    word = lambda: "Hot" if rng.random() < 0.3 else rng.choice("aAbB") + str(rng.randint(0, 12))
    entries = [(3 * i, word(), word()) for i in range(300)] + [(1000 + i, f"c{i}", f"C{i + 1}") for i in range(40)]
    terms = [SearchTerm(t, False, True, r) for _, t, r in entries]
    cells = [word() for _ in range(200)] + ["c0", "C7", " c0", None, "", "other"]
    df = spark.createDataFrame([(i, c, "x") for i, c in enumerate(cells)], "i long, c string, term string")
    listed = spark.createDataFrame(entries + [(None, "a1", "z"), (5000, None, "z"), (5001, "b1", None)], "place long, term string, result string").orderBy(F.rand(1))
    out = changes.change_cells(df, "c", listed)
    assert out.columns == df.columns
    assert {r["i"]: r["c"] for r in out.collect()} == {i: _one_by_one(c, terms) for i, c in enumerate(cells)}
    assert changes.change_cells(df, "c", listed.limit(0)).where("c = 'Hot'").count() == cells.count("Hot")
