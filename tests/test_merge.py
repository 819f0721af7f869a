import os

import pytest

import plain_rules as ref
from conftest import data_root
from tablewash.plans import merge


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _contacts(spark, folder):
    return _rows(spark.read.parquet(os.path.join(data_root(), folder, "contact_rows.parquet")))


def _by(rows, key):
    return {r[key]: r for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_squash_mixed_matches_python(spark, folder):
    base = os.path.join(data_root(), folder)
    got = _by(_rows(merge.squash_mixed(spark, base)), "row_id")
    rows = _contacts(spark, folder)
    for r in rows:
        r["firm"] = r["company"]
    strategies = {"name": "majority", "phone": "first", "amount": "last", "city": ("concat", " | ", True),
                  "firm": "majority", "status": "majority"}
    want = ref.squash(rows, lambda r: r["email"], strategies)
    assert len(got) == len(want)
    for w in want:
        g = got[w["row_id"]]
        for c in ["n_rows", *strategies]:
            assert g[c] == w[c], (c, g, w)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_squash_concat_repeats_matches_python(spark, folder):
    got = _by(_rows(merge.squash_concat(spark, os.path.join(data_root(), folder))), "row_id")
    want = ref.squash(_contacts(spark, folder), lambda r: r["email"], {"tags": ("concat", ", ", False)})
    assert len(got) == len(want)
    for w in want:
        assert got[w["row_id"]]["tags"] == w["tags"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_squash_null_keys_modes(spark, folder):
    got = _rows(merge.squash_null_keys(spark, os.path.join(data_root(), folder)))
    rows = _contacts(spark, folder)
    key = lambda r: None if r["company"] is None or r["city"] is None else (r["company"], r["city"])
    keep = ref.squash(rows, key, {"name": "majority"})
    drop = ref.squash([r for r in rows if key(r) is not None], key, {"name": "majority"})
    for mode, want in (("keep", keep), ("drop", drop)):
        mine = _by([g for g in got if g["mode"] == mode], "row_id")
        assert len(mine) == len(want)
        for w in want:
            assert (mine[w["row_id"]]["n_rows"], mine[w["row_id"]]["name"]) == (w["n_rows"], w["name"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_union_squash_matches_python(spark, folder):
    base = os.path.join(data_root(), folder)
    got = {
        (r["first_source"], r["first_id"]): r for r in _rows(merge.union_squash_contacts(spark, base))
    }
    partners = _rows(spark.read.parquet(os.path.join(base, "partner_rows.parquet")))
    rows = [dict(src="contact", id=r["row_id"], o=(0, r["row_id"]), name=r["name"], phone=r["phone"], city=r["city"], email=r["email"])
            for r in _contacts(spark, folder)]
    rows += [dict(src="partner", id=p["rec_no"], o=(1, p["rec_no"]), name=p["name"],
                  phone=None if p["phone"] is None else str(p["phone"]), city=p["town"], email=p["email"]) for p in partners]
    norm = lambda r: None if r["email"] is None else r["email"].strip(ref.WS).lower()
    want = ref.squash(rows, norm, {"name": "majority", "phone": "first", "city": ("concat", "; ", True),
                                   "src": "first", "id": "first"}, order="o", alone=lambda r: norm(r) in (None, ""))
    assert len(got) == len(want)
    for w in want:
        g = got[(w["src"], w["id"])]
        assert (g["n_rows"], g["name"], g["phone"], g["city"]) == (w["n_rows"], w["name"], w["phone"], w["city"]), (g, w)


def test_differing_and_report(spark):
    folder = "sf0.01"
    base = os.path.join(data_root(), folder)
    rows = _contacts(spark, folder)
    groups = {}
    for r in sorted(rows, key=lambda r: r["row_id"]):
        if r["email"] is not None:
            groups.setdefault(r["email"], []).append(r)
    dups = {k: g for k, g in groups.items() if len(g) > 1}
    cols = ["name", "phone", "amount", "city", "company", "status", "tags", "note"]
    diff = {r["email"]: r["columns"] for r in merge.differing_columns(spark, base).collect()}
    assert set(diff) == set(dups)
    for k, g in dups.items():
        want = [c for c in cols if len({"" if x[c] is None else x[c] for x in g}) > 1]
        assert diff[k] == want
    ordered = sorted(dups, key=lambda k: dups[k][0]["row_id"])
    report = {r["group_num"]: r for r in merge.squash_report(spark, base).collect()}
    for num, k in enumerate(ordered, start=1):
        r = report[num]
        assert r["id_desc"] == f"email={k}"
        assert r["row_ids"] == [x["row_id"] for x in dups[k]]
        assert r["merged_name"] == ref.majority([x["name"] for x in dups[k]])


def test_squash_independent_of_partitioning(spark):
    base = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in merge.squash_mixed(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in merge.squash_mixed(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_small_groups_are_shuffled_once(spark, monkeypatch):
    from tablewash.operators import squash as op

    values = ["x", "", None, "y", "x", "y", "z"]
    rows = [(i, f"k{i % 5}" if i % 11 else None, values[i % 7], values[i * i % 7], values[i // 5 % 7]) for i in range(90)] + [(90, "a", None, "", "v"), (91, "b", "", None, "")]
    df = spark.createDataFrame(rows, "row_id long, k string, a string, b string, c string")
    strategies = {"a": "majority", "b": "last", "c": op.Strategy("concatenate", "; ", deduplicate=True)}
    once = op.squash(df, ["k"], strategies)
    assert _plan(once).count("Exchange") == 1
    monkeypatch.setattr(op, "LARGE", 16)
    spread = op.squash(df, ["k"], strategies)
    assert _plan(spread).count("Exchange") > 1
    assert sorted(once.collect()) == sorted(spread.collect())
