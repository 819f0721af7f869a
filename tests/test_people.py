"""Mailing lists and erased people against plain Python; merges that only remove groups."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tablewash.functions.phones import normalize_phone, phone_digits
from tablewash.plans import merge, people, steps
from tablewash.sources import steps as step_tables
from tablewash.sources.csv_files import read_csv, write_csv
from tablewash.sources.steps import StepStore


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_mailing_lists(spark, sf):
    base, want = os.path.join(data_root(), sf), {}
    for r in steps.clean_contacts_chain(spark, base).orderBy("row_id").collect():
        for tag in {t.strip().lower() for t in re.split(r" - |--|;|\||,| / ", r["tags"] or "")} - {""}:
            first = want.setdefault((tag, r["email"]), [r["name"] or "", r["row_id"], 0])
            first[2] += 1
    got = people.mailing_lists(spark, base)
    assert {(r["tag"], r["email"]): [r["name"], r["row_id"], r["n_rows"]] for r in got.collect()} == want
    assert {f.rsplit("/", 2)[-2] for f in got.inputFiles()} == {f"list={t}".replace("/", "%2F") for t, _ in want}


def test_erased_people_are_in_no_table(spark, sf_tiny, monkeypatch):
    stores = []
    monkeypatch.setattr(people, "cleaned_session", lambda *a: stores.append(steps.cleaned_session(*a)) or stores[-1])
    before = steps.cleaned_session(spark, sf_tiny)
    asked = spark.read.parquet(f"{sf_tiny}/contact_rows.parquet").where("row_id % 3 = 0").select(F.upper("email").alias("email"))
    gone = {e.strip().lower() for (e,) in asked.union(asked).collect() if e and e.strip()}
    got = people.forget_people(spark, sf_tiny, asked.union(asked)).collect()
    want = [
        (i, r["row_id"], r["name"], r["email"]) for i, name in enumerate([*before.history(), before.current_name], 1)
        for r in spark.read.parquet(before.path(name)).collect() if (r["email"] or "").strip().lower() not in gone
    ]
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key) and len({r["step"] for r in got}) == 8
    again = StepStore.open(spark, stores[0].folder)
    assert again.history() == before.history() and not [n for n in step_tables.Files(spark).list(again.folder) if n.endswith((".old", ".new"))]
    entry = again.audit().where("action = 'Forget People'").first()
    assert entry["metrics"]["01_original_contact_rows"] > 0 and entry["details"] == {}
    assert set(again.erase(lambda t: t, "Forget People").values()) == {0}
    # Tables that another run wrote are left alone.
    monkeypatch.setattr(step_tables, "_MADE", set())
    with pytest.raises(ValueError, match="not written in this run"):
        again.erase(lambda t: t.limit(0), "Forget People")
    assert again.current().count() > 0


def test_merge_that_only_removes_groups_is_a_step(spark, tmp_path, monkeypatch):
    # Made-up contacts: one group of two, which a reviewer removes.
    rows = [(i, e, *["x"] * 7) for i, e in enumerate(["a@b.test", "a@b.test", "c@d.test"])]
    spark.createDataFrame(rows, "row_id long, email string, name string, phone string, amount string, city string, company string, status string, tags string").write.parquet(f"{tmp_path}/contact_rows.parquet")
    schema = "decision_id long, email string, action string, overrides array<struct<field:string,new_value:string>>, new_rows array<array<struct<field:string,new_value:string>>>, decided_at timestamp_ntz, reviewer string"
    spark.createDataFrame([(1, "a@b.test", "remove", None, None, None, "r")], schema).write.parquet(f"{tmp_path}/merge_decisions.parquet")
    stores = []
    start = steps.start
    monkeypatch.setattr(steps, "start", lambda *a: stores.append(start(*a)) or stores[-1])
    assert [r["row_id"] for r in merge.squash_decisions(spark, str(tmp_path)).collect()] == [2]
    assert stores[0].step == 2 and stores[0].current().count() == 1


def test_csv_append_reads_back_with_one_header(spark, tmp_path):
    path = str(tmp_path / "out")
    first, second = (spark.createDataFrame([(i, v)], "i string, v string") for i, v in (("1", ' a,"b"\nc '), ("2", None)))
    write_csv(first, path, "append")
    write_csv(second, path, "append")
    assert {tuple(r) for r in read_csv(spark, path, columns=["i", "v"]).collect()} == {("1", ' a,"b"\nc '), ("2", None)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_merged_people(spark, sf):
    base = os.path.join(data_root(), sf)
    contacts = spark.read.parquet(f"{base}/contact_rows.parquet").select(F.lit("contact"), "row_id", "name", "phone", "city", "email")
    partners = spark.read.parquet(f"{base}/partner_rows.parquet").select(F.lit("partner"), "rec_no", "name", F.col("phone").cast("string"), "town", "email")
    both = contacts.union(partners).toDF("source", "id", "name", "phone", "city", "email")
    # The phone rules have tests of their own.
    rows = [tuple(r) for r in both.withColumn("d", phone_digits("phone")).withColumn("phone", normalize_phone("phone", "dashes")["value"]).collect()]
    rows.sort(key=lambda r: r[:2])
    home = list(range(len(rows)))

    def find(i):
        while home[i] != i:
            i = home[i]
        return i

    seen = {}
    for i, (_, _, name, _, _, email, d) in enumerate(rows):
        n = " ".join((name or "").lower().split())
        for key in [("e", n, (email or "").strip().lower()), ("d", n, d)]:
            if n and key[2]:
                a, b = sorted((find(i), find(seen.setdefault(key, i))))
                home[b] = a
    groups, want = {}, set()
    for i, r in enumerate(rows):
        groups.setdefault(find(i), []).append(r)
    for first, group in groups.items():
        def usual(values):
            counts = Counter(v for v in values if v and v.strip())
            return min(counts, key=lambda v: (-counts[v], v), default="")

        name, phone, city, email = (usual(f(r) for r in group) for f in (lambda r: (r[2] or "").strip(), lambda r: r[3], lambda r: (r[4] or "").strip(), lambda r: (r[5] or "").strip().lower()))
        want.add((*rows[first][:2], len(group), name, phone, city, email))
    got = people.merge_people(spark, base).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) < len(rows)


def test_links_hold_numbers_only_and_leave_out_lone_rows(spark, monkeypatch):
    from tablewash.operators import link

    seen, search = [], link.connected_components
    monkeypatch.setattr(link, "connected_components", lambda links: seen.append(links) or search(links))
    keys = [(1, "a"), (4, "a"), (4, "b"), (7, "b"), (7, "c"), (2, "d"), (3, None), (5, "e"), (6, "e")]
    nodes, held = spark.range(1, 9).toDF("row_id"), spark.createDataFrame(keys, "row_id long, key string")
    got = dict(link.link_components(nodes, held).collect())
    assert got == {1: 1, 4: 1, 7: 1, 2: 2, 3: 3, 5: 5, 6: 5, 8: 8}
    assert {t for _, t in seen[0].dtypes} == {"bigint"}
    assert {r.a for r in seen[0].collect()} | {r.b for r in seen[0].collect()} == {1, 4, 5, 6, 7}
