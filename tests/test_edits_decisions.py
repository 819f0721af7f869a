import os

import pytest

import plain_rules as ref
from conftest import data_root
from tablewash.plans import edits, merge

COLS = ["name", "phone", "amount", "city", "email", "company", "status", "tags", "note"]


def _load(spark, folder, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(data_root(), folder, f"{name}.parquet")).collect()]


def _classify(contacts, raw_edits):
    seen, distinct = set(), []
    for e in raw_edits:
        k = (e["edit_id"], e["row_id"], e["action"], repr(e["cell_values"]), e["edited_at"], e["editor"])
        if k not in seen:
            seen.add(k)
            distinct.append(e)
    known = {c["row_id"] for c in contacts}
    per_row = {}
    for e in distinct:
        per_row[e["row_id"]] = per_row.get(e["row_id"], 0) + 1
    out = []
    for e in distinct:
        act = e["action"].strip(ref.WS).lower()
        if e["row_id"] not in known:
            reason = "unknown_row"
        elif per_row[e["row_id"]] > 1:
            reason = "conflict"
        elif act not in ("save", "skip", "remove", "insert"):
            reason = "unknown_action"
        else:
            reason = None
        out.append(dict(e, act=act, reason=reason))
    return out


def _apply(values, cell_values):
    new = dict(values)
    for p in cell_values or []:
        if p["field"] in new:
            new[p["field"]] = p["new_value"]
    return new


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_edits_matches_python(spark, folder):
    base = os.path.join(data_root(), folder)
    contacts = _load(spark, folder, "contact_rows")
    classified = _classify(contacts, _load(spark, folder, "row_edits"))
    accepted = {e["row_id"]: e for e in classified if e["reason"] is None}
    want = {}
    for c in contacts:
        vals = {k: c[k] for k in COLS}
        vals["region"] = ""
        e = accepted.get(c["row_id"])
        act = e["act"] if e else None
        if act == "remove":
            continue
        if act == "save":
            want[(c["row_id"], "edited")] = dict(_apply(vals, e["cell_values"]), edit_id=e["edit_id"])
        else:
            want[(c["row_id"], "kept")] = dict(vals, edit_id=None)
        if act == "insert":
            want[(c["row_id"], "inserted")] = dict(_apply(vals, e["cell_values"]), edit_id=e["edit_id"])
    got = {(r["row_id"], r["origin"]): r.asDict() for r in edits.edited_contacts(spark, base).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c, x in w.items():
            assert got[k][c] == x, (k, c)
    rejects = {r["edit_id"]: r["reason"] for r in edits.edit_rejects(spark, base).collect()}
    assert rejects == {e["edit_id"]: e["reason"] for e in classified if e["reason"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edit_report_matches_python(spark, folder):
    base = os.path.join(data_root(), folder)
    contacts = {c["row_id"]: c for c in _load(spark, folder, "contact_rows")}
    classified = _classify(list(contacts.values()), _load(spark, folder, "row_edits"))
    want = set()
    for e in classified:
        if e["reason"]:
            continue
        last = {}
        for p in e["cell_values"] or []:
            last[p["field"]] = p["new_value"]
        row = contacts[e["row_id"]]
        if e["act"] == "save":
            for f, nv in last.items():
                old = row.get(f)
                old = "" if old is None else str(old)
                if old != ("" if nv is None else nv):
                    want.add((e["edit_id"], e["row_id"], "save", f, old, nv))
        elif e["act"] == "insert":
            for f, nv in last.items():
                want.add((e["edit_id"], e["row_id"], "insert", f, None, nv))
        elif e["act"] == "remove":
            want.add((e["edit_id"], e["row_id"], "remove", "", None, None))
    got = {tuple(r) for r in edits.edits_report(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_squash_decisions_matches_python(spark, folder):
    base = os.path.join(data_root(), folder)
    contacts = sorted(_load(spark, folder, "contact_rows"), key=lambda r: r["row_id"])
    decisions = _load(spark, folder, "merge_decisions")
    cols = ["name", "phone", "amount", "city", "company", "status", "tags"]
    out_cols = ["email", *cols, "region"]
    groups = {}
    for r in contacts:
        if r["email"] is not None:
            groups.setdefault(r["email"], []).append(r)
    dups = sorted((g for g in groups.values() if len(g) > 1), key=lambda g: g[0]["row_id"])
    latest = {}
    for d in decisions:
        k = d["email"]
        if k not in latest or (d["decided_at"], d["decision_id"]) > (latest[k]["decided_at"], latest[k]["decision_id"]):
            latest[k] = d
    want = set()
    in_group = set()
    stopped = False
    for g in dups:
        email = g[0]["email"]
        in_group.update(r["row_id"] for r in g)
        d = latest.get(email)
        act = d["action"].strip(ref.WS).lower() if d else "accept"
        if act == "stop":
            stopped = True
        if stopped or act == "skip":
            for r in g:
                want.add((r["row_id"], "skipped", 0, *[r[c] for c in ["email", *cols]], ""))
            continue
        if act == "remove":
            continue
        merged = {"email": email, "region": ""}
        merged.update({c: ref.majority([r[c] for r in g]) for c in cols})
        if act in ("edit", "add"):
            merged = _apply_all(merged, d["overrides"])
        want.add((g[0]["row_id"], "merged", 0, *[merged[c] for c in out_cols]))
        if act == "add":
            for i, extra in enumerate(d["new_rows"] or [], start=1):
                added = _apply_all(merged, extra)
                want.add((g[0]["row_id"], "added", i, *[added[c] for c in out_cols]))
    for r in contacts:
        if r["row_id"] not in in_group:
            want.add((r["row_id"], "untouched", 0, *[r[c] for c in ["email", *cols]], ""))
    got = {tuple(r) for r in merge.squash_decisions(spark, base).collect()}
    assert got == want


def _apply_all(values, pairs):
    new = dict(values)
    for p in pairs or []:
        if p["field"] in new:
            new[p["field"]] = p["new_value"]
    return new
