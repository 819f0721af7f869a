import json
import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import plain_rules as ref
from tablewash.functions.phones import phone_digits
from plain_csv import parse
from conftest import data_root
from tablewash.plans import inbox, quality, sessions

FOLDERS = ["sf0.01", "odd"]


def _load(spark, folder, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(data_root(), folder, f"{name}.parquet")).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_resume_history_jump(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = _load(spark, folder, "sessions")
    got = {r["session_id"]: r for r in sessions.resume_sessions(spark, base).collect()}
    hist = {}
    for r in sessions.session_history(spark, base).collect():
        hist.setdefault(r["session_id"], []).append((r["hist_pos"], r["file_name"]))
    jumps = {r["session_id"]: r for r in sessions.jump_back_sessions(spark, base).collect()}
    for s in rows:
        reason, step, cur = ref.resume(s["manifest"], s["listing"])
        g = got[s["session_id"]]
        assert (g["reason"], g["can_resume"]) == (reason, reason == "ok")
        if reason != "invalid_manifest":
            assert g["step"] == step and g["current_file"] == cur
        if reason == "ok":
            h = json.loads(s["manifest"])["history"]
            assert sorted(hist.get(s["session_id"], [])) == list(enumerate(h[:-1], start=1))
            if step >= 2:
                j = jumps[s["session_id"]]
                assert (j["new_step"], j["history"], j["new_current"], j["deleted"]) == (step - 1, h[: step - 1], h[step - 2], h[step - 1:])
        else:
            assert s["session_id"] not in jumps


def _py_log(text):
    lines = text.split("\n")
    out, i = [], 0
    while i < len(lines):
        line = lines[i]
        m = re.fullmatch(r"\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] (.*)", line)
        if m:
            details = []
            j = i + 1
            while j < len(lines) and lines[j].startswith("  "):
                details.append(lines[j][2:])
                j += 1
            out.append((datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S"), m.group(2), "\n".join(details) if details else None))
            i = j
            continue
        if line == "Session Resumed":
            ts = None
            if i + 1 < len(lines):
                m2 = re.fullmatch(r"Resumed: (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})", lines[i + 1])
                if m2:
                    ts = datetime.strptime(m2.group(1), "%Y-%m-%d %H:%M:%S")
            out.append((ts, "Session Resumed", None))
        i += 1
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_log_entries(spark, folder):
    base = os.path.join(data_root(), folder)
    want = set()
    for s in _load(spark, folder, "sessions"):
        if s["log_text"] is None:
            continue
        for n, (ts, action, details) in enumerate(_py_log(s["log_text"]), start=1):
            want.add((s["session_id"], n, ts, action, details))
    got = {tuple(r) for r in sessions.audit_log_entries(spark, base).collect()}
    assert got == want


def _union_find(n_rows, links):
    parent = {r: r for r in n_rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {r: find(r) for r in n_rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_contacts_matches_union_find(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = _load(spark, folder, "contact_rows")
    table = spark.read.parquet(os.path.join(base, "contact_rows.parquet"))
    digits = dict(table.select("row_id", phone_digits("phone")).collect())
    by_key = {}
    for r in rows:
        e = None if r["email"] is None else r["email"].strip(ref.WS).lower()
        if e:
            by_key.setdefault(("e", e), []).append(r["row_id"])
        if digits[r["row_id"]] is not None:
            by_key.setdefault(("d", digits[r["row_id"]]), []).append(r["row_id"])
    links = [(ids[0], x) for ids in by_key.values() for x in ids[1:]]
    comp = _union_find([r["row_id"] for r in rows], links)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r["row_id"]: (r["entity_id"], r["entity_size"]) for r in quality.link_contacts(spark, base).collect()}
    assert got == {r: (c, sizes[c]) for r, c in comp.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles(spark, folder):
    base = os.path.join(data_root(), folder)
    df = spark.read.parquet(os.path.join(base, "contact_rows.parquet"))
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in quality.PROFILED]).first().asDict()
    for r in quality.approx_distinct_columns(spark, base).collect():
        assert abs(r["estimate"] - exact[r["col_name"]]) <= 0.05 * exact[r["col_name"]]
    total = df.count()
    got = {(r["col_name"], r["cell_value"]): r["est_share"] for r in quality.approx_frequent_values(spark, base).collect()}
    for c in quality.KEY_CANDIDATES:
        for r in df.where(F.col(c).isNotNull()).groupBy(c).count().collect():
            share = r["count"] / total
            key = (c, r[c])
            if share >= 0.02:
                assert key in got and abs(got[key] - share) <= 0.005
            if share < 0.01:
                assert key not in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_folder_files_matches_python(spark, folder):
    base = os.path.join(data_root(), folder)
    files = _load(spark, folder, "csv_files")
    by_folder = {}
    for f in files:
        if f["content"] is None or not f["file_name"].lower().endswith(".csv"):
            continue
        parsed = parse(f["content"])
        if parsed is None:
            continue
        by_folder.setdefault(f["folder"], []).append((f["file_name"].lower(), f["file_name"], f["file_id"], parsed))
    want_cells, want_cols = set(), set()
    for folder_name, fs in by_folder.items():
        fs.sort()
        cols = []
        for _, name, _, (header, _) in fs:
            for h in header:
                if h not in cols:
                    cols.append(h)
                    want_cols.add((folder_name, len(cols), h, name))
        seq = 0
        for _, name, _, (header, recs) in fs:
            for _, vals, is_long in recs:
                if is_long:
                    continue
                seq += 1
                cell = {h: (vals[i] if i < len(vals) else None) for i, h in enumerate(header)}
                for pos, c in enumerate(cols, start=1):
                    x = cell.get(c)
                    x = "" if x is None or x in inbox.csv_text.NA_TOKENS else x
                    want_cells.add((folder_name, seq, pos, c, name, x))
    got = {tuple(r) for r in inbox.union_folder_files(spark, base).collect()}
    assert got == want_cells
    got_cols = {tuple(r) for r in inbox.union_columns(spark, base).collect()}
    assert got_cols == want_cols


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_summary_tables(spark, folder):
    base = os.path.join(data_root(), folder)
    want = set()
    by_folder = {}
    for f in _load(spark, folder, "csv_files"):
        if f["content"] is None or not f["file_name"].lower().endswith(".csv"):
            continue
        parsed = parse(f["content"])
        if parsed is None:
            continue
        header, recs = parsed
        by_folder.setdefault(f["folder"], []).append((f["file_name"].lower(), f["file_name"], sum(not x[2] for x in recs), len(header)))
    for folder_name, fs in by_folder.items():
        for rank, (_, name, n, width) in enumerate(sorted(fs), start=1):
            want.add((folder_name, rank, name, n, width))
    assert {tuple(r) for r in inbox.union_summary_tables(spark, base).collect()} == want
