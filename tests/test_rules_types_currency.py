import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

import plain_rules as ref
from plain_csv import parse
from conftest import data_root
from tablewash.plans import cleaning, inbox
from tablewash.sources.csv_text import NA_TOKENS

FOLDERS = ["sf0.01", "odd"]


def _load(spark, folder, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(data_root(), folder, f"{name}.parquet")).collect()]


def _py_replace(value, term, replacement, case_sensitive, full_match):
    if value is None:
        return None
    if full_match:
        hit = value == term if case_sensitive else value.lower() == term.lower()
        return replacement if hit else value
    if case_sensitive:
        return value.replace(term, replacement)
    return re.sub(re.escape(term), lambda m: replacement, value, flags=re.IGNORECASE)


@pytest.mark.parametrize("folder", FOLDERS)
def test_replace_rule_sets_matches_python(spark, folder):
    base = os.path.join(data_root(), folder)
    rules = sorted(_load(spark, folder, "replace_rules"), key=lambda r: (r["rule_set"], r["rule_order"], r["rule_id"]))
    got = {r["row_id"]: r.asDict() for r in cleaning.replace_rule_sets(spark, base).collect()}
    for row in _load(spark, folder, "contact_rows"):
        for rule_set, column in cleaning.RULE_SET_COLUMNS.items():
            value = row[column]
            for r in rules:
                if r["rule_set"] != rule_set or r["term"].strip() == "":
                    continue
                value = _py_replace(value, r["term"].strip(), r["replacement"], r["case_sensitive"], r["full_match"])
            assert got[row["row_id"]][column] == value, (row["row_id"], column)


def _py_type(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "double"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    if all(v in ("True", "False", "TRUE", "FALSE", "true", "false") for v in vals):
        return "boolean"
    return "string"


@pytest.mark.parametrize("folder", FOLDERS)
def test_infer_types_and_summary_match_python(spark, folder):
    base = os.path.join(data_root(), folder)
    files = _load(spark, folder, "csv_files")
    want_types, by_folder = set(), {}
    for f in files:
        if f["content"] is None or not f["file_name"].lower().endswith(".csv"):
            continue
        parsed = parse(f["content"])
        if parsed is None:
            continue
        header, recs = parsed
        by_folder.setdefault(f["folder"], []).append((f["file_name"].lower(), f["file_name"], header))
        kept = [vals for _, vals, is_long in recs if not is_long]
        for pos, name in enumerate(header, start=1):
            cells = []
            for vals in kept:
                x = vals[pos - 1] if pos - 1 < len(vals) else None
                cells.append(None if x is None or x in NA_TOKENS else x)
            want_types.add((f["file_id"], pos, name, _py_type(cells)))
    assert {tuple(r) for r in inbox.infer_types(spark, base).collect()} == want_types
    want_summary = set()
    for folder_name, fs in by_folder.items():
        fs.sort()
        cols = []
        for _, _, header in fs:
            cols += [h for h in header if h not in cols]
        for pos, c in enumerate(cols, start=1):
            cur = c in fs[0][2]
            queued = any(c in h for _, _, h in fs[1:])
            membership = "all files" if cur and queued else ("current only" if cur else "queued only")
            want_summary.add((folder_name, pos, c, membership, sum(c in h for _, _, h in fs)))
    assert {tuple(r) for r in inbox.union_summary(spark, base).collect()} == want_summary


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_column_matches_python(spark, folder):
    base = os.path.join(data_root(), folder)
    got = {r["row_id"]: tuple(r)[1:] for r in cleaning.split_column(spark, base).collect()}
    n_split = 0
    for row in _load(spark, folder, "contact_rows"):
        parts = ref.split_parts(row["tags"], cleaning.TAG_SEPARATORS)
        if parts is None or len(parts) <= 3:
            p = (parts or []) + ["", "", ""]
            want = ("", p[0], p[1], p[2], True)
            n_split += 1
        else:
            want = (row["tags"], "", "", "", False)
        assert got[row["row_id"]] == want
    stats = cleaning.split_stats(spark, base).first()
    assert (stats["rows_split"], stats["rows_skipped"]) == (n_split, len(got) - n_split)


def _py_round(v):
    if v is None or v == "":
        return v
    s = ref_strip(v).replace(",", "")
    if not re.fullmatch(r"-?(?=[.]?[0-9])[0-9]*(?:\.[0-9]*)?", s):
        return v
    d = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return "0.00" if d == 0 else f"{d:.2f}"


def _py_number(v):
    if v is None or v == "":
        return v
    s = ref_strip(v).replace(",", "")
    if not re.fullmatch(r"-?(?=[.]?[0-9])[0-9]*(?:\.[0-9]*)?", s):
        return v
    d = Decimal(s)
    if d == 0:
        return "0.0"
    whole, _, frac = format(d, "f").partition(".")
    return ("-" if d < 0 else "") + (whole.lstrip("-").lstrip("0") or "0") + "." + (frac.rstrip("0") or "0")


def ref_strip(v):
    r = re.sub(r"[^\d.,-]", "", v)
    return r if r else v
