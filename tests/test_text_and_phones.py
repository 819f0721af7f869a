import os

import pytest
from pyspark.sql import functions as F

import plain_rules as ref
from conftest import data_root
from tablewash.functions.phones import normalize_phone
from tablewash.functions.split import split_parts
from tablewash.functions.text import strip_ws, title_case, word_count
from tablewash.operators.predicates import Condition, compile_condition

# Made-up strings covering padding, case mapping and punctuation.
TRICKY = [
    None, "", "  ", "\t x \n", "o'neil mc-donald 3rd", "ßa", "ǆemal", "İstanbul", "ﬁsh", "a中b", "Émi Groß",
    "　 wide  ", "x\x1cy\x1f", "ALL CAPS", "a.b$c\\d", "123abc",
]


def _contacts(spark, folder):
    return spark.read.parquet(os.path.join(data_root(), folder, "contact_rows.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_functions_match_python(spark, folder):
    base = _contacts(spark, folder).select(F.col("name").alias("s"))
    extra = spark.createDataFrame([(s,) for s in TRICKY], "s string")
    df = base.unionByName(extra)
    got = df.select(
        "s", strip_ws("s").alias("st"), title_case("s").alias("ti"), F.upper("s").alias("up"),
        F.lower("s").alias("lo"), word_count("s").alias("wc"),
    ).collect()
    for r in got:
        s = r["s"]
        assert r["st"] == (None if s is None else s.strip(ref.WS)), s
        assert r["ti"] == (None if s is None else s.title()), s
        assert r["up"] == (None if s is None else s.upper()), s
        assert r["lo"] == (None if s is None else s.lower()), s
        assert r["wc"] == ref.words(s), s


# Made-up phone texts with what each form makes of them.
VALID_PHONES = [
    # text, digits, parentheses, dashes, international
    ("(555) 123-4567", "5551234567", "(555) 123-4567", "555-123-4567", "+15551234567"),
    ("5551234567.0", "5551234567", "(555) 123-4567", "555-123-4567", "+15551234567"),
    ("1-555-222-3333", "5552223333", "(555) 222-3333", "555-222-3333", "+15552223333"),
    ("15552223333", "5552223333", "(555) 222-3333", "555-222-3333", "+15552223333"),
    ("555 444\t5555", "5554445555", "(555) 444-5555", "555-444-5555", "+15554445555"),
    ("25552223333", "25552223333", "(255) 522-23333", "255-522-23333", "+125552223333"),
    ("555123456789", "555123456789", "(555) 123-456789", "555-123-456789", "+1555123456789"),
]
#: Text, value kept, whether it is an error.
OTHER_PHONES = [
    (None, None, False), ("", "", False), (" ", " ", False), ("nan", "nan", False), ("NaN", "NaN", False), ("()", "()", False),
    ("123.0", "123", True), ("123456789", "123456789", True), ("555.987.6543", "555.987.6543", True),
    ("+1 (743) 555-3824", "+1 (743) 555-3824", True), ("(555) 123-4567²", "(555) 123-4567²", True),
    ("555-123-4567 x123", "555-123-4567 x123", True),
]


@pytest.mark.parametrize("form,mode", [(1, "digits_only"), (2, "parens"), (3, "dashes"), (4, "e164")])
def test_phone_forms(spark, form, mode):
    want = {case[0]: (case[form], False) for case in VALID_PHONES} | {text: (value, error) for text, value, error in OTHER_PHONES}
    df = spark.createDataFrame([(p,) for p in want], "p string")
    res = normalize_phone("p", mode)
    assert {r["p"]: (r["v"], r["e"]) for r in df.select("p", res["value"].alias("v"), res["error"].alias("e")).collect()} == want


def test_split_parts_match_python(spark):
    seps = [" - ", "--", ";", "|", ","]
    # Made-up tag lists with leading, trailing and overlapping separators.
    cases = [None, "", "a", "a - b", "a--b", "-a-", "--a--", "a - -b", "vip / b2b", ";a;", "a ;| b", "a---b", " x , y "]
    tags = [r["tags"] for r in _contacts(spark, "odd").select("tags").collect()]
    df = spark.createDataFrame([(t,) for t in cases + tags], "t string")
    for r in df.select("t", split_parts("t", seps).alias("p")).collect():
        assert r["p"] == ref.split_parts(r["t"], seps), r["t"]


def test_predicate_leaves_match_python(spark):
    df = _contacts(spark, "odd")
    conds = {
        "ne": Condition("company", "not_empty"),
        "eq": Condition("status", "equals", "active"),
        "neq": Condition("status", "not_equals", "inactive"),
        "has": Condition("note", "contains", "refund"),
        "alpha": Condition("name", "alpha_only"),
        "gt": Condition("note", "word_count", "gt:20"),
        "bad": Condition("note", "word_count", "gt:x"),
    }
    got = df.select("company", "status", "note", "name", *[compile_condition(c, df).alias(k) for k, c in conds.items()]).collect()
    for r in got:
        assert r["ne"] == (ref.v(r["company"]) != "")
        assert r["eq"] == (ref.v(r["status"]) == "active")
        assert r["neq"] == (ref.v(r["status"]) != "inactive")
        assert r["has"] == ("refund" in ref.v(r["note"]))
        name = ref.v(r["name"])
        assert r["alpha"] == (name != "" and all(ch.isalpha() or ch == " " for ch in name)), name
        assert r["gt"] == (ref.words(r["note"]) > 20)
        assert r["bad"] is False
