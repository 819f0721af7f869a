import pytest

from tablewash.operators.predicates import And, Condition, Not, Or, compile_condition, describe

# Made-up cells: null, blanks, Unicode padding and pattern characters.
CELLS = [None, "", "  ", "\t x \n", "x", "a b  c", " élan vital　", "a1", "a.b$c\\d", "Active", "active"]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame([(i, c, c) for i, c in enumerate(CELLS)], "row_id long, s string, t string")


def test_de_morgan_row_by_row(df):
    a, b = Condition("s", "not_empty"), Condition("t", "word_count", "gt:1")
    lhs = compile_condition(Not(And(a, b)), df)
    rhs = compile_condition(Or(Not(a), Not(b)), df)
    assert all(r[0] == r[1] for r in df.select(lhs, rhs).collect())


def test_missing_column_reads_empty_and_unknown_operator_fails(df):
    assert df.where(compile_condition(Condition("nope", "equals", ""), df)).count() == len(CELLS)
    with pytest.raises(ValueError):
        Condition("s", "matches", "x")


def test_never_null_and_not_equals_is_exact_negation(df):
    eq = compile_condition(Condition("s", "equals", "active"), df)
    ne = compile_condition(Condition("s", "not_equals", "active"), df)
    rows = df.select(eq.alias("eq"), ne.alias("ne")).collect()
    assert all(r["eq"] is not None and r["ne"] == (not r["eq"]) for r in rows)
    assert sum(r["eq"] for r in rows) == 1


TREES = {
    "Or(StringContains(s,x),StringContains(t,a))": Or(Condition("s", "equals", "x"), Condition("t", "contains", "a")),
    "StringContains(s,act)": Not(Or(Not(Condition("s", "contains", "act")), Condition("t", "word_count", "gt:1"))),
    "IsNotNull(t)": And(Or(Condition("s", "not_equals", "x"), Condition("t", "equals", "a1")), Not(Condition("t", "equals", ""))),
    "": Or(Condition("s", "equals", "x"), Not(Condition("t", "contains", "a"))),
}


@pytest.mark.parametrize("pushed", TREES)
def test_filters_reach_the_scan_through_or_and_not(spark, df, tmp_path, pushed):
    path = str(tmp_path / "cells")
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    out = stored.where(compile_condition(TREES[pushed], stored))
    plan = out._jdf.queryExecution().toString()
    assert pushed in plan
    if not pushed:
        assert "PushedFilters: []" in plan
    # The plain condition, without a table to push filters to, selects the same rows.
    assert {r[0] for r in out.collect()} == {r[0] for r in df.where(compile_condition(TREES[pushed])).collect()}
