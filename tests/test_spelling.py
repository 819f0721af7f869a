"""Spellings of one term, and names one character apart. All rows are made up."""

from itertools import combinations

from tablewash.operators.spelling import apply_spellings, one_edit_pairs, spelling_rules


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_names_one_character_apart(spark):
    names = ["Ann", "ann ", "Anne", "Anna", "Nan", "anN  lee", "Ann Lee", "Ann Le", "a", "b", "ab", "ba", "ñandu", "nandu", "aab", "ab", "", "  ", None, "x" * 3000, "x" * 2999]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    folded = [" ".join(n.lower().split()) for n in names if n and n.strip()]
    want = sorted((a, b, folded.count(a), folded.count(b)) for a, b in combinations(sorted(set(folded)), 2) if one_edit(a, b))
    assert sorted(tuple(r) for r in one_edit_pairs(df, "name").collect()) == want
    assert one_edit_pairs(df.limit(0), "name").collect() == []


def test_most_frequent_spelling_wins(spark, tmp_path):
    cells = ["Rome", " Rome", "ROME", "new  york", "New York", None, " \t", "Åre", "åre", "Are"]
    df = spark.createDataFrame(list(enumerate(cells)), "row_id long, city string")

    def standard(table, name):
        path = str(tmp_path / name)
        spelling_rules(table, ["city"]).write.parquet(path)
        rules = spark.read.parquet(path)
        return apply_spellings(table, rules, ["city"]), rules

    out, rules = standard(df, "first")
    got = [r["city"] for r in out.orderBy("row_id").collect()]
    assert got == ["Rome", "Rome", "Rome", "New York", "New York", None, "", "Åre", "Åre", "Are"]
    assert {tuple(r) for r in rules.collect()} == {("city", "ROME", "Rome", 1), ("city", "new  york", "New York", 1), ("city", "åre", "Åre", 1)}
    assert standard(out, "second")[1].count() == 0
