"""A made-up hot key holding a third of all rows: results stay whole and equal to
brute force under different partition counts."""

import random

import pytest

import plain_rules as ref
from tablewash.operators.order import sorted_positions, with_position
from tablewash.operators.squash import Strategy, squash


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(1, n + 1):
        # made-up contact rows: every third row shares one address
        email = "hot@x.example" if i % 3 == 0 else (None if i % 97 == 0 else f"p{rnd.randint(1, 600)}@x.example")
        name = rnd.choice(["Ann", "ann", "Bo", "", None, "Cy"])
        city = rnd.choice(["Oak", "oak ", "Elm", None, ""])
        tags = rnd.choice(["vip", "b2b", "", None, "vip"])
        out.append((i, email, name, city, tags))
    return out


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(), "row_id long, email string, name string, city string, tags string")


@pytest.mark.parametrize("partitions", ["3", "23"])
def test_squash_hot_key(spark, table, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r["row_id"]: r.asDict() for r in squash(
            table, ["email"], {"name": "majority", "city": Strategy("concatenate", "; ", True), "tags": Strategy("concatenate", ", ")}
        ).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = [dict(zip(["row_id", "email", "name", "city", "tags"], r)) for r in _rows()]
    want = ref.squash(rows, lambda r: r["email"], {"name": "majority", "city": ("concat", "; ", True), "tags": ("concat", ", ", False)})
    assert len(got) == len(want)
    for w in want:
        g = got[w["row_id"]]
        assert (g["n_rows"], g["name"], g["city"], g["tags"]) == (w["n_rows"], w["name"], w["city"], w["tags"])


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_positions_any_partitioning(spark, table, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        by_id = {r["row_id"]: r["pos"] for r in with_position(table.repartition(5), "row_id").collect()}
        by_city = {r["row_id"]: r["pos"] for r in sorted_positions(table, "city", ascending=False).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert by_id == {i: i for i in range(1, 3001)}
    order = sorted(_rows(), key=lambda r: (r[3] is None, tuple(-ord(ch) for ch in (r[3] or "")) + (1,), r[0]))
    assert by_city == {r[0]: p for p, r in enumerate(order, start=1)}


@pytest.mark.parametrize("order_range", [100_000, 7])
def test_concatenation_of_a_hot_group_in_ranges(spark, monkeypatch, order_range):
    from tablewash.operators import squash

    monkeypatch.setattr(squash, "ORDER_RANGE", order_range)
    rows = [(i, "hot" if i % 3 else f"k{i % 20}", [f"v{i % 11}", "", None][i % 7 % 3], f"n{i % 2}") for i in range(1, 900)] + [(2000, None, None, "x"), (2001, "lone", None, None)]
    df = spark.createDataFrame(rows, "row_id long, email string, tags string, name string")
    strategies = {"name": "last", "tags": squash.Strategy("concatenate", "+")}
    got = {r["row_id"]: tuple(r) for r in squash.squash(df.repartition(5), ["email"], strategies).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r[1] if r[1] is not None else r[0], []).append(r)
    want = {}
    for g in groups.values():
        name, tags = (g[-1][3], "+".join(r[2] for r in g if r[2])) if len(g) > 1 else (g[0][3], g[0][2])
        want[g[0][0]] = (g[0][0], g[0][1], len(g), name, tags)
    assert got == want
