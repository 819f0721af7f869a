"""Near-duplicate groups, benchmark leaks and top-k search against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablewash.llm import contamination, simhash, topk
from tablewash.llm.components import connected_components


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick\tbrown fox É jumps over".split()
    lowered = [w.lower() if w.isascii() else w for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[i : i + 4]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint("The quick\tbrown  fox É jumps over".encode()) == want
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("n,distance", [(3000, 4), (10**9, 4), (1000, 2)])
def test_masks_cover_every_close_pair(n, distance):
    rng = np.random.default_rng(3)
    together = np.full((64, 64), n / 4) + np.diag(np.full(64, n / 4))
    masks = simhash.plan_masks(together, n, distance)
    for _ in range(3000):
        flipped = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
        assert any(flipped & m == 0 for m in masks)


def _groups(prints, distance):
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= distance and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that the crowd below fills several blocks
    rng = random.Random(5)
    crowd, prints = rng.getrandbits(64), set()
    while len(prints) < 120:
        prints.add(crowd ^ sum(1 << rng.randrange(12) for _ in range(3)) if len(prints) < 80 else rng.getrandbits(64))
    prints = sorted(prints)
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    links = simhash.near_links(df)
    assert links.count() < 20 * len(prints)
    roots = {n & (1 << 64) - 1: r for n, r in connected_components(links).collect()}
    want = _groups(prints, 4)
    got = [roots.get(p, p) for p in prints]
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 50)]
    roots = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert len({roots[i] for i in range(100, 141)}) == 1 == len({roots[i] for i in range(1, 50)}) and len(set(roots.values())) == 2


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (2, "A b  c d e f"), (7, "x"), (8, None), (9, ""), (7, "x"), (11, "other words stand here")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, fingerprint string")
    kept = simhash.keep_one_of_each(df)
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 8, 11]
    assert simhash.keep_one_of_each(df.limit(0)).collect() == []
    # Texts that share an id are judged each for itself; of copies without an id one stays.
    rows = [(5, "one text of five words"), (5, "quite another text stands here"), (None, "a copy without any id"), (None, "a copy without any id"), (3, "one text of five words")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == set(rows[1:3] + rows[4:]) and kept.count() == 3


def test_leaks_are_found_and_others_left_alone(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((5, 9, 30, 60, 3))] + [(9, None), (10, "")]
    filler = " ".join(word() for _ in range(3000))
    half = " ".join(items[3][1].split()[:30])
    docs = [(i, f"{filler}\n{text.upper()}! {filler}") for i, text in items[:5]] + [(20, half), (21, filler), (22, None), (None, items[0][1]), (0, filler)]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark)
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found.collect()) == [(i, i, 1.0) for i in range(5)]
    clean = contamination.without_contamination(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r["doc_id"] or -1 for r in clean.collect()) == [-1, 4, 20, 21, 22]
    assert contamination.find_contamination(docs.limit(0), benchmark).collect() == []
    assert contamination.find_contamination(docs, benchmark.limit(0)).collect() == []


def test_short_items_match_whole(spark):
    texts = ["Answer: yes, in the morning.", "in the late morning", "我们今天去北京大学", "今天", "yes", "", None, "…"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = ["in the morning", "Yes!", "今天去北京大学", "", None, "...", "absent"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (0, 1), (2, 2), (4, 1)]
    assert sorted(r["doc_id"] for r in contamination.without_contamination(docs, benchmark).collect()) == [0, 1, 3, 4, 5, 6, 7]


def test_contamination_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(12)]
    items = {i: [str(w) for w in rng.choice(words, n)] for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 14, 30, 60])}
    docs = {}
    for i in range(200):  # each document holds one item with up to two words changed
        item = list(items[i % 10])
        for at in rng.integers(0, len(item), i % 3):
            item[at] = "other"
        docs[i] = [*map(str, rng.choice(words, 20)), *item, *map(str, rng.choice(words, 20))]

    def shingles(text, n):
        return {tuple(text[k : k + n]) for k in range(len(text) - n + 1)}

    want = set()
    for d, text in docs.items():
        for i, item in items.items():
            n = min(5, len(item))
            whole = shingles(item, n)
            if len(whole & shingles(text, n)) >= 0.8 * len(whole):
                want.add((d, i))
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r["doc_id"], r["item_id"]) for r in contamination.find_contamination(*tables).collect()} == want
    assert len(want) > 100


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 40)
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, (300, 8)) * rng.exponential(1, (300, 1))
    x[50:90] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (None, [1.0] * 8), (5, x[5].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    got = {}
    for r in topk.top_products(df, F.col("id") % 10 == 0, k=6).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["id"]))
    whole = np.floor(64 * x).astype(int)
    assert got == {q: sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:6] for q in range(0, 300, 10)}
    assert topk.top_products(df.limit(0), F.lit(True)).collect() == []
    assert topk.top_products(df.where("vec_id < 3"), F.col("id") == 0, k=6).count() == 2


def test_top_products_never_gather_vectors_in_the_driver(spark):
    df = spark.range(300).selectExpr("id vec_id", "array(sin(id), cos(id)) embedding")
    found = topk.top_products(df, F.col("id") % 10 == 0)
    assert found.count() == 600
    assert "Broadcast" not in found._jdf.queryExecution().toString()
