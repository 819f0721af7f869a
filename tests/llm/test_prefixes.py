"""The prefix trie against a plain one, and the slot table it is built on."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np

from tablewash.llm import prefixes
from tablewash.llm.slots import SlotTable


def _plain_nodes(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as the query returns them."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        words = len([w for w in node[-1][1].split() if w]) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * words
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    )


def _rebuilt(rows):
    own = defaultdict(list)
    for c, turn, role, text in rows:
        own[c].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns, key=lambda t: t[0])] for c, turns in own.items()}
    lent = lambda c: zlib.crc32(str(c).encode()) % 4
    return {c: own.get(c - c % 20, [])[: lent(c)] + turns[lent(c) :] for c, turns in own.items()}


def _result(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in df.collect())


def test_slots_are_dense_and_notice_strangers():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all() and len(SlotTable(keys[:0]).slots(keys[:5])) == 5


def test_equals_a_plain_trie(spark, tmp_path):
    # Made-up chats: a very common opening, whole copies, one long chat, odd turns and an absent family head.
    rng = random.Random(3)
    rows = []
    for c in range(400):
        if c in (20, 45):
            continue
        opening = [("user", "hello  there"), ("bot", "hi")] if c % 3 == 0 else []
        turns = opening + [("user", rng.choice("abcdef") * 2 + " x"), ("bot", rng.choice(["yes", "no no", ""]))] * rng.randint(0, 3) or [(None, None)]
        rows += [(c, t if t else None, *turn) for t, turn in enumerate(turns)]
    rows += [(500, t, "user", f"w{t} v") for t in range(150)]
    folder = str(tmp_path)
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, words string")
    table.write.parquet(f"{folder}/conversations.parquet")
    assert _result(prefixes.conversation_prefixes(spark, folder)) == _plain_nodes(_rebuilt(rows))


def test_shards_of_few_nodes_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "SHARD", 10)
    monkeypatch.setattr(prefixes, "ID_RANGE", 7)
    rows = [(c, t, "user", f"turn {t} of {c % (t + 1)}") for c in range(60) for t in range(c % 5)]
    df = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    found = prefixes.prefix_nodes(prefixes.chains(prefixes.turn_digests(df)))
    own = defaultdict(list)
    for c, _, role, text in rows:
        own[c].append((role, text))
    want = _plain_nodes(own)
    empty = hashlib.sha256(b"").hexdigest()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert _result(found.fillna(empty, ["ends_sha256"]).select(columns)) == want
    assert prefixes.prefix_nodes(prefixes.chains(prefixes.turn_digests(df.limit(0)))).collect() == []


def test_query_over_conversations(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "conversations.parquet")).select("conv_id", "turn", "role", "text").collect()
    assert _result(prefixes.conversation_prefixes(spark, sf_small)) == _plain_nodes(_rebuilt(rows))
