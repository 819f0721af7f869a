"""Trie of conversation prefixes: what conversations share from their first turn on.

Each distinct sequence of first turns is a node. A conversation becomes a chain of digests, one
for each of its prefixes, and only digests and word counts are shuffled, never texts. Nodes are
numbered by a minimal perfect hash (``slots``); counts lie in flat arrays at these slots and are
added up from the deepest nodes to their parents.

The trie is cut where a prefix has more members than the square root of the number of
conversations. Below the cut, whole subtrees are dealt over shards. The few nodes above it are
one last shard, to which the others' roots pass their sums. So a first turn that a third of all
conversations share is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.mixing import word_count
from tablewash.llm.slots import SlotTable
from tablewash.llm.tables import kept, read_table

#: Digest of the prefix without turns.
ROOT = bytes(16)
#: Nodes in a shard, about.
SHARD = 200_000
#: Range of conversation ids whose decimal forms are joined in one piece.
ID_RANGE = 1 << 16
#: Conversations ``rebuilt`` in a row that take their first turns from the first of them, and the most turns taken.
FAMILY, MOST_TAKEN = 20, 3

_CHAIN = "conv_id long, digests array<binary>, words array<long>"
_NODE = "digest binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def turn_digests(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turn, digest, words) of every turn. Null roles and texts are empty; rows without a conversation are left out."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    framed = F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    return df.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.substring(F.unhex(F.sha2(framed, 256)), 1, 16).alias("digest"), word_count(text).alias("words"),
    )


def _chain(turns: list[tuple[bytes, int]]) -> tuple[list[bytes], list[int]]:
    """The digest of each prefix, the empty one first, and the words of its last turn."""
    digests, words = [ROOT], [0]
    for turn, n in turns:
        digests.append(hashlib.blake2b(digests[-1] + turn, digest_size=16).digest())
        words.append(n)
    return digests, words


def chains(turns: DataFrame, family: int = 1) -> DataFrame:
    """Each conversation's prefixes: digests and word counts, from the empty prefix on.

    Turns are ordered by ``turn``, null first, and by digest where that repeats. With ``family``
    over 1, conversation c starts with up to ``MOST_TAKEN`` turns of conversation c - c % family
    in place of its own first ones, as many as its id's checksum says (see ``conversation_prefixes``)."""
    head = F.col("conv_id") - F.col("conv_id") % family
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_TAKEN + 1) if family > 1 else F.lit(0)
    # The conversation that lends its turns comes first in its family.
    order = ["head", F.col("conv_id") != F.col("head"), "conv_id", F.col("turn").asc_nulls_first(), "digest"]
    dealt = turns.select(head.alias("head"), "conv_id", taken.cast("int").alias("taken"), "turn", "digest", "words").repartition("head").sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lent_by, lent, own, current = None, [], [], None
        found: list[tuple[int, list[bytes], list[int]]] = []

        def close() -> None:
            nonlocal lent_by, lent
            head, conv, taken = current
            if conv == head:
                lent_by, lent = head, own[:MOST_TAKEN]
            found.append((conv, *_chain((lent[:taken] if lent_by == head else []) + own[taken:])))

        def made() -> pa.RecordBatch:
            types = (pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()))
            out = pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], names=["conv_id", "digests", "words"])
            found.clear()
            return out

        for batch in batches:
            for *conv, digest, words in zip(*(batch.column(c).to_pylist() for c in ("head", "conv_id", "taken", "digest", "words")), strict=True):
                if conv != current:
                    if current:
                        close()
                    current, own = conv, []
                own.append((digest, words))
            if found:
                yield made()
        if current:
            close()
            yield made()

    return dealt.select("head", "conv_id", "taken", "digest", "words").mapInArrow(run, _CHAIN)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """16-byte values as two 64-bit numbers each; null as zeros."""
    return np.frombuffer(b"".join(v or ROOT for v in column.to_pylist()), np.uint64).reshape(-1, 2)


def add_up(nodes: pa.Table) -> pa.Table:
    """Sums over subtrees for one shard of distinct nodes.

    ``nodes`` has digest, parent, depth, words, conv_id (smallest member), n_convs, and what
    subtrees outside the shard add: n_children, n_leaves and saved_tokens."""
    keys = _digests(nodes["digest"])
    table = SlotTable(keys)
    slot = table.slots(keys)
    number = {c: nodes[c].to_numpy() for c in ("depth", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    at = {}
    for name, values in number.items():
        at[name] = np.zeros(len(keys), np.int64)
        at[name][slot] = values
    parent = np.full(len(keys), -1, np.int64)
    inner = number["depth"] > 0
    parent[slot[inner]] = table.slots(_digests(nodes["parent"])[inner])
    has_parent = parent >= 0
    at["n_children"] += np.bincount(parent[has_parent], minlength=len(keys))
    at["n_leaves"][at["n_children"] == 0] = 1
    at["saved_tokens"] += (at["n_convs"] - 1) * at["words"]
    order = np.argsort(-at["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(at["depth"][order])) + 1):
        level = level[has_parent[level]]
        for total in ("n_leaves", "saved_tokens"):
            np.add.at(at[total], parent[level], at[total][level])
    parent_conv = pa.array(at["conv_id"][np.maximum(parent, 0)], mask=~has_parent) if len(keys) else pa.array([], pa.int64())
    columns = [nodes["digest"], nodes["parent"], pa.array(number["depth"]), pa.array(number["conv_id"]), parent_conv.take(pa.array(slot))]
    columns += [pa.array(at[c][slot]) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return pa.table(columns, names=[f.split()[0] for f in _NODE.split(", ")])


def _members(ends: DataFrame) -> DataFrame:
    """(digest, ends_sha256) of the ascending, comma-joined ids in ``ends`` (digest, conv_id).

    Ids are joined in ranges first, so that even a node at which a third of all conversations
    end leaves its last task only pieces of text to hash."""
    piece = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("digest", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(piece.alias("piece"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for digest, piece in zip(batch.column("digest").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                if digest != current:
                    if current is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = digest, hashlib.sha256(piece.encode())
                else:
                    sha.update(b"," + piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["digest", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([sha.hexdigest()])], names=["digest", "ends_sha256"])

    return pieces.repartition("digest").sortWithinPartitions("digest", "range").select("digest", "piece").mapInArrow(run, "digest binary, ends_sha256 string")


def _counted(rows: DataFrame, *shard: str) -> DataFrame:
    """Distinct nodes with their number of members and smallest member."""
    first = lambda c: F.min(c).alias(c)
    return rows.groupBy(*shard, "digest").agg(first("parent"), first("depth"), first("words"), first("conv_id"), F.count(F.lit(1)).alias("n_convs"))


def prefix_nodes(chained: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``chained`` (the result of ``chains``).

    ``digest`` and ``parent`` link the nodes; ``conv_id`` is the smallest member, ``ends_sha256``
    hashes the ids of members that end here, null if none does. No conversations give no nodes."""
    chained = kept(chained, "chains")
    step = F.transform("digests", lambda d, i: F.struct(
        d.alias("digest"), F.when(i > 0, F.get("digests", i - 1)).alias("parent"), i.cast("long").alias("depth"), F.get("words", i).alias("words")
    ))
    members = chained.select("conv_id", F.inline(step))
    # Nodes above the cut: no more than the square root of the conversations at each depth.
    cut = F.sqrt(chained.agg(F.count(F.lit(1))).scalar())
    top = kept(_counted(members).where(F.col("n_convs") > cut), "shared-prefixes")
    shared = members.join(top.select("digest"), "digest").groupBy("conv_id").agg(F.count(F.lit(1)).cast("int").alias("shared"))
    below = chained.join(shared, "conv_id", "left").withColumn("shared", F.coalesce("shared", F.lit(0)))
    below = below.select("conv_id", F.get("digests", F.col("shared")).alias("subtree"), F.inline(F.slice(step, F.col("shared") + 1, F.size("digests"))))
    low = kept(_counted(below, "subtree"), "own-prefixes")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    shards = F.greatest(F.ceil(F.lit(low.count() / SHARD)), F.lit(1))
    low = low.withColumn("shard", F.pmod(F.xxhash64("subtree"), shards)).drop("subtree").select("*", *nothing)
    low = kept(low.groupBy("shard").applyInArrow(add_up, _NODE), "own-nodes")
    passed = low.where("parent_conv_id is null and parent is not null").groupBy(F.col("parent").alias("digest")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    high = top.join(passed, "digest", "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
    high = kept(high.groupBy(F.lit(0).alias("shard")).applyInArrow(add_up, _NODE), "shared-nodes")
    above = high.select(F.col("digest").alias("parent"), F.col("conv_id").alias("_above"))
    low = low.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).drop("_above")
    ends = _members(chained.select(F.element_at("digests", -1).alias("digest"), "conv_id"))
    return high.unionByName(low).join(ends, "digest", "left")


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct prefix of the conversations: members, children, leaves, and the words that storing it once saves.

    The conversations share few turns as they come. So each family of twenty ids takes up to three
    first turns from its first conversation."""
    nodes = prefix_nodes(chains(turn_digests(read_table(spark, base_dir, "conversations")), FAMILY))
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_ends).alias("ends_sha256")
    )
