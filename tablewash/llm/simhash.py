"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A document's 64-bit fingerprint is the bitwise majority of its shingles' hashes. To find
all fingerprints within ``distance`` bits of each other, the bits are dealt into parts and
each part gets its own threshold, such that the thresholds add up to ``distance`` minus the
number of parts plus one. Any two close fingerprints then agree in some part up to its
threshold. Correlated bits share a part, and dynamic programming picks the thresholds (and
the number of parts) with the least estimated work: more documents lead to fewer, wider
parts, so buckets stay small.

Fingerprints that share a bucket are compared in blocks of bounded size, and a block
returns only enough links to hold its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.components import connected_components
from tablewash.llm.tables import kept, read_table

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
#: Fingerprints of one bucket that a task compares with as many others at a time.
BLOCK = 1024
#: Cost of writing and shuffling one bucket entry, in comparisons.
ENTRY_COST = 200


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the shingles' XXH64 hashes; zero for a text without words."""
    parts = (text or b"").lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]]
    width = min(words, len(parts))
    digest, counts, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(parts) - width + 1
    for at in range(0, total, 1 << 16):
        upto = min(at + (1 << 16), total)
        hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts[at:upto], ends[at + width - 1 : upto + width - 1], strict=True)), np.uint64, upto - at)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as a signed long) per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["id", "fingerprint"])

    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long").withColumnRenamed("id", id_col)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_counts(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How often each two of the 64 bits are set together, and the number of fingerprints; over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(64 * 64 + 1)
        for batch in batches:
            bits = _bits(np.ascontiguousarray(batch.column(0).to_numpy())).astype(np.float32)
            total[:-1] += (bits.T @ bits).ravel()
            total[-1] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "n"])

    cells = np.zeros(64 * 64 + 1)
    for cell, n in prints.mapInArrow(run, "cell long, n double").groupBy("cell").sum("n").collect():
        cells[cell] = n
    return cells[:-1].reshape(64, 64), int(cells[-1])


def plan_masks(together: np.ndarray, n: int, distance: int) -> list[int]:
    """Bits that two fingerprints must share, one mask for each kind of bucket.

    Two fingerprints within ``distance`` bits agree under at least one mask."""
    n = max(n, 1)  # without fingerprints every plan would cost nothing
    share = np.diag(together) / n
    agree = share**2 + (1 - share) ** 2
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    best: tuple[float, list[int]] = (np.inf, [])
    for parts in range(2, distance + 2):
        free, groups = set(range(64)), []
        for i in range(parts):
            group = [max(free, key=lambda b: (agree[b], -b))]
            free.discard(group[0])
            while len(group) < (64 + i) // parts:
                group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
                free.discard(group[-1])
            groups.append(group)
        # plans[k]: least cost of the parts so far with thresholds that add up to k; -1 leaves a part out.
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            # ways[k]: expected share of pairs that agree in all of the group but k ignored bits, over all choices of these.
            ways = np.array([1.0])
            for b in group:
                ways = np.append(ways * agree[b], 0) + np.append(0, ways)
            cost = {-1: 0.0} | {t: ENTRY_COST * n * comb(len(group), t) + n * n / 2 * ways[t] for t in range(min(distance, 3) + 1)}
            grown: dict[int, tuple[float, list[int]]] = {}
            for k, (paid, chosen) in plans.items():
                for t, price in cost.items():
                    if paid + price < grown.get(k + t, (np.inf,))[0]:
                        grown[k + t] = (paid + price, [*chosen, t])
            plans = grown
        price, thresholds = plans.get(distance - parts + 1, (np.inf, []))
        if price < best[0]:
            masks = [
                sum(1 << b for b in group if b not in ignored)
                for group, t in zip(groups, thresholds, strict=True) if t >= 0
                for ignored in map(set, combinations(group, t))
            ]
            best = (price, masks)
    return best[1]


def star_links(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of close fingerprints to its first member: fewer than there are members."""
    members = np.unique(members)
    near = np.empty((len(members), len(members)), bool)
    for at in range(0, len(members), 256):
        near[at : at + 256] = np.bitwise_count(members[at : at + 256, None] ^ members[None]) <= distance
    label = np.arange(len(members))
    while True:
        lower = np.where(near, label[None], len(members)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    joined = label != np.arange(len(members))
    return members[joined], members[label[joined]]


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fingerprint) within ``distance`` bits."""
    masks = plan_masks(*bit_counts(prints), distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("value")) for i, m in enumerate(signed)]))
    entries = prints.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*")
    large = entries.groupBy("mask", "value").count().where(F.col("count") > BLOCK)
    large = kept(large.select("mask", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-buckets")
    # A large bucket is cut into blocks; each entry goes to every pair of blocks that holds its own.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    )
    dealt = entries.join(large, ["mask", "value"], "left").select("fingerprint", "mask", "value", F.explode(pairs).alias("pair"))
    buckets = dealt.groupBy("mask", "value", "pair").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            found = [star_links(part, distance) for part in np.split(values, ends[:-1])]
            a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.uint64)]).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) per row: rows linked by close fingerprints, directly or through others,
    share the smallest id among them. Texts without words have fingerprint zero and link like any other;
    null ids are kept and never name a group that has another id. An empty table gives none."""
    rows = kept(fingerprints(df, id_col, text_col, words), "fingerprints")
    first = kept(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(first.select("fingerprint"), distance))
    linked = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = kept(linked.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    named = kept(linked.join(smallest, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``df`` without near duplicates: of each group the row with the smallest id stays, unchanged.

    Rows are told apart by id and text, so rows that share an id stand for themselves. Of equal
    rows one stays. A row without an id stays only if its whole group has none."""
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = df.select("*", key.alias("_row_key"))
    groups = near_duplicate_groups(keyed, "_row_key", text_col, words, distance)
    rows = groups.groupBy("_row_key").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("component_id"))
    odd = kept(rows.select("_row_key", (F.col("component_id") == F.col("_row_key")).alias("stays"), "n").where("not stays or n > 1"), "near-duplicates")
    repeated = odd.where("stays").select("_row_key")
    left = keyed.join(odd.select("_row_key"), "_row_key", "left_anti").select(df.columns)
    if repeated.isEmpty():
        return left
    return left.unionByName(keyed.join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(df.columns))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document its group reaches."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
