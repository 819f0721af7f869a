"""Documents packed into training sequences of limited size.

A sequence holds so many tokens, so many documents and so much attention cost (the sum of the
squared lengths, as each document attends to itself only). The pieces of a group are placed
largest first. Of the open sequences with room for a piece in every respect, the one whose
remaining room fits it best takes it: either with the shortest vector of room left over, or
with the largest weighted product of room and need.

Groups are dealt at random and packed side by side. Each holds thousands of sequences, so that
the unfilled ones at its end don't count.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.llm.tables import kept, read_table
from tablewash.llm.word_ids import WordIds
from tablewash.llm.workers import held

END_ID = 1
#: Pieces packed together.
GROUP = 20_000


class Room(NamedTuple):
    """What a sequence can hold. The defaults for documents and cost leave the tokens to decide."""

    tokens: int = 4096
    documents: int = 4096
    cost: int = 4096**2


#: How much each kind of room counts in the choice of a sequence.
WEIGHTS = (1.0, 0.05, 0.05)


def pieces(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", size: int = Room().tokens, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """The token ids of each document and an end id, cut where a sequence of ``size`` is full.

    Columns: the document's id, ``piece`` from 0, ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids`` (little-endian 32-bit numbers). A null text is empty and gives just the end id."""
    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    source = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([T.StructField(id_col, source.schema[0].dataType), *[T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in names[1:]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(("word ids", definition), lambda: WordIds(definition))
        for batch in batches:
            owners, rows, waiting = [], [], 0

            def made() -> pa.RecordBatch:
                types = [pa.int64()] * 4 + [pa.binary()] * with_ids
                return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]], names=names)

            for i, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start : start + size]
                    owners.append(i)
                    rows.append((piece, start, len(part), zlib.crc32(part), *[part.tobytes()] * with_ids))
                    waiting += len(part) * with_ids
                if waiting > 1 << 21:
                    yield made()
                    owners, rows, waiting = [], [], 0
            if rows:
                yield made()

    return source.mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, room: Room = Room(), weights: tuple[float, ...] = WEIGHTS, by_product: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece. A piece that exceeds the room for tokens or cost by itself gets a sequence of its own."""
    limit, weight = np.array(room, float), np.array(weights)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = need.min(0) if len(need) else limit
    # Open sequences stand at the front of these arrays; full ones make place for the last.
    left, numbers, filled = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count, total = 0, 0
    for i in order:
        rest = left[:count] - need[i]
        fits = np.flatnonzero((rest >= 0).all(1))
        if len(fits):
            share = (left[fits] * need[i] if by_product else -(rest[fits] ** 2)) / limit**2
            at = fits[(share @ weight).argmax()]
        else:
            at = count
            left[at], numbers[at], filled[at] = limit, total, 0
            count, total = count + 1, total + 1
        sequence[i], offset[i] = numbers[at], filled[at]
        left[at] -= need[i]
        filled[at] += lengths[i]
        if (left[at] < smallest).any():
            count -= 1
            left[at], numbers[at], filled[at] = left[count], numbers[count], filled[count]
    return sequence, offset


def packed(cut: DataFrame, room: Room = Room(), **options) -> DataFrame:
    """``cut`` (any table with a column ``length``) with ``sequence_id`` and ``offset``; options as for ``best_fit``.

    ``cut`` is written first, so that rows stay in their groups if a task runs again."""
    cut = kept(cut, "pieces")
    groups = cut.count() // GROUP + 1
    dealt = cut.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = T.StructType([*cut.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["length"].to_numpy(), room, **options)
        number = table["_group"][0].as_py() << 32
        return table.drop_columns("_group").append_column("sequence_id", pa.array(sequence + number)).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(run, schema)


def sequences(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", room: Room = Room(), end_id: int = END_ID) -> DataFrame:
    """The training sequences: ``sequence_id``, ``ids`` (all token ids) and ``documents`` (id, piece and length in order)."""
    placed = packed(pieces(df, definition, id_col, text_col, room.tokens, end_id, with_ids=True), room)
    # A sequence is never larger than its room.
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(id_col).alias("id"), "piece", "length", "ids")))
    whole = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return whole.select("sequence_id", ids.alias("ids"), F.transform("parts", lambda p: F.struct(p["id"].alias("id"), p["piece"].alias("piece"), p["length"].alias("length"))).alias("documents"))


def word_tokenizer() -> str:
    """The JSON text of the tokenizer with word ends, from the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packed(pieces(read_table(spark, base_dir, "documents"), word_tokenizer())).withColumn("piece", F.col("piece").cast("int"))
