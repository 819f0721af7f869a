"""Token ids of a corpus in a compact binary table.

Documents are tokenised in ascending id order, an end id follows each, and the ids are
packed by ``simple8b``. The table is written by Spark as Parquet, so any store works. A row
holds a run of whole documents:

* ``shard``, ``part``: the run's place; runs in this order give all ids
* ``ids``, ``lengths``: the documents and their numbers of token ids, the end id included
* ``words``: the packed 64-bit words, little-endian
* ``offsets``: where each block of 256 ids begins in ``words``
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.llm import simple8b
from tablewash.llm.tables import kept, read_table
from tablewash.llm.word_ids import WordIds
from tablewash.llm.workers import held
from tablewash.workspace import work_dir

END_ID = 0
#: Token ids after which a run is written.
RUN = 1 << 18
PACKED = "shard int, part int, ids array<long>, lengths array<long>, words binary, offsets array<long>"


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Packed words and block offsets; memory beyond the result is bounded."""
    words, offsets, total = [], [], 0
    for at in range(0, len(ids), RUN):
        packed, starts = simple8b.encode(ids[at : at + RUN])
        words.append(packed.astype("<u8").tobytes())
        offsets.append(starts + total)
        total += len(packed)
    return b"".join(words), np.concatenate(offsets) if offsets else np.empty(0, np.int64)


def write_tokens(df: DataFrame, definition: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Write the token table of ``df`` to the new folder ``path``.

    ``definition`` is the tokenizer's JSON text. Ids must be whole numbers; null ids come first and
    rows that repeat an id stand in order of their texts. A null or empty text is just the end id."""
    shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Bounds from the id column alone; a range partitioning would read the texts twice.
    bounds = source.agg(F.percentile_approx("id", [i / shards for i in range(1, shards)], 10_000)).first()[0] if shards > 1 else None
    shard = F.coalesce(F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]), lambda b: b < F.col("id"))), F.lit(0)) if bounds else F.lit(0)
    shard = F.when(F.col("id").isNull(), 0).otherwise(shard).cast("int")
    dealt = source.withColumn("shard", shard).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = held(("word ids", definition), lambda: WordIds(definition)), np.array([end_id], "<u4").tobytes()
        ids, found, size, part, shard = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            words, offsets = pack(np.frombuffer(b"".join(found), "<u4"))
            lengths = [len(f) // 4 for f in found]
            values = [[shard], [part], [ids], [lengths], [words], [offsets]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())), strict=True)], names=["shard", "part", "ids", "lengths", "words", "offsets"])

        for batch in batches:
            for doc, tokens, own in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text")), batch.column("shard").to_pylist(), strict=True):
                if ids and (size >= 4 * RUN or own != shard):
                    yield row()
                    ids, found, size, part = [], [], 0, part + 1
                shard = own
                ids.append(doc)
                found.append(tokens.tobytes() + end)
                size += len(found[-1])
        if ids:
            yield row()

    dealt.select("id", "text", "shard").mapInArrow(run, PACKED).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in a token table, from its decoded ids.

    ``start`` counts the ids of all documents before it."""
    table = spark.read.schema(PACKED).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, part, ids, lengths, words, offsets = (batch.column(i)[row] for i in range(6))
                lengths, offsets = lengths.values.to_numpy(), offsets.values.to_numpy()
                ends, packed = np.cumsum(lengths), np.frombuffer(words.as_buffer(), "<u8")
                values, blocks = np.empty(int(ends[-1]), "<u4"), RUN // simple8b.BLOCK
                for k in range(0, len(offsets), blocks):
                    low, high = offsets[k], offsets[k + blocks] if k + blocks < len(offsets) else len(packed)
                    at = k * simple8b.BLOCK
                    values[at : at + RUN] = simple8b.decode(packed[low:high], offsets[k : k + blocks] - low, min(RUN, len(values) - at))
                sums = [zlib.crc32(values[b - n : b]) for n, b in zip(lengths.tolist(), ends.tolist(), strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard.as_py(), np.int32)), pa.array(np.full(n, part.as_py(), np.int32)), ids.values, pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["shard", "part", "id", "inside", "n_tokens", "ids_crc32"],
                )

    documents = table.mapInArrow(run, "shard int, part int, id long, inside long, n_tokens long, ids_crc32 long")
    runs = table.select("shard", "part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    runs = kept(runs, "token-runs")
    # Runs are put in place inside their shard first, so that one task sees no more than the shards.
    shards = runs.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys[1:]).orderBy(keys[0]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", earlier("shard").alias("shard_start"))
    starts = kept(runs.select("shard", "part", earlier("part", "shard").alias("run_start")).join(shards, "shard"), "token-starts")
    placed = documents.join(starts, ["shard", "part"])
    return placed.select("id", (F.col("shard_start") + F.col("run_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token table of ``df`` under the checkpoint folder and return what ``read_tokens`` finds in it."""
    path = work_dir(df.sparkSession, "tokens")
    write_tokens(df, definition, path, id_col, text_col)
    return read_tokens(df.sparkSession, path).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The byte-level tokenizer's JSON text from the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: where its token ids start in the corpus, how many there are, and their checksum."""
    return tokenized(read_table(spark, base_dir, "documents"), default_tokenizer())
