"""Fill-in-the-middle training texts: a document's middle moved behind its prefix and suffix.

A document is cut into units (a word with the white space before it) and at two of their ends.
Pieces of whole units are keyed by document and place in the output. Spark partitions them by
document and sorts them inside each partition, so a task streams a document's output in order
and never holds more than a piece. Sorting the same partition again by original place restores
the text; no second shuffle is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: Percent of documents left as they are, and percent of the others with the suffix first.
PLAIN, SUFFIX_FIRST = 50, 80
#: Units in a piece, and bytes of pieces handed on at once.
PIECE, HANDED_ON = 4096, 1 << 22
#: Original order of a document's parts; the last one closes it.
_PARTS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_END = 3


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where each unit ends in the bytes of a text; white space after the last word is a unit."""
    space = (text == 32) | ((text >= 9) & (text <= 13))
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def _draw(id_text: Column, seed: int, group: int) -> Column:
    """The ``group``-th (from 0) eight hex digits of the document's hash as a number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_text, F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _sections(text: np.ndarray, form: str, first: int, second: int) -> tuple[str, int, int | None, int | None, list]:
    """(form, units, characters of prefix and middle, output order of (marker, start, end) in unit ends)."""
    ends = np.concatenate([[0], unit_ends(text)])
    n = len(ends) - 1
    raw = text.tobytes()
    if n == 0 or any(marker in raw for marker in _PARTS):
        form = "plain"
    if form == "plain":
        return form, n, None, None, [(b"", ends)]
    low, high = sorted((first % (n + 1), second % (n + 1)))
    prefix, middle, suffix = (PREFIX, ends[: low + 1]), (MIDDLE, ends[low : high + 1]), (SUFFIX, ends[high:])
    order = [suffix, prefix, middle] if form == "spm" else [prefix, suffix, middle]
    return form, n, _characters(text[: ends[low]]), _characters(text[ends[low] : ends[high]]), order


def output_pieces(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """The transformed documents as pieces, each document's in one partition and in output order.

    Columns: ``row`` (tells input rows apart, also those that share an id), ``id``, ``form`` (plain,
    psm or spm), ``n`` units, ``prefix_chars``, ``middle_chars``, ``place`` and ``piece`` (UTF-8).
    Markers are pieces of their own. A null text is empty. Texts that are empty or hold a marker
    stay plain. An empty table gives no rows; other columns are ignored."""
    draw = [_draw(F.col(id_col).cast("string"), seed, i) for i in range(4)]
    form = F.when(draw[2] % 100 >= 100 - plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    source = df.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        form.alias("form"), draw[0].alias("first"), draw[1].alias("second"),
    )
    id_type = source.schema["id"].dataType
    names = ["row", "id", "form", "n", "prefix_chars", "middle_chars", "place", "piece"]
    schema = T.StructType([
        T.StructField(name, kind) for name, kind in zip(names, [T.LongType(), id_type, T.StringType(), *[T.LongType()] * 4, T.BinaryType()], strict=True)
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, facts, places, pieces, size = [], [], [], [], 0

            def made() -> pa.RecordBatch:
                columns = [pa.array([f[i] for f in facts], t) for i, t in enumerate((pa.string(), *[pa.int64()] * 3))]
                owner = pa.array(owners, pa.int64())
                return pa.RecordBatch.from_arrays(
                    [batch.column("row").take(owner), batch.column("id").take(owner), *columns, pa.array(places, pa.int64()), pa.array(pieces, pa.binary())], names=names
                )

            draws = zip(*(batch.column(c).to_pylist() for c in ("form", "first", "second")), strict=True)
            for i, (value, drawn) in enumerate(zip(batch.column("text"), draws, strict=True)):
                text = np.frombuffer(value.as_buffer(), np.uint8)
                *fact, order = _sections(text, *drawn)
                place = 0
                for marker, ends in order:
                    edges = [*ends[:-1:PIECE].tolist(), int(ends[-1])]
                    parts = [marker] * bool(marker) + [text[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
                    for part in parts or [b""]:
                        owners.append(i)
                        facts.append(fact)
                        places.append(place)
                        pieces.append(part)
                        place, size = place + 1, size + len(part)
                        if size >= HANDED_ON:
                            yield made()
                            owners, facts, places, pieces, size = [], [], [], [], 0
            if owners:
                yield made()

    return source.mapInArrow(run, schema).repartition("row").sortWithinPartitions("row", "place")


def infilled(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, form, text) of every document with its middle moved; options as for ``output_pieces``."""
    pieces = output_pieces(df, id_col, text_col, **options)
    schema = T.StructType([T.StructField(id_col, pieces.schema["id"].dataType), T.StructField("form", T.StringType()), T.StructField("text", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, head, parts = None, None, []

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([head.column("id"), head.column("form"), pa.array([b"".join(parts)], pa.binary())], names=[id_col, "form", "text"])

        for batch in batches:
            for i, (own, piece) in enumerate(zip(batch.column("row").to_pylist(), batch.column("piece").to_pylist(), strict=True)):
                if own != row:
                    if parts:
                        yield made()
                    row, head, parts = own, batch.slice(i, 1), []
                parts.append(piece)
        if parts:
            yield made()

    return pieces.mapInArrow(run, schema).withColumn("text", F.col("text").cast("string"))


def digests(pieces: DataFrame) -> DataFrame:
    """Per document of ``output_pieces``: its facts, ``output_sha256``, and ``restored_sha256`` of the text rebuilt from the output."""
    facts = ["row", "id", "form", "n", "prefix_chars", "middle_chars"]
    kinds = {c: pieces.schema[c].dataType for c in facts}
    turned = T.StructType([*[T.StructField(c, t) for c, t in kinds.items()], T.StructField("part", T.LongType()), T.StructField("place", T.LongType()), T.StructField("piece", T.BinaryType())])
    final = T.StructType([*[T.StructField(c, t) for c, t in kinds.items()], T.StructField("output_sha256", T.StringType()), T.StructField("restored_sha256", T.StringType())])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gives each piece the place of the part it belongs to, as the markers before it tell, and closes a document with its output's digest."""
        row, last, digest, part = None, None, None, 0

        def closing() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*last.columns[:6], pa.array([_END]), pa.array([0]), pa.array([digest.digest()], pa.binary())], names=turned.names)

        for batch in batches:
            parts, kept = [], []
            for i, (own, form, piece) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("row", "form", "piece")), strict=True)):
                if own != row:
                    if row is not None:
                        yield closing()
                    row, digest, part = own, hashlib.sha256(), 0
                digest.update(piece)
                last = batch.slice(i, 1)
                if form != "plain" and piece in _PARTS:
                    part = _PARTS[piece]
                else:
                    kept.append(i)
                    parts.append(part)
            mine = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*mine.columns[:6], pa.array(parts, pa.int64()), *mine.columns[6:]], names=turned.names)
        if row is not None:
            yield closing()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            ends, outputs, restored = [], [], []
            for i, (part, piece) in enumerate(zip(batch.column("part").to_pylist(), batch.column("piece").to_pylist(), strict=True)):
                if part == _END:
                    ends.append(i)
                    outputs.append(piece.hex())
                    restored.append(digest.hexdigest())
                    digest = hashlib.sha256()
                else:
                    digest.update(piece)
            mine = batch.take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*mine.columns[:6], pa.array(outputs, pa.string()), pa.array(restored, pa.string())], names=final.names)

    return pieces.mapInArrow(restore, turned).sortWithinPartitions("row", "part", "place").mapInArrow(finish, final)


def document_infills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its form, the sizes of its parts, and digests of its output and of the text restored from it."""
    found = digests(output_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text")))
    return found.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
