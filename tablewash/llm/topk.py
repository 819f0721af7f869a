"""Exact search for the vectors with the largest inner products.

Queries are dealt into tiles and candidates into lanes; each pair of both is a cell, searched
by one task. A cell's candidates arrive in blocks sorted by length, longest first, and the
task keeps the ``k`` best results of each query so far. A candidate is dropped when even the
Cauchy-Schwarz bound can't reach a query's k-th best score: first by the lengths alone, which
drops whole blocks, then by a partial sum over the leading dimensions plus the lengths of what
is left. The dimensions are rotated to the data's singular directions, so the leading ones
carry most of the sum. What remains is scored in whole numbers; the bounds only save work and
never decide. No vector goes through the driver, and a task holds one tile and one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.llm.tables import kept, read_table

K = 20
SCALE = 64
EVERY = 20
#: Vectors in a block, and queries in a tile.
CANDIDATES, QUERIES = 1024, 16384
#: Candidates in a lane: at least so many blocks to be worth a task, and at most so many.
LANE_BLOCKS = 16, 512
#: Queries scored at once.
ROWS = 512
#: Score of a place that no candidate has taken.
NONE = -(2**63) + 1
_PACKED = "reach double, ids binary, vectors binary"


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(id, vector) with floor(scale * x) for each component x.

    Null vectors, and those that hold null or non-finite components, are left out. Of rows that
    repeat an id the smallest vector stays."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = df.where(F.col(id_col).isNotNull() & vector.isNotNull() & finite)
    return good.groupBy(F.col(id_col).alias("id")).agg(F.min(F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))))).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(column)), lengths), np.concatenate([np.arange(n) for n in lengths] or [[]]).astype(int)] = values
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The data's singular directions as columns, strongest first, from all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "n"])

    gram = np.zeros(width * width)
    for cell, n in vectors.select("vector").mapInArrow(run, "cell long, n double").groupBy("cell").sum("n").collect():
        gram[cell] = n
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1].copy()


def _narrow(x: np.ndarray) -> np.ndarray:
    """``x`` in the smallest type that holds its values."""
    return x.astype(np.result_type(np.min_scalar_type(min(x.min(initial=0), -1)), np.min_scalar_type(-x.max(initial=0) - 1)))


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x.astype(float) ** 2).sum(1))


def _blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Sorted vectors packed ``size`` to a row, with the length of the longest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, count = [], [], 0

        def row() -> pa.RecordBatch:
            x = np.concatenate(rows)
            values = [float(_lengths(x).max())], [np.concatenate(ids).tobytes()], [_narrow(x).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["reach", "ids", "vectors"])

        for batch in batches:
            start = 0
            while start < batch.num_rows:
                piece = batch.slice(start, size - count)
                ids.append(piece.column(0).to_numpy())
                rows.append(_matrix(piece.column(1), width))
                count, start = count + piece.num_rows, start + piece.num_rows
                if count == size:
                    yield row()
                    ids, rows, count = [], [], 0
        if count:
            yield row()

    return vectors.select("id", "vector").mapInArrow(run, _PACKED)


def _unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, f"i{len(vectors) // (len(numbers) * width)}").reshape(-1, width)


class Best:
    """The ``k`` best candidates of each query among the blocks seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.rotation, self.k = ids, queries, rotation, k
        self.lead = max(1, len(rotation) // 4)
        self.lengths = _lengths(queries)
        turned = queries @ rotation
        self.leading, self.left = turned[:, : self.lead], np.sqrt((turned[:, self.lead :] ** 2).sum(1))
        self.largest = np.abs(queries.astype(float)).max(initial=0)
        self.scores = np.full((len(ids), k), NONE)
        self.others = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, other_ids: np.ndarray, others: np.ndarray, reach: float) -> None:
        """Take a block of candidates no longer than ``reach`` into account."""
        able = np.flatnonzero(self.lengths * reach * (1 + 1e-9) >= self.scores[:, -1])
        if not len(able):
            return
        # Floating point sums whole numbers exactly up to 2^24 or 2^53.
        limit = self.largest * np.abs(others.astype(float)).max(initial=0) * others.shape[1]
        exact = np.float32 if limit < 2**24 else float if limit < 2**53 else np.int64
        right, turned = others.astype(exact), others @ self.rotation
        leading, left = turned[:, : self.lead], np.sqrt((turned[:, self.lead :] ** 2).sum(1))
        near = every = np.arange(len(others))
        for at in range(0, len(able), ROWS):
            rows = able[at : at + ROWS]
            floors = self.scores[rows, -1]
            # Where the first queries' bounds drop next to nothing, the others' aren't worth their time.
            if at == 0 or len(near) < 0.9 * len(every):
                slack = 1e-6 * (1 + np.abs(floors.astype(float)) + self.lengths[rows] * reach)
                bound = self.leading[rows] @ leading.T + np.outer(self.left[rows], left)
                near = np.flatnonzero((bound >= (floors - slack)[:, None]).any(0))
            else:
                near = every
            if len(near):
                self._merge(rows, floors, self.queries[rows].astype(exact) @ right[near].T, other_ids[near])

    def _merge(self, rows: np.ndarray, floors: np.ndarray, products: np.ndarray, other_ids: np.ndarray) -> None:
        hit = products >= floors[:, None]
        # Of many hits only the best k count; one more, as a query may be among its own candidates.
        crowded = np.flatnonzero(hit.sum(1) > 2 * self.k + 1)
        if len(crowded):
            hit[crowded] &= products[crowded] >= -np.partition(-products[crowded], self.k, axis=1)[:, self.k, None]
        q, x = np.nonzero(hit)
        score, other = products[q, x].astype(np.int64), other_ids[x]
        better = (other != self.ids[rows[q]]) & ((score > floors[q]) | (other < self.others[rows[q], -1]))
        q, score, other = q[better], score[better], other[better]
        changed = np.unique(q)
        if not len(changed):
            return
        q = np.concatenate([np.repeat(changed, self.k), q])
        score = np.concatenate([self.scores[rows[changed]].ravel(), score])
        other = np.concatenate([self.others[rows[changed]].ravel(), other])
        order = np.lexsort((other, -score, q))
        starts = np.searchsorted(q[order], changed)
        kept_rows = order[starts[:, None] + np.arange(self.k)]
        self.scores[rows[changed]], self.others[rows[changed]] = score[kept_rows], other[kept_rows]

    def found(self) -> Iterator[pa.RecordBatch]:
        """The results as rows (query_id, id, score)."""
        for at in range(0, len(self.ids), ROWS):
            scores, others = self.scores[at : at + ROWS].ravel(), self.others[at : at + ROWS].ravel()
            real = scores != NONE
            values = np.repeat(self.ids[at : at + ROWS], self.k)[real], others[real], scores[real]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["query_id", "id", "score"])


def top_products(df: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = K, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` other vectors with the largest inner products for each query.

    ``is_query`` is a condition on the column ``id``. Ties go to the smaller id. Fewer than ``k``
    other vectors give as many rows. Vectors of unequal size are compared as if they ended in
    zeros. An empty table gives no rows."""
    vectors = kept(whole_vectors(df, id_col, vector_col, scale), "vectors")
    width, n, n_queries = vectors.agg(F.max(F.size("vector")), F.count(F.lit(1)), F.count_if(is_query)).first()
    width = width or 1
    rotation = _rotation(vectors, width)
    tiles = max(1, -(-n_queries // QUERIES))
    fewest, most = (-(-n // (CANDIDATES * blocks)) for blocks in reversed(LANE_BLOCKS))
    lanes = max(1, fewest, min(most, -(-2 * df.sparkSession.sparkContext.defaultParallelism // tiles)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ranked = vectors.withColumn("length", length).repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))

    def dealt(blocks: DataFrame, own: bool) -> DataFrame:
        """Each block in all cells of its tile or lane."""
        place = lambda parts: F.pmod(F.xxhash64("ids"), F.lit(parts))
        every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        tile, lane = (place(tiles), every(lanes)) if own else (every(tiles), place(lanes))
        cells = blocks.select(tile.alias("tile"), lane.alias("lane"), "reach", "ids", "vectors")
        return cells.select((F.col("tile") * lanes + F.col("lane")).cast("int").alias("cell"), F.lit(own).alias("own"), "reach", "ids", "vectors")

    cells = dealt(_blocks(vectors.where(is_query), min(CANDIDATES, QUERIES), width), True).union(dealt(_blocks(ranked, CANDIDATES, width), False))
    cells = cells.repartitionById(tiles * lanes, F.col("cell")).sortWithinPartitions("cell", F.desc("own"), F.desc("reach"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, queries, best = None, [], None
        for batch in batches:
            for number, own, reach, ids, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != cell:
                    if best:
                        yield from best.found()
                    cell, queries, best = number, [], None
                block = _unpacked(ids, packed, width)
                if own:
                    queries.append(block)
                elif queries:
                    best = best or Best(*map(np.concatenate, zip(*queries, strict=True)), rotation, k)
                    best.add(*block, reach)
        if best:
            yield from best.found()

    found = cells.mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best matches of every twentieth embedding among all others."""
    found = top_products(read_table(spark, base_dir, "embeddings"), F.col("id") % EVERY == 0)
    return found.withColumnRenamed("id", "vec_id")
