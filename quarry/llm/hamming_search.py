"""Nearest vectors by multi-index hashing.

Every vector gets a binary code: the signs of its coordinates after rotations
that were learned on a sample so that the signs lose little. Codes are cut into
bytes, and each byte has an index of its own. Two codes that differ in at most
r bits must agree closely in one of their bytes, so looking up all bytes near
those of a query finds every code within r bits. The vectors found are then
compared exactly.

The radius grows for each query until a vector as near as the worst one
it would return is very unlikely to lie outside. Where neighbours are close,
few vectors are looked at; where none is, the radius takes in many.

For inner products, each vector gets one more coordinate that brings all to
the same length. The order by angle is then the order by inner product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import write_stage
from quarry.sources.tables import read_table

BITS = 128
SAMPLE = 20_000  # vectors from which the rotations are learned; all vectors are indexed
MARGIN = 1.0  # standard deviations by which the radius exceeds the expected distance of the codes
STEPS = 30
SEED = 12

BLOCK_ROWS, BLOCK_QUERIES = 16_384, 2_048
_QUERIES_AT_ONCE = 64
_BYTES = BITS // 8


def learn_rotations(sample: np.ndarray) -> np.ndarray:
    """Directions, one per bit, whose signs keep most of the vectors' positions (iterative quantisation).

    The vectors are turned to their principal axes; then signs and rotation are
    fitted to each other in turn. Further rotations, from other random starts,
    fill up the bits.
    """
    random, size = np.random.default_rng(SEED), sample.shape[1]
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    found = []
    for start in range(0, BITS, size):
        width = min(size, BITS - start)
        placed = sample @ axes[:, :width]
        turn = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(STEPS):
            left, _, right = np.linalg.svd(np.where(placed @ turn > 0, 1.0, -1.0).T @ placed)
            turn = (left @ right).T
        found.append(axes[:, :width] @ turn)
    return np.hstack(found)


def binary_codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Code of each vector, in bytes."""
    return np.packbits(vectors @ rotations > 0, axis=1)


def radius_for(cosine: np.ndarray) -> np.ndarray:
    """Bits within which the code of a vector at this cosine lies almost surely."""
    share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return np.ceil(BITS * share + MARGIN * np.sqrt(BITS * share * (1 - share))).astype(int)


class MultiIndex:
    """An index of codes for each of their bytes: the rows with each value, as a bitmap."""

    def __init__(self, codes: np.ndarray):
        self.words = codes.view(np.uint64).T.copy()
        rows = np.arange(len(codes))
        same = np.zeros((_BYTES, 256, -(-len(codes) // 64) * 8), np.uint8)
        for k in range(_BYTES):
            np.bitwise_or.at(same[k], (codes[:, k], rows >> 3), np.uint8(128) >> (rows & 7).astype(np.uint8))
        self.near = [same.view(np.uint64)]

    def _within_byte(self, reach: int) -> np.ndarray:
        """Per byte and value, the rows that differ from the value in at most ``reach`` bits of this byte."""
        while len(self.near) <= reach:  # one bit further than before, in any of the eight
            last, values = self.near[-1], np.arange(256)
            wider = last.copy()
            for bit in range(8):
                wider |= last[:, values ^ (1 << bit)]
            self.near.append(wider)
        return self.near[reach]

    def within(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and an indexed code that differ in at most ``radius`` bits."""
        seen = np.zeros((len(codes), self.near[0].shape[2]), np.uint64)
        for k in range(min(_BYTES, radius + 1)):
            # If byte k differs in more than (radius - k) // bytes bits for every k, the codes differ in more than radius.
            seen |= self._within_byte(min(8, (radius - k) // _BYTES))[k][codes[:, k]]
        found = []
        for code, hits in zip(codes.view(np.uint64), np.unpackbits(seen.view(np.uint8), axis=1, count=self.words.shape[1]).view(bool)):
            row = np.flatnonzero(hits)
            apart = sum(np.bitwise_count(word[row] ^ part) for word, part in zip(self.words, code))
            found.append(row[apart <= radius])
        return np.repeat(np.arange(len(codes)), [len(row) for row in found]), np.concatenate(found)


def _best_pairs(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, query: np.ndarray, row: np.ndarray,
                count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best pairs of each query, with their scores and ranks from 0; a few beyond ``count`` may follow.

    ``query`` and ``row`` hold the pairs to compare, sorted by query. One matrix
    product scores every row among them for all queries. Its last digits depend
    on a row's place, so the pairs that may be best are scored again one by one.
    """
    met = np.flatnonzero(np.bincount(row, minlength=len(rows)))
    place = np.zeros(len(rows), int)
    place[met] = np.arange(len(met))
    near = rows[met]
    rough = (queries @ near.T)[query, place[row]]
    least = np.array([np.partition(part, -count)[-count] if len(part) >= count else -np.inf
                      for part in np.split(rough, np.searchsorted(query, np.arange(1, len(queries))))])
    longest = np.linalg.norm(near, axis=1).max(initial=0)
    rounding = 2 * rows.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * longest
    best = rough >= (least - rounding)[query]
    query, row = query[best], row[best]
    scores = np.einsum("ij,ij->i", queries[query], rows[row])
    order = np.lexsort((ids[row], -scores, query))
    query, row, scores = query[order], row[order], scores[order]
    return query, row, scores, np.arange(len(query)) - np.searchsorted(query, query)


def _nearest_in_block(rotations: np.ndarray, count: int) -> Callable[[pa.Table], pa.Table]:
    """The nearest ``count`` rows of one block for each query in it."""

    def vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = rows.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(rows), len(rotations) - 1)
        return rows.column("vec_id").to_numpy(), flat, np.linalg.norm(flat, axis=1)

    def search(block: pa.Table) -> pa.Table:
        ids, rows, lengths = vectors(block.filter(pa.compute.invert(block.column("query"))))
        asking, queries, norms = vectors(block.filter(block.column("query")))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(ids):
            longest = lengths.max()
            level = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
            index = MultiIndex(binary_codes(np.column_stack([rows / longest, level]), rotations))
            codes = binary_codes(np.column_stack([queries / norms[:, None], np.zeros(len(queries))]), rotations)
        for start in range(0, len(asking) if len(ids) else 0, _QUERIES_AT_ONCE):
            left, radius = np.arange(start, min(start + _QUERIES_AT_ONCE, len(asking))), 2 * _BYTES - 1
            while len(left):
                query, row = index.within(codes[left], radius)
                other = ids[row] != asking[left[query]]
                query, row, scores, rank = _best_pairs(queries[left], rows, ids, query[other], row[other], count)
                worst = np.full(len(left), -np.inf)  # of those to return; -inf if too few were found
                worst[query[rank == count - 1]] = scores[rank == count - 1]
                needed = np.where(worst > -np.inf, radius_for(worst / (norms[left] * longest)), radius + _BYTES)
                done = (needed <= radius) | (radius == BITS)
                best = done[query] & (rank < count)
                found.append((asking[left[query[best]]], ids[row[best]], scores[best]))
                left, radius = left[~done], min(BITS, max(needed[~done], default=0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of all rows with an id and a vector of finite numbers, not all of them zero."""
    value, finite = F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall(value, finite) & F.exists(value, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Returns ``query_id, rank, vec_id, score``, the nearest first and equal ones
    by the smaller id; all rows if there are fewer. A row with the query's own
    id is left out. Vectors that are null or zero, hold null or non-finite
    numbers, lack an id or have another length than most take no part. Repeated
    rows are found as often as they occur. Rows are searched in blocks of
    bounded size, each by all queries.
    """
    rows = write_stage(usable_vectors(vectors, vec_id, embedding).withColumn("row", F.monotonically_increasing_id()), "vectors")
    asking = usable_vectors(queries, vec_id, embedding)
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = pa.compute.list_value_length(sample)
    size = int(np.bincount(sizes.to_numpy()).argmax())
    learned = sample.filter(pa.compute.equal(sizes, size)).flatten().to_numpy().astype(np.float64).reshape(-1, size)
    lengths = np.linalg.norm(learned, axis=1) / np.linalg.norm(learned, axis=1).max()
    unit = learned / np.linalg.norm(learned, axis=1, keepdims=True) * lengths[:, None]
    rotations = learn_rotations(np.column_stack([unit, np.sqrt(np.maximum(0, 1 - lengths ** 2))]))

    rows, asking = (side.where(F.size("vector") == size) for side in (rows, asking))
    blocks, bands = -(-rows.count() // BLOCK_ROWS), max(1, -(-asking.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n, *key: F.pmod(F.xxhash64(*key), F.lit(n)).cast("int")
    tiles = rows.select("vec_id", "vector", F.lit(False).alias("query"), deal(blocks, "row").alias("block"), every(bands).alias("band")).unionByName(
        asking.select("vec_id", "vector", F.lit(True).alias("query"), every(blocks).alias("block"), deal(bands, "vec_id").alias("band")))
    found = tiles.groupBy("block", "band").applyInArrow(
        _nearest_in_block(rotations, count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), count=20)
