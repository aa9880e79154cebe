"""Near-duplicate embeddings by lattice hashing.

Several tables each project the vectors at random to a few groups of eight
dimensions and round every group to the nearest point of the E8 lattice. Close
vectors mostly fall into one cell, or into cells next to each other, which are
probed as well. Vectors that share a cell are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import BLOCK_ROWS, spanning_links, spread_blocks, whole_runs, write_stage
from quarry.llm.components import connected_components
from quarry.sources.tables import read_table

TABLES = 5
GROUPS = 2  # groups of eight dimensions per table
SCALE = 1.0  # size of a unit vector in the lattice, whose cells reach 0.7 to 1 around their points
REACH = 1.5  # how far beyond its own position a vector looks for the neighbouring cell
SEED = 8

_PAIRS_AT_ONCE = 1 << 16


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row of eight numbers.

    E8 holds the whole-number points with an even sum, and the same points
    moved by one half in every direction.
    """

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(near.sum(axis=1) % 2)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _mix(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fold a column of numbers into 64-bit codes."""
    codes = (codes ^ values.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(29))


def lattice_cells(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Codes of the cells of each unit vector: per table its own, and one neighbour per group of dimensions.

    The neighbour lies in the direction in which the vector is off its lattice
    point; a vector well inside its cell has none there and repeats its own code.
    """
    random, dim = np.random.default_rng(SEED), vectors.shape[1]
    found = []
    for table in range(TABLES):
        axes = np.concatenate([np.linalg.qr(random.standard_normal((max(dim, 8), 8)))[0][:dim] for _ in range(GROUPS)], 1)
        placed = vectors @ axes * (SCALE * np.sqrt(max(dim, 8) / 8)) + random.random(8 * GROUPS)
        own = [nearest_e8(placed[:, 8 * g:8 * g + 8]) for g in range(GROUPS)]
        beyond = [nearest_e8(o + REACH * (placed[:, 8 * g:8 * g + 8] - o)) for g, o in enumerate(own)]
        start = _mix(np.full(len(vectors), table * 1000 + dim, np.uint64), labels)
        for moved in range(-1, GROUPS):
            codes = start
            for g in range(GROUPS):
                for column in (beyond if g == moved else own)[g].T * 2:
                    codes = _mix(codes, column)
            found.append(codes)
    return np.column_stack(found).view(np.int64)


def _unit(lists: pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length one in double precision."""
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the cells of each vector; vectors of different lengths are never compared."""
    for batch in batches:
        sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            codes = lattice_cells(_unit(part.column("vector")), part.column("label").to_numpy(zero_copy_only=False))
            cells = [np.unique(row) for row in codes]
            offsets = np.concatenate([[0], np.cumsum([len(row) for row in cells])])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(cells)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "cells"])


def _verify(similarity: float):
    """Link counts and connecting links within each cell.

    Two vectors may share several cells; their link is counted in the first.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_runs(batches, ["cell", "low", "high"]):
            a, b, n = [], [], []
            ids, copies = (rows.column(c).to_numpy() for c in ("rep", "copies"))
            cell, low, high, block = (rows.column(c).to_numpy() for c in ("cell", "low", "high", "block"))
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start < 2:
                    continue
                group = rows.slice(start, end - start)
                vectors = _unit(group.column("vector"))
                linked = vectors @ vectors.T >= similarity
                if low[start] != high[start]:  # two blocks meet here; each is compared with itself elsewhere
                    blocks = block[start:end]
                    linked &= blocks[:, None] != blocks
                np.fill_diagonal(linked, False)
                left, right = np.nonzero(np.triu(linked))
                if not len(left):
                    continue
                lists = group.column("cells")
                sizes = pa.compute.list_value_length(lists).to_numpy()
                # Short lists repeat their last code, which changes nothing about the codes two vectors share.
                at = np.minimum(np.arange(sizes.max()), sizes[:, None] - 1) + (np.cumsum(sizes) - sizes)[:, None]
                codes = lists.flatten().to_numpy()[at]
                count = np.zeros(end - start, np.int64)
                for k in range(0, len(left), _PAIRS_AT_ONCE):
                    i, j = left[k:k + _PAIRS_AT_ONCE], right[k:k + _PAIRS_AT_ONCE]
                    earlier = np.zeros(len(i), bool)
                    for column in codes.T:
                        mine = column[i]
                        earlier |= (mine < cell[start]) & (codes[j] == mine[:, None]).any(axis=1)
                    i, j = i[~earlier], j[~earlier]
                    np.add.at(count, i, copies[start + j])
                    np.add.at(count, j, copies[start + i])
                some = np.flatnonzero(count)
                a.append(ids[start + some])
                b.append(ids[start + some])
                n.append(count[some])
                for at, others in spanning_links(end - start, lambda i, left: linked[i, left]):
                    a.append(np.full(len(others), ids[start + at]))
                    b.append(ids[start + others])
                    n.append(np.zeros(len(others), np.int64))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (a, b, n)], names=["a", "b", "n"])

    return verify


def near_vectors(vectors: DataFrame, similarity: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Links between vectors with equal labels and a cosine of at least ``similarity``.

    Returns ``vec_id, n_links, component_id, kept`` for every row: other rows
    linked directly, smallest ``vec_id`` reachable, and whether that is the
    row's own. Vectors that are null, empty or zero, or hold null or non-finite
    numbers, and rows without a label or id link with nothing. Equal vectors
    are compared once and counted as often as they occur.
    """
    value, worth = F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                          F.col(embedding).alias("vector"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(value, worth)
                        & F.exists(value, lambda x: x != 0), F.lit(False))
    # 128 bits stand for a vector's content wherever the vector itself is not needed.
    content = F.struct(F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low"))
    rows = rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), "vector", F.when(usable, content).alias("content"))
    distinct = rows.where("content IS NOT NULL").groupBy("label", "content").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    placed = write_stage(distinct.mapInArrow(_place, T.StructType([*distinct.schema, T.StructField("cells", T.ArrayType(T.LongType()))])), "lattice")
    spread = spread_blocks(placed.select("rep", F.explode("cells").alias("cell")), ["cell"], "rep", BLOCK_ROWS)
    keys = ["cell", "low", "high"]
    met = spread.join(placed.select("rep", "copies", "vector", "cells"), "rep").repartition(*keys).sortWithinPartitions(*keys)
    found = write_stage(met.mapInArrow(_verify(similarity), "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("n = 0").select("a", "b"))
    named = write_stage(placed.select("label", "content", "rep", "copies").join(counts, "rep", "left").join(
        groups, F.col("rep") == F.col("node"), "left").select(
        "label", "content", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id")), "vector-groups")
    return rows.select("vec_id", "label", "content").join(named, ["label", "content"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with a cosine of at least 0.93 within a label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), similarity=0.93)
