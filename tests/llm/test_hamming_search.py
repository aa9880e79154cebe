"""Nearest vectors against comparing every query with every row."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import hamming_search
from quarry.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, row long, rank string, query string"


def brute_force(ids, vectors, queries, count):
    """Exact neighbours by id."""
    found = {}
    for query in queries:
        scores = vectors @ vectors[ids == query][0]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:count]
        found[query] = [(ids[k], scores[k]) for k in order]
    return found


def recall(result, expected):
    hits = sum(row.vec_id in {other for other, _ in expected[row.query_id]} for row in result)
    return hits / sum(map(len, expected.values()))


def test_recall_on_the_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    result = hamming_search.embedding_neighbours(spark, folder).collect()
    rows = read_table(spark, folder, "embeddings").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    expected = brute_force(ids, vectors, ids[ids % 20 == 0], 20)
    assert len(result) == 20 * len(expected)
    assert recall(result, expected) >= 0.95
    exact = {(q, v): score for q, near in expected.items() for v, score in near}
    for row in result:
        assert row.score == pytest.approx(exact.get((row.query_id, row.vec_id), row.score), abs=1e-12)


def test_clustered_vectors_of_many_lengths(spark, monkeypatch):
    """Long vectors win by inner product even where others point closer; several blocks give one ranking."""
    monkeypatch.setattr(hamming_search, "BLOCK_ROWS", 700)
    monkeypatch.setattr(hamming_search, "BLOCK_QUERIES", 30)
    random = np.random.default_rng(4)
    centres = random.standard_normal((20, 24))
    vectors = np.float32((centres[np.arange(3000) % 20] + 0.3 * random.standard_normal((3000, 24))) * random.uniform(0.5, 2, (3000, 1)))
    rows = spark.createDataFrame([(k, v.tolist(), 1, "a", "b") for k, v in enumerate(vectors)], SCHEMA)
    result = hamming_search.nearest_vectors(rows, rows.where("vec_id % 50 = 0"), count=10).collect()
    expected = brute_force(np.arange(3000), vectors.astype(float), range(0, 3000, 50), 10)
    assert len(result) == 600 and recall(result, expected) >= 0.95


def test_odd_vectors_ties_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(k, v, 1, "a", "b") for k, v in [
        (0, [1.0, 0.0]), (5, [2.0, 1.0]), (3, [2.0, 1.0]), (3, [2.0, 1.0]), (7, [-1.0, 0.0]), (1, None), (2, []), (4, [0.0, 0.0]),
        (6, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (None, [1.0, 1.0]), (10, [1.0, 2.0, 3.0])]], SCHEMA)
    found = hamming_search.nearest_vectors(rows, rows.where("vec_id IN (0, 1, 4, 10)")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 3, 2.0), (0, 2, 3, 2.0), (0, 3, 5, 2.0), (0, 4, 7, -1.0)]
    assert hamming_search.nearest_vectors(rows.limit(0), rows).collect() == []
    assert hamming_search.nearest_vectors(rows, rows.limit(0)).collect() == []


def test_lookup_finds_every_code_within_the_radius():
    random = np.random.default_rng(5)
    codes = random.integers(0, 256, (500, hamming_search.BITS // 8), np.uint8)
    index = hamming_search.MultiIndex(codes)
    apart = np.bitwise_count(codes[:40, None] ^ codes).sum(axis=2)
    for radius in (0, 3, 40, 57, 64, 128):
        query, row = index.within(codes[:40], radius)
        assert set(zip(query.tolist(), row.tolist())) == set(map(tuple, np.argwhere(apart <= radius).tolist()))


def test_equal_vectors_in_many_places_tie_exactly(spark):
    """Copies of a vector get the very same score wherever they stand, so the smaller id comes first."""
    random = np.random.default_rng(8)
    vectors = np.float32(random.standard_normal((12, 37)))
    copies = random.permutation(600)
    rows = spark.createDataFrame([(int(k), vectors[k % 12].tolist(), 1, "a", "b") for k in copies], SCHEMA)
    found = hamming_search.nearest_vectors(rows, rows.where("vec_id < 24"), count=20).orderBy("query_id", "rank").collect()
    for query in range(24):
        near = [row for row in found if row.query_id == query]
        assert [row.vec_id for row in near] == [k for k in range(query % 12, 600, 12) if k != query][:20]
        assert len({row.score for row in near}) == 1


def test_far_neighbours_are_not_copied_for_every_pair():
    """Where a query finds most rows, memory stays near that of the rows, not of all pairs times their length."""
    random = np.random.default_rng(7)
    vectors = random.standard_normal((6064, 48))
    rotations = hamming_search.learn_rotations(np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(6064)]))
    block = pa.table({"vec_id": np.arange(6064), "vector": pa.array(vectors.tolist()), "query": np.arange(6064) >= 6000})
    search = hamming_search._nearest_in_block(rotations, 20)
    tracemalloc.start()
    try:
        found = search(block)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 64 * 20
    assert peak < 64 * 6000 * 48 * 8 / 2
