import itertools

import numpy as np
import pytest

from quarry.llm import common, lattice

SCHEMA = "vec_id long, embedding array<float>, label int, copies int, rep string"


def expected(rows, similarity=0.93):
    """Links and groups by comparing all pairs."""
    def usable(v, label):
        return v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links, group = {doc: 0 for doc, *_ in rows}, {doc: doc for doc, *_ in rows}
    pairs = []
    for (a, x, k), (b, y, m) in itertools.combinations(rows, 2):
        if usable(x, k) and usable(y, m) and k == m and len(x) == len(y):
            x, y = np.array(x, np.float32).astype(float), np.array(y, np.float32).astype(float)
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= similarity:
                links[a] += 1
                links[b] += 1
                pairs.append((a, b))
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return sorted((doc, links[doc], group[doc], group[doc] == doc) for doc, *_ in rows)


@pytest.mark.parametrize("block_rows", [2048, 8])
def test_equals_comparing_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(common.spread_blocks, "__defaults__", (block_rows,))
    monkeypatch.setattr(lattice, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(0)
    centres = random.standard_normal((12, 64))
    rows = [(i, (centres[i % 12] + random.standard_normal(64) * 0.12).tolist(), i % 2) for i in range(120)]
    rows += [(200 + i, rows[0][1], 0) for i in range(20)]
    got = lattice.near_vectors(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_recall_near_the_bound():
    """Pairs at a cosine of 0.93 to 0.96 mostly share a cell; unrelated vectors rarely do."""
    random = np.random.default_rng(1)
    x = random.standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = random.standard_normal(x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = random.uniform(0.93, 0.96, (4000, 1))
    cells = [lattice.lattice_cells(v, np.zeros(4000)) for v in (x, cosine * x + np.sqrt(1 - cosine**2) * side)]
    met = lambda a, b: np.mean([(a[:, k, None] == b).any(axis=1) for k in range(a.shape[1])], axis=0) > 0
    assert met(*cells).mean() >= 0.9
    assert met(cells[0], np.roll(cells[0], 1, axis=0)).mean() < 0.05


def test_nearest_lattice_point():
    points = np.array([p for p in itertools.product((-1, 0, 1), repeat=8) if sum(p) % 2 == 0]
                      + [p for p in itertools.product((-0.5, 0.5), repeat=8) if sum(p) % 2 == 0])
    x = np.random.default_rng(2).uniform(-0.5, 0.5, (200, 8))
    nearest = ((x[:, None] - points) ** 2).sum(axis=2).min(axis=1)
    assert ((x - lattice.nearest_e8(x)) ** 2).sum(axis=1) == pytest.approx(nearest)


def test_odd_vectors(spark):
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1),
            (6, [float("inf"), 1.0], 1), (7, [1.0, 0.0], None), (8, [1.0, 0.0], 1), (9, [2.0, 0.0], 1), (10, [1.0, 0.0, 0.0], 1),
            (11, [1e-30, 0.0], 1), (12, [1e30, 0.0], 1), (13, [-1.0, 0.0], 1), (14, [1.0, 0.0], 2)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    assert sorted(map(tuple, lattice.near_vectors(docs).collect())) == expected(rows)
    assert lattice.near_vectors(docs.limit(0)).collect() == []
