"""Importance resampling against a plain version that sorts everything."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import resampling
from tests.llm.conftest import documents

PATTERN = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def features(text, longest):
    words = PATTERN.findall((text or "").translate(LOWER))
    return [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)], len(words)


def plain_resample(docs, target, percent, longest, min_words):
    """Expected rows for (id, text) pairs."""
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    held = Counter(bucket(f) for _, text in docs for f in features(text, longest)[0])
    wanted = Counter(bucket(f) for text in target for f in features(text, longest)[0])
    total, goal = sum(held.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((held[b] + 1) * (goal + 10_000))))
    rows = []
    for doc, text in docs:
        found, words = features(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), words])
    order = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = {id(r): k for k, r in enumerate(order[:len(order) * percent // 100], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("longest, percent, min_words", [(1, 30, 3), (3, 100, 0), (2, 0, 1)])
def test_equals_a_full_sort(spark, odd_docs, longest, percent, min_words):
    random = np.random.default_rng(1)
    texts = [" ".join(f"W{k}é" if k % 3 else f"{k}" for k in random.integers(0, 50, size)) for size in random.integers(0, 40, 200)]
    docs = odd_docs.unionByName(documents(spark, [(k % 150, text, "en") for k, text in enumerate(texts, 100)] + [(None, "a b c d", None)]))
    target = documents(spark, [(None, "W1é w2É, w4é!", None), (1, None, None)])
    found = resampling.resample(docs, target, percent=percent, longest=longest, min_words=min_words).collect()
    expected = plain_resample([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()],
                              ["W1é w2É, w4é!", None], percent, longest, min_words)
    assert in_order(found) == in_order(expected)


def test_ties_are_cut_exactly(spark):
    """With one score for all, ids decide; with one id for all, exactly as many rows as wanted are taken."""
    rows = spark.range(0, 1000, 1, 7).select(F.lit(5).cast("long").alias("a"), (F.col("id") % 10).alias("b"), F.col("id").alias("c"))
    keys = [F.col("a"), F.col("b"), F.col("c")]
    for wanted in (0, 1, 99, 100, 101, 1000):
        taken = rows.where(resampling.first_rows(rows, keys, wanted))
        ranked = resampling.rank_rows(taken, keys).orderBy("rank").collect()
        assert [(r["b"], r["c"], r["rank"]) for r in ranked] == [
            (b, c, k) for k, (b, c) in enumerate(sorted((c % 10, c) for c in range(1000))[:wanted], 1)]


def test_cut_over_the_whole_range_of_numbers(spark):
    values = [-(1 << 63), -5, 0, 0, 7, (1 << 63) - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [resampling.find_cut(rows, F.col("v"), k)[0] for k in range(1, 7)] == values


def test_no_documents(spark):
    none = documents(spark, [])
    assert resampling.resample(none, none).collect() == []
