"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance.

Fingerprints are compared without listing all pairs. Their 64 bits are cut into
parts such that two fingerprints within the distance must agree, or nearly
agree, on one part (the generalised pigeonhole principle). Correlated bits go
into the same part, and each part gets its own allowance of differing bits,
chosen by dynamic programming on the number of candidates it would bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import slices, spanning_links, spread_blocks, whole_runs, write_stage
from quarry.llm.components import connected_components
from quarry.sources.tables import read_table

SEED = 42
BITS = 64

# Numbers of parts that are considered, and what writing one bucket row costs in comparisons.
PART_COUNTS = (2, 3, 4)
ROW_COST = 200

# What rows must share to be compared: a masked part, its value, and the blocks of a large bucket.
KEYS = ["mask", "value", "low", "high"]

_HASHES_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles.

    A-Z are lower-cased; words are separated by ASCII white space. A text with
    fewer words than a shingle counts as one shingle, one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    total = len(words) - shingle_words + 1
    ones = np.zeros(BITS, np.int64)
    digest, join = xxhash.xxh64_digest, b" ".join
    for start in range(0, total, _HASHES_AT_ONCE):
        part = words[start:start + _HASHES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words)))
        hashes = np.frombuffer(b"".join([digest(join(s), SEED) for s in shingles]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a signed long. A null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column("text")),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fp"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fp long")


def _bit_correlations(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits over all fingerprints, from sums made in the tasks."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column("fp").to_numpy(zero_copy_only=False).astype(">i8")
            for start in range(0, len(values), 1 << 16):
                part = values[start:start + (1 << 16)]
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
                both += bits.T @ bits
                n += len(part)
        cell = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.append(both.ravel(), n))], names=["cell", "n"])

    rows = prints.select("fp").mapInArrow(sums, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    found = np.zeros(BITS * BITS + 1)
    for cell, n in rows:
        found[cell] = n
    n = max(found[-1], 1.0)
    both = found[:-1].reshape(BITS, BITS) / n
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return np.abs((both - np.outer(mean, mean)) / np.outer(spread, spread))


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of about equal size, correlated bits together.

    Each group starts from the bit with the strongest remaining correlations
    and takes the bits most correlated with those it already holds.
    """
    left, groups = list(range(len(correlation))), []
    for k in range(parts, 0, -1):
        size = len(left) // k
        inner = correlation[np.ix_(left, left)]
        group = [left.pop(int(inner.sum(axis=0).argmax()))]
        while len(group) < size:
            group.append(left.pop(int(correlation[np.ix_(group, left)].sum(axis=0).argmax())))
        groups.append(sorted(group))
    return groups


def allot(costs: list[dict[int, float]], distance: int) -> tuple[float, list[int]]:
    """Allowances per part with the least total cost whose sum is ``distance - parts + 1``.

    ``costs[i][t]`` is the cost of allowing ``t`` differing bits in part ``i``;
    -1 leaves the part out. Any such sum finds every pair within ``distance``.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for allowance, extra in cost.items():
                key, value = used + allowance + 1, total + extra
                if key <= distance + 1 and (key not in following or value < following[key][0]):
                    following[key] = (value, [*chosen, allowance])
        best = following
    return best[distance + 1]


def _part_value(bits: list[int], without: tuple[int, ...] = ()) -> Column:
    mask = sum(1 << bit for bit in bits if bit not in without)
    return F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _plan(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Parts and allowances with the fewest expected comparisons over all fingerprints.

    Pairs that agree on a part are counted exactly from the part's value
    frequencies; each further differing bit is expected to multiply them by
    the number of ways to choose it.
    """
    correlation, options = _bit_correlations(prints), []
    groups = {m: group_bits(correlation, m) for m in PART_COUNTS if m <= distance + 1} or {
        1: [list(range(BITS))]}
    parts = [(m, i, bits) for m, found in groups.items() for i, bits in enumerate(found)]
    keyed = prints.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"), _part_value(bits).alias("value")) for k, (_, _, bits) in enumerate(parts)])))
    counts = keyed.groupBy("col.part", "col.value").agg(F.count("*").cast("double").alias("n"))
    pairs = {row.part: (row.pairs, row.n) for row in
             counts.groupBy("part").agg(F.sum(F.expr("n * (n - 1) / 2")).alias("pairs"), F.sum("n").alias("n")).collect()}
    for m, found in groups.items():
        costs = []
        for k, (owner, _, bits) in enumerate(parts):
            if owner != m:
                continue
            same, n = pairs.get(k, (0.0, 0.0))
            cost, ways = {-1: 0.0}, 1.0
            for allowance in range(distance + 1):
                cost[allowance] = ways * (max(same, n * n / 2 ** (len(bits) + 1)) * 2 ** allowance + ROW_COST * (n + 1))
                ways *= (len(bits) - allowance) / (allowance + 1)
            costs.append(cost)
        total, allowances = allot(costs, distance)
        options.append((total, m, allowances))
    _, m, allowances = min(options)
    return [(bits, allowance) for bits, allowance in zip(groups[m], allowances) if allowance >= 0]


def _buckets(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """One row per fingerprint and bucket key; fingerprints that may be close share a key.

    To allow ``t`` differing bits in a part, every choice of ``t`` of its bits
    is masked out in turn.
    """
    keys = [F.struct(F.lit(number).alias("mask"), value.alias("value")) for number, value in enumerate(
        _part_value(bits, without) for bits, allowance in plan for without in combinations(bits, allowance))]
    return prints.select("fp", "doc", F.explode(F.array(*keys)).alias("key")).select("key.mask", "key.value", "fp", "doc")


def _compare(distance: int):
    """Find links within runs of equal keys in sorted rows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_runs(batches, KEYS):
            prints = rows.column("fp").to_numpy().view(np.uint64)
            docs, starts, sizes = rows.column("doc").to_numpy(), bounds[:-1], np.diff(bounds)
            pairs = starts[sizes == 2]  # most runs: one comparison each, made together
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
            a, b = [docs[pairs]], [docs[pairs + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                group = prints[start:start + size]
                near = lambda at, others: np.bitwise_count(group[others] ^ group[at]) <= distance
                for at, others in spanning_links(size, near):
                    a.append(np.full(len(others), docs[start + at]))
                    b.append(docs[start + others])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return compare


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints (``fp``, ``doc``) at most ``distance`` bits apart."""
    buckets = _buckets(prints, _plan(prints, distance))
    met = spread_blocks(buckets, ["mask", "value"], "fp").select(*KEYS, "fp", "doc")
    return met.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(_compare(distance), "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id, fingerprint, component_id`` for every row, repeated rows
    too: 16 hex digits, and the smallest ``doc_id`` reachable over fingerprints
    that differ in at most ``distance`` bits. Null and empty texts have
    fingerprint 0 and are linked like any other. A row with a null ``doc_id``
    belongs to the group of other rows with just its fingerprint; without any,
    it has no group.
    """
    prints = write_stage(fingerprints(docs, doc_id, text, shingle_words), "simhash")
    distinct = write_stage(prints.groupBy("fp").agg(F.min("doc_id").alias("doc")), "simhash-distinct")
    groups = connected_components(link_fingerprints(distinct.where("doc IS NOT NULL"), distance))
    named = write_stage(distinct.join(groups, F.col("doc") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "doc").alias("component_id")), "simhash-groups")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, distance=3)
