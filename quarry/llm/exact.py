"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

The fingerprint of a text is a polynomial in its bytes modulo two primes.
Fingerprints of neighbouring chunks combine by shifting the left one by the
length of the right one, so chunks are hashed independently, with numbers for
one chunk at a time. Texts with equal fingerprints then meet in a streaming
comparison, chunk by chunk, next to the first text of their group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WHITESPACE, slices, write_stage
from quarry.sources.tables import read_table

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_000_003, 998_244_353)
CHUNK_BYTES = 1 << 16

# A filter of this many bits tells which texts may repeat, whatever the size of the corpus (16 MB).
FILTER_BITS = 1 << 27
_BUCKET_BITS = 1 << 15  # bits in one row of Spark's bitmap aggregate

# Texts of one group that are compared with its first text by one task.
GROUP_ROWS = 1000

_DELETED = WHITESPACE.encode()


def _powers(base: int, prime: int) -> np.ndarray:
    found = [1]
    for _ in range(CHUNK_BYTES - 1):
        found.append(found[-1] * base % prime)
    return np.array(found[::-1], np.uint64)


_POWERS = tuple(map(_powers, BASES, PRIMES))


class Fingerprint(NamedTuple):
    """Polynomial values of a byte string under both primes, and its length."""

    values: tuple[int, int] = (0, 0)
    size: int = 0

    def __add__(self, right: Fingerprint) -> Fingerprint:
        """Fingerprint of the two strings joined."""
        return Fingerprint(tuple((left * pow(base, right.size, prime) + value) % prime for left, value, base, prime
                                 in zip(self.values, right.values, BASES, PRIMES)), self.size + right.size)

    @property
    def key(self) -> int:
        return self.values[0] << 31 | self.values[1]


def chunk_fingerprint(chunk: bytes) -> Fingerprint:
    """Fingerprint of at most ``CHUNK_BYTES`` bytes; the sums stay below 2**55."""
    data = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    return Fingerprint(tuple(int((data * powers[CHUNK_BYTES - len(data):]).sum()) % prime
                             for powers, prime in zip(_POWERS, PRIMES)), len(data))


def fingerprint(data: bytes) -> Fingerprint:
    """Fingerprint of a byte string of any length, combined from its chunks."""
    total = Fingerprint()
    for start in range(0, len(data), CHUNK_BYTES):
        total += chunk_fingerprint(data[start:start + CHUNK_BYTES])
    return total


def _hash_texts(repeated: np.ndarray | None = None):
    """Fingerprint rows; with the filter ``repeated``, only texts that may repeat, with their bytes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                data = text.encode("utf-8", "surrogatepass").translate(None, _DELETED)
                print_ = fingerprint(data)
                if repeated is None:
                    rows.append((doc, len(text), print_.size, print_.key, hashlib.sha256(data).hexdigest()))
                elif repeated[(slot := print_.key % FILTER_BITS) >> 3] >> (slot & 7) & 1:
                    rows.append((doc, print_.size, print_.key, data))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64())
                                                  for i, c in enumerate(zip(*rows))], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("chars", pa.int64()), ("size", pa.int64()), ("key", pa.int64()),
                        ("text_sha256", pa.string())] if repeated is None else
                       [("doc_id", pa.int64()), ("size", pa.int64()), ("key", pa.int64()), ("body", pa.binary())])
    return hashed


def _filter_of(groups: DataFrame) -> np.ndarray:
    """Bit array with a bit set for the key of every group. Its size does not depend on the data."""
    slot = F.pmod("key", F.lit(FILTER_BITS)) + 1
    rows = groups.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    found, width = np.zeros(FILTER_BITS >> 3, np.uint8), _BUCKET_BITS >> 3
    for bucket, bits in rows:
        found[(bucket - 1) * width:bucket * width] = np.frombuffer(bits, np.uint8)
    return found


def _same(left: bytes, right: bytes) -> bool:
    a, b = memoryview(left).cast("B"), memoryview(right).cast("B")
    return len(a) == len(b) and all(a[at:at + CHUNK_BYTES] == b[at:at + CHUNK_BYTES]
                                    for at in range(0, len(a), CHUNK_BYTES))


def _differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text differs from the first text of their run of equal keys."""
    at, first = None, b""
    for batch in slices(batches, "body"):
        keys = list(zip(*(batch.column(name).to_pylist() for name in ("size", "key", "share"))))
        differs = []
        for row, key in enumerate(keys):
            body = batch.column("body")[row].as_buffer()
            if key != at:
                at, first = key, body.to_pybytes()
            elif not _same(first, body):
                differs.append(row)
        yield batch.take(pa.array(differs, pa.int64())).select(["doc_id", "size", "key", "body"])


def _repeated(rows: DataFrame) -> DataFrame:
    return rows.groupBy("size", "key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")


def _collisions(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Of texts with equal size and key, those that differ from the group's first text.

    A large group is shared out to several tasks, each of which gets the first text.
    """
    shares = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    leads = F.coalesce(F.col("doc_id") == F.col("first"), F.lit(False))
    own = F.pmod(F.xxhash64("doc_id"), shares).cast("int")
    shared = texts.join(groups, ["size", "key"]).withColumn("leads", leads).withColumn("share", F.explode(
        F.when(F.col("leads"), F.sequence(F.lit(0), shares - 1)).otherwise(F.array(own))))
    order = ["size", "key", "share"]
    rows = shared.select("doc_id", "size", "key", "body", "share", "leads").repartition(*order)
    sorted_rows = rows.sortWithinPartitions(*order, F.desc("leads"), "doc_id").drop("leads")
    return write_stage(sorted_rows.mapInArrow(_differing, texts.schema), "collisions")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal after deleting all ASCII white space.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row,
    repeated rows too. Of a group, the row with the longest original text (in
    code points), then the smallest ``doc_id``, stays; a null id comes last. A
    null text counts as empty, and all texts without other characters are equal.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = write_stage(source.mapInArrow(
        _hash_texts(), "doc_id long, chars long, size long, key long, text_sha256 string"), "prints")
    repeated = write_stage(_repeated(prints), "repeated")
    texts = source.mapInArrow(_hash_texts(_filter_of(repeated)), "doc_id long, size long, key long, body binary")
    apart, variant, others = _collisions(texts, repeated), 0, None
    while not apart.isEmpty():  # different texts with one fingerprint: give the rest of the group a key of their own
        variant += 1
        moved = apart.select("doc_id", "size", "key", F.lit(variant).alias("variant"))
        others = moved if others is None else others.unionByName(moved)
        apart = _collisions(apart, _repeated(apart))
    classes = prints.withColumn("variant", F.lit(0))
    if others is not None:
        latest = others.groupBy("doc_id", "size", "key").agg(F.max("variant").alias("variant"))
        classes = write_stage(prints.join(latest, ["doc_id", "size", "key"], "left").fillna(0, ["variant"]), "classes")
    by = ["size", "key", "variant"]
    best = F.min(F.struct((-F.col("chars")).alias("less"), F.isnull("doc_id").alias("unnamed"), "doc_id"))
    groups = write_stage(classes.groupBy(*by).agg(best.doc_id.alias("keep_id"), F.count("*").alias("group_size")), "groups")
    return classes.join(groups, by).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
