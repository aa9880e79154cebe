"""Draw the documents that resemble a target corpus, by importance resampling.

Words, or runs of words, are hashed to buckets. A bucket that is more frequent
in the target than in the documents raises the weight of the documents that
use it. Each document's weight plus random noise is its score, and those with
the highest scores are drawn: a sample without replacement in which a document
is the likelier the more it looks like the target.

The lowest score drawn is found by bisection: jobs count the written scores
above trial values until the cut leaves exactly as many documents as wanted.
Nothing but the drawn documents is sorted, by ranges and in parallel.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import character_table, slices, split_words, write_stage
from quarry.sources.tables import read_table

BUCKETS = 10_000
SCALE = 1000  # weights and noise are whole thousandths
MIN_WORDS = 20  # shorter documents are scored but never drawn
SEED = "2024"

# Trial values counted by one job, which then does the work of four bisection steps.
_TRIALS = 15
_LAST_ID = (1 << 63) - 1
_WORDS = character_table(string.ascii_letters + string.digits)


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of up to ``longest`` words, and the number of words per text."""
    words, counts = split_words(texts, _WORDS)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.cumsum(counts)[text] - np.arange(len(text))  # words from here to the end of the text
    found, owners = [], []
    for length in range(1, longest + 1):
        starts = np.flatnonzero(left >= length)
        runs = words
        if length > 1:
            parts = [words.take(pa.array(starts + k)).cast(pa.string()) for k in range(length)]
            runs = pa.compute.binary_join_element_wise(*parts, " ").dictionary_encode()
        codes = np.fromiter((zlib.crc32(run) % buckets for run in runs.dictionary.cast(pa.binary()).to_pylist()),
                            np.int64, len(runs.dictionary))
        found.append(codes[runs.indices.to_numpy()])
        owners.append(text[starts])
    return np.concatenate(found), np.concatenate(owners), counts


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts, counted in the tasks and then added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(_features(batch.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        totals[bucket] = n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed share in the target to that in the documents, in whole thousandths."""
    buckets, held, wanted = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1) * (held + buckets) / ((s + 1) * (wanted + buckets))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                    longest: int = 1) -> DataFrame:
    """``doc_id, words, n_features, weight`` for every row: the mean gain of its features, rounded down, or 0 without any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, owners, words = _features(batch.column("text"), longest, len(gains))
            features = np.bincount(owners, minlength=len(words))
            total = np.bincount(owners, weights=gains[codes], minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, total // np.maximum(features, 1)))],
                ["doc_id", "words", "n_features", "weight"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        weigh, "doc_id long, words long, n_features long, weight long")


def _noise(seed: str) -> Column:
    """Gumbel noise from a hash of the document's id, in whole thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share))).cast("long")


def find_cut(rows: DataFrame, key: Column, wanted: int) -> tuple[int, int]:
    """The ``wanted``-th smallest value of a whole-number key, and how many rows with just this value are wanted.

    ``wanted`` lies between 1 and the number of rows. Jobs count the rows up to
    several trial values at once, until one value is left.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    below = 0
    while low < high:
        step = (high - low) // (_TRIALS + 1) + 1
        trials = list(range(low + step - 1, high, step))
        counts = rows.agg(*[F.count_if(key <= F.lit(trial).cast("long")) for trial in trials]).first()
        for trial, count in zip(trials, counts):
            if count >= wanted:
                high = trial
                break
            low, below = trial + 1, count
    return low, wanted - below


def first_rows(rows: DataFrame, keys: list[Column], wanted: int) -> Column:
    """Condition that holds for just the ``wanted`` rows that come first by ``keys``, of which the last is unique."""
    if wanted == 0:
        return F.lit(False)
    chosen, tied = F.lit(False), F.lit(True)
    for key in keys:
        value, wanted = find_cut(rows.where(tied), key, wanted)
        cut = F.lit(value).cast("long")
        chosen, tied = chosen | (tied & (key < cut)), tied & (key == cut)
    return chosen | tied


def rank_rows(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """Add ``rank``, from 1 in the order of ``keys``: sorted by ranges in parallel, each continuing where the last one ends."""
    place = F.monotonically_increasing_id()
    placed = write_stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", place), "ranges")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row per range
    starts, total = [(-1, 0)], 0
    for number, size in sizes:
        starts.append((number, total))
        total += size
    offsets = rows.sparkSession.createDataFrame(starts, "part long, start long")
    return placed.withColumn("part", part).join(offsets, "part").withColumn(
        "rank", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("part", "start", "place")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             min_words: int = MIN_WORDS, seed: str = SEED, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document by its likeness to the ``target`` texts and draw ``percent`` of those with ``min_words`` words.

    Returns ``doc_id, n_features, weight, score, rank`` for every row; ``rank``
    counts the drawn ones from the highest score down and is null for the
    others. Equal scores go by the smaller id, rows without an id last. A null
    or empty text has no features and weight 0. Rows that share an id share
    their noise and are drawn one by one. Other columns of ``docs`` are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    scored = write_stage(weigh_documents(docs, gains, doc_id, text, longest).withColumns(
        {"score": F.col("weight") + _noise(seed), "row": F.monotonically_increasing_id()}), "scores")
    candidates = scored.where(F.col("words") >= min_words)
    keys = [-F.col("score"), F.coalesce("doc_id", F.lit(_LAST_ID)), F.col("row")]
    drawn = (F.col("words") >= min_words) & first_rows(candidates, keys, candidates.count() * percent // 100)
    ranked = rank_rows(scored.where(drawn), keys)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
