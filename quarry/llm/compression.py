"""Text quality from how well good and bad examples help to compress a text.

Two Zstandard dictionaries are filled with excerpts of texts labelled good and
bad. A text resembles the examples whose dictionary shrinks it more; the
difference of its two compressed sizes is calibrated to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import write_stage
from quarry.sources.tables import read_table

# Labelled documents taken per class for fitting, half for the dictionary and half for calibration.
SAMPLE_DOCS = 3000
DICTIONARY_BYTES = 1_500_000
EXCERPT_CHARS = 1000

# Texts are compressed in pieces of this size, so that the dictionary counts for all of a long text.
PIECE_BYTES = 4096
LEVEL = 6

THRESHOLD = 0.3


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionary contents, and the calibration of the size difference: bias, slope and usual size."""

    good: bytes
    bad: bytes
    bias: float = 0.0
    slope: float = 0.0
    usual: float = 1.0

    def differences(self, texts: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Per batch, how many bytes more the bad examples leave than the good ones, for each byte of a text."""
        if not self.good or not self.bad:
            yield from (np.zeros(len(batch)) for batch in texts)
            return
        good, bad = _compressor(self.good), _compressor(self.bad)
        for batch in texts:
            found = np.zeros(len(batch))
            for row, text in enumerate(batch):
                data = memoryview(text.as_buffer() if text.is_valid else b"")
                pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
                more = sum(len(bad.compress(piece)) - len(good.compress(piece)) for piece in pieces)
                found[row] = more / max(len(data), 1)
            yield found

    def calibrate(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.bias - self.slope * np.tanh(differences / self.usual)))

    def score(self, text: Column) -> Column:
        """Probability that a text is good; a null text counts as empty and has no difference."""

        @F.arrow_udf("double")
        def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for found in self.differences(texts):
                yield pa.array(self.calibrate(found))

        return scored(text)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.0001) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    weights, ridge = np.zeros(x.shape[1]), penalty * len(x) * np.eye(x.shape[1]) / 100
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge + 1e-9 * np.eye(len(weights)),
                               x.T @ (y - p) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality") -> CompressionClassifier:
    """Fit on at most ``SAMPLE_DOCS`` labelled documents per class, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad; other values are
    ignored). Where a class has no example, every text gets the share of good
    labels as its score.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.min(label).alias("good"))
    chosen = [known.where(F.col("good") == value).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS) for value in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    # The chosen ids are few by the limit above, so the documents are not shuffled.
    sample = write_stage(texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id"), "labelled")
    for_dictionary = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0
    offset = F.pmod(F.xxhash64("id", F.lit("offset")), F.greatest(F.lit(1), F.char_length("text") - EXCERPT_CHARS))
    excerpts = sample.where(for_dictionary).select("good", F.expr("text").substr(
        (offset + 1).cast("int"), F.lit(EXCERPT_CHARS)).alias("part"), F.xxhash64("id").alias("place")).collect()
    contents = [b"\n".join(row.part.encode("utf-8", "surrogatepass") for row in sorted(excerpts, key=lambda r: r.place)
                           if row.good == value)[:DICTIONARY_BYTES] for value in (0, 1)]
    model = CompressionClassifier(good=contents[1], bad=contents[0])

    @F.arrow_udf("double")
    def difference(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(pa.array, model.differences(texts))

    rows = sample.where(~for_dictionary).select("good", difference("text").alias("difference")).collect()
    y = np.array([row.good for row in rows], float)
    if not (contents[0] and contents[1] and 0 < y.sum() < len(y)):
        share = (sum(r.good for r in excerpts) + y.sum() + 1) / (len(excerpts) + len(y) + 2)
        return CompressionClassifier(b"", b"", bias=math.log(share / (1 - share)))
    found = np.array([row.difference for row in rows])
    usual = float(found.std()) or 1.0
    bias, slope = _logistic(np.column_stack([np.ones(len(found)), np.tanh(found / usual)]), y)
    # The sample holds as many texts of either class as it can; weigh the bias back to the shares in the labels.
    totals = {row.good: row["count"] for row in known.groupBy("good").count().collect()}
    bias += math.log(totals[1] / totals[0]) - math.log(y.sum() / (len(y) - y.sum()))
    return replace(model, bias=float(bias), slope=float(slope), usual=usual)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are kept for judging the scores."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def fit_quality(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """The quality classifier, fitted without the labels of held-out documents."""
    return fit(docs, labels.where(~held_out(F.col("doc_id"))))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; ``predicted`` is 1 from ``THRESHOLD`` on."""
    score = fit_quality(docs, labels).score(F.col("text"))
    return docs.select("doc_id", "text").withColumn("score", score).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
