import os

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from quarry.llm import compression
from tests.llm.conftest import documents


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = compression.document_quality(spark, folder)
    judged = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = {r.quality: r.right for r in judged.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.8, right
    by_chance = judged.where("quality = 1").select("score").alias("a").join(judged.where("quality = 0").select("score").alias("b"), F.lit(True))
    assert by_chance.agg(F.avg((F.col("a.score") > F.col("b.score")).cast("int"))).first()[0] > 0.966


def test_scores_follow_the_compressed_sizes(spark, data_root):
    """Sizes worked out anew with the library, and whole texts rather than their beginnings."""
    model = compression.CompressionClassifier(b"the quick brown fox jumps over the lazy dog " * 3, b"zxqj vvkw 0000 1111 " * 5, 0.5, 2.0, 0.1)
    texts = ["the lazy dog jumps over the fox", "vvkw 0000 1111 zxqj", "", None, "é" * 5000 + "the quick brown fox " * 300]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")

    def size(content, piece):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        options = dict(write_content_size=False, write_checksum=False, write_dict_id=False)
        return len(zstandard.ZstdCompressor(level=compression.LEVEL, dict_data=dictionary, **options).compress(piece))

    for row in rows.withColumn("score", model.score(F.col("text"))).collect():
        data = (row.text or "").encode()
        more = sum(size(model.bad, data[at:at + 4096]) - size(model.good, data[at:at + 4096]) for at in range(0, len(data), 4096))
        assert row.score == pytest.approx(1 / (1 + np.exp(-0.5 - 2 * np.tanh(more / max(len(data), 1) / 0.1))))


def test_odd_documents(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(1, 11)] + [(4, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    rows = compression.score_quality(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_without_labels_or_documents(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in compression.score_quality(odd_docs, none).collect()} == {0.5}
    assert compression.score_quality(documents(spark, []), none).collect() == []
