import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import documents


def test_stages_pass_on_whole_documents(spark, odd_docs, tmp_path):
    spark.createDataFrame([(4, 1, 0), (5, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    named = odd_docs.withColumns({"_row": F.lit("a"), "_copies": F.lit("b")})  # names that the stages use themselves
    for docs in (odd_docs, named, documents(spark, [])):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == docs.columns, name
            assert kept.subtract(docs).count() == 0, name


def test_duplicates_go_and_the_rest_stays(spark, odd_docs, tmp_path):
    kept = corpus_pipeline.drop_exact_duplicates(spark, odd_docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [-9, 3, 5, 6, 7, 8, 10]
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [-9, 3, 6, 7, 8, 10]


def test_duplicates_go_whatever_their_ids(spark, tmp_path):
    """Copies without an id, and a copy whose id also stands on a row that stays."""
    text = "one two three four five"
    docs = documents(spark, [(None, text, None), (None, text, None), (1, text, None), (2, text, None), (2, "six seven eight", None)])
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, str(tmp_path)).select("doc_id", "text").collect()
        assert sorted(map(tuple, kept)) == [(1, text), (2, "six seven eight")]


def test_whole_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    encoded = corpus_pipeline.run(spark, folder)
    before = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.5 * before < encoded.select("doc_id").distinct().count() < before
    assert encoded.where("size(segmentations) = 0").count() == 0
