"""From raw documents to model input: filter, remove duplicates, mix languages, encode.

Every stage takes the session, the documents its predecessor kept and the
folder of tables, and returns the documents it keeps with all their columns;
the last one returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import compression, exact, mixing, pieces, simhash
from quarry.llm.common import keep_best, write_stage
from quarry.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier does not take for bad text."""
    model = compression.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= compression.THRESHOLD)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest document of each group with equal texts, white space aside; of several, the one with the smallest id."""
    group = lambda rows, row: exact.exact_duplicates(rows, row).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    longest = -F.coalesce(F.char_length("text"), F.lit(0))
    return keep_best(docs, group, [longest, F.isnull("doc_id"), F.col("doc_id")])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash group (3-word shingles, up to 3 bits apart)."""
    group = lambda rows, row: simhash.near_duplicates(rows, row, shingle_words=3, distance=3).select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return keep_best(docs, group, [F.isnull("doc_id"), F.col("doc_id")])


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of rarer languages repeated until the languages' shares are smoothed."""
    return mixing.mix_documents(docs, mixing.fit_mixture(docs, domain="lang", least=1.0))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The best segmentations of every document into pieces."""
    return pieces.encode_documents(docs, pieces.load_model())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("language mix", mix_languages),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing the result of each before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
