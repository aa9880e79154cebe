import os

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import mixing
from tests.llm.conftest import documents


def test_expected_tokens_match_the_targets(spark, data_root):
    """Also where the mix has to thin documents out, so that rates meet their bound."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    for targets, least, bound in [(mixing.smoothed_targets, 1.0, 1e-3), (lambda have: have.sum() * np.array([0.1, 0.5, 0.2, 0.2]), 0.0, 2e-4)]:
        mixture = mixing.fit_mixture(docs, "lang", targets, least)
        rows = docs.select(mixture.measure(F.col("text")).alias("m")).select("m.*").toPandas()
        assert rows.rate.min() >= least
        reached = (rows.tokens * rows.rate) @ np.stack(rows.shares)
        assert np.abs(reached - mixture.targets).max() <= bound * mixture.targets.sum()


def test_shares_tell_the_language(spark, data_root):
    rows = mixing.document_rates(spark, os.path.join(data_root, "sf0.01")).join(
        spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang"), "doc_id").collect()
    long = [r for r in rows if r.tokens > 30 and r.lang]
    assert np.mean([max(r.shares, key=r.shares.get) == r.lang for r in long]) > 0.95
    assert all(r.copies >= 1 and abs(r.copies - r.rate) < 1 for r in rows)


def test_odd_documents(spark, odd_docs):
    mixed = mixing.mix_documents(odd_docs, mixing.fit_mixture(odd_docs, "lang", least=1.0))
    assert mixed.columns == odd_docs.columns
    assert mixed.distinct().count() == odd_docs.distinct().count() and mixed.count() >= odd_docs.count()
    none = documents(spark, [])
    assert mixing.mix_documents(none, mixing.fit_mixture(none, "lang")).collect() == []
    unlabelled = documents(spark, [(1, "a b", None)])
    assert mixing.mix_documents(unlabelled, mixing.fit_mixture(unlabelled, "lang", least=1.0)).count() == 1


def test_unreachable_targets_leave_a_gap(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    assert mixing.fit_mixture(docs, "lang", least=1.0).gap < 1e-3
    assert mixing.fit_mixture(docs, "lang", lambda have: have / 2, least=1.0).gap > 0.9
    assert mixing.fit_mixture(docs, "lang", lambda have: have[::-1], least=0.0, most_steps=0).gap > 0.1


def test_rates_equal_plain_projected_gradient(spark, data_root):
    """The same least-squares problem solved with small plain steps over all documents at once."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    mixture = mixing.fit_mixture(docs, "lang", lambda have: have * np.array([0.5, 1.0, 1.5, 0.8]))
    rows = docs.select(mixture.measure(F.col("text")).alias("m")).select("m.*").toPandas()
    members = np.stack(rows.shares) * rows.tokens.to_numpy()[:, None]  # tokens of each document in each domain
    rates, step = np.ones(len(rows)), 1 / np.linalg.norm(members, 2) ** 2
    for _ in range(20_000):
        rates = np.maximum(rates - step * members @ (rates @ members - mixture.targets), 0)
    assert np.abs(rates @ members - rows.rate.to_numpy() @ members).max() <= 1e-3 * mixture.targets.sum()


def test_rows_are_repeated_one_by_one_with_all_columns(spark):
    """Rows without an id round on their own, and a column with the operator's own name stays."""
    docs = documents(spark, [(None, "a b c", "en")] * 2000).withColumn("_copies", F.lit("kept"))
    mixture = mixing.fit_mixture(docs, "lang", lambda have: have * 1.5)
    mixed = mixing.mix_documents(docs, mixture)
    assert mixed.columns == docs.columns and {r._copies for r in mixed.select("_copies").distinct().collect()} == {"kept"}
    assert 2850 < mixed.count() < 3150
