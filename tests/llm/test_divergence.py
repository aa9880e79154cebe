"""The source audit against reference SQL."""

import os

import numpy as np
import pytest

from quarry.llm import divergence
from quarry.sources.tables import read_table
from tests.llm.conftest import SCHEMA, sql_rows


def labelled(spark, rows):
    return spark.createDataFrame([(text, doc, lang, source, None, "x", 1, "y") for doc, text, lang, source in rows], SCHEMA)


def check(docs):
    found = [tuple(row) for row in divergence.audit_sources(docs).collect()]
    expected = sql_rows(divergence.SOURCE_DIVERGENCE_SQL, documents=docs.select("doc_id", "text", "lang", "source"))
    assert sorted(found) == sorted(expected)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql_on_tables(spark, data_root, folder):
    docs = read_table(spark, os.path.join(data_root, folder), "documents").dropDuplicates(["doc_id"])
    assert len(check(docs)) > 1000


@pytest.mark.parametrize("block, columns", [(2048, 1024), (16, 7)])
def test_equals_sql_in_any_blocks(spark, monkeypatch, block, columns):
    """Odd texts, missing names, a language without common words and a source without any word."""
    monkeypatch.setattr(divergence, "BLOCK_WORDS", block)
    monkeypatch.setattr(divergence, "_BLOCK_CELLS", block)
    monkeypatch.setattr(divergence, "_COLUMNS_AT_ONCE", columns)
    random = np.random.default_rng(2)
    rows = [(k, " ".join(f"Wört{'abcdefghij'[i % 10]}{'k' * (i // 10)}, 7" for i in random.zipf(1.3, 60) if i < 200),
             ("en", None)[k % 2], ("a", "b", None, "É")[k % 4 if k % 3 else 0]) for k in range(400)]
    rows += [(900, "rare", "fi", "a"), (901, None, "fi", "b"), (902, "", "fi", None), (903, "x" * 300_000, "en", "long"),
             (904, None, "en", "silent"), (905, "alone", "sv", "only")]
    found = check(labelled(spark, rows))
    assert ("fi", "a", "pair", "b", 0, 2) in found and not [r for r in found if r[0] == "sv"]


def test_shares_stay_exact_beyond_64_bits(spark):
    n, total, terms = 4_000_000_000_000_000_000, 9_000_000_000_000_000_001, 12_345
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    assert row.select(divergence.smoothed_share(*[row[c] for c in row.columns])).first()[0] == 1 + 10 ** 9 * (n + 5) // (total + 5 * terms)


def test_no_documents(spark):
    assert divergence.audit_sources(labelled(spark, [])).collect() == []
