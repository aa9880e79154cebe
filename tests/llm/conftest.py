"""Small documents that every text operator must cope with."""

import duckdb
import pytest

SCHEMA = "text string, doc_id long, lang string, source string, n_chars long, label string, key long, rule string"


def documents(spark, rows):
    """Documents from (id, text, language), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(text, doc, lang, None, None, "x", 1, "y") for doc, text, lang in rows], SCHEMA)


def sql_rows(sql, **tables):
    """Rows of ``sql`` run by DuckDB over DataFrames under their names."""
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table.toArrow())
    return con.execute(sql).fetchall()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and blank texts, one very long word, repeated rows, equal texts and other scripts."""
    return documents(spark, ODD_ROWS)


ODD_ROWS = [
    (1, None, None), (2, "", "en"), (3, " \t\r\n", "en"), (4, "one two three four five", "en"),
    (4, "one two three four five", "en"), (5, "one  two three\nfour five", None), (6, "x" * 300_000, "en"),
    (7, "ääkkö ☃ 𝒳 ▁ \u2028 東京都", "fi"), (8, "a", "en"), (-9, "One Two Three Four Five", "en"), (10, "\x00\x01 \x7f", None),
]
