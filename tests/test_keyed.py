"""Keyed tables in buckets: what a merge rewrites, and what readers see meanwhile."""

import pytest
from pyspark.sql import functions as F

from quarry.sources import keyed


@pytest.fixture
def table(spark, tmp_path, request):
    """A table of 5,000 keys in 16 buckets."""
    name = f"keyed_{request.node.originalname}"
    rows = spark.range(5000).select("id", (F.col("id") * 2).alias("n"), F.lit("old").alias("note"))
    keyed.create_keyed_table(rows, name, ["id"], f"file:{tmp_path}/table", buckets=16)
    return name


def rows_of(spark, name):
    return {row.id: (row.n, row.note) for row in spark.table(name).collect()}


def test_a_small_merge_leaves_other_buckets_alone(spark, table):
    before, files = rows_of(spark, table), set(spark.table(table).inputFiles())
    incoming = spark.createDataFrame([(k, -1) for k in (3, 4999, 7000)], "id long, n long")
    touched = keyed.merge_into(spark, table, incoming)
    after = set(spark.table(table).inputFiles())
    assert 1 <= len(touched) <= 3 and len(files - after) == len(touched) == len(after - files)
    assert rows_of(spark, table) == before | {k: (-1, None) for k in (3, 4999, 7000)}
    assert keyed.merge_into(spark, table, incoming) == [] and set(spark.table(table).inputFiles()) == after


def test_readers_see_one_state(spark, table):
    """A query planned before a merge returns the old table even when it runs after the merge."""
    planned, before = spark.table(table).groupBy().agg(F.sum("n"), F.count("*")), rows_of(spark, table)
    keyed.merge_into(spark, table, spark.range(0, 10_000, 7).select("id", F.lit(0).cast("long").alias("n"), F.lit("new").alias("note")))
    assert tuple(planned.first()) == (sum(n for n, _ in before.values()), len(before))
    assert sum(note == "new" for _, note in rows_of(spark, table).values()) == len(range(0, 10_000, 7))


def test_a_failed_merge_changes_nothing(spark, table):
    before = rows_of(spark, table)
    late = F.when(F.col("id") < 4000, "new").otherwise(F.raise_error(F.lit("disk full")).cast("string"))
    with pytest.raises(Exception, match="disk full"):
        keyed.merge_into(spark, table, spark.range(3000, 5000).select("id", F.col("id").alias("n"), late.alias("note")))
    assert rows_of(spark, table) == before


def test_an_empty_table_takes_its_first_rows(spark, tmp_path):
    nothing = spark.createDataFrame([], "id long, `the text` string")
    keyed.create_keyed_table(nothing, "keyed_empty", ["id"], f"{tmp_path}/table")
    assert spark.table("keyed_empty").collect() == [] and keyed.merge_into(spark, "keyed_empty", nothing) == []
    keyed.merge_into(spark, "keyed_empty", spark.createDataFrame([(1, "it's")], nothing.schema))
    assert [tuple(r) for r in spark.table("keyed_empty").collect()] == [(1, "it's")]
