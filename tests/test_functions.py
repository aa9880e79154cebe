import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.rows import amortized_emi, flat_emi, row_to_text
from quarry.functions.text import lenient_int, letters_only
from quarry.functions.udfs import call, map_rows, register_vectorized
from quarry.operators.relational import intersect_rows, pivot_count
from quarry.operators.text import level_count, long_tokens


def test_lenient_int_truncates_through_decimal(spark):
    df = spark.createDataFrame([("12.7",), ("x",), (" 5 ",), ("-3.9",), (None,)], "v string")
    assert [r[0] for r in df.select(lenient_int(F.col("v"))).collect()] == [12, None, 5, -3, None]


def test_letters_only_drops_accents_digits_punctuation(spark):
    df = spark.createDataFrame([("Né-e 42, ok!\tyes",)], "v string")
    assert df.select(letters_only(F.col("v"))).first()[0] == "Ne  ok\tyes"


def test_log_levels_and_long_tokens(spark):
    # Log lines made up for this test.
    lines = ["WARN: disk nearly full on node7", "WARN: disk nearly full on node9", "WARN: slow reply from cache",
             "FETAL: lost contact with node9", "FETAL: lost contact with node7", "INFO: node9 is back again"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id long, value string")
    counts = {r.level: r["count"] for r in level_count(df, sep=":").collect()}
    assert counts == {"WARN": 3, "FETAL": 2, "INFO": 1}
    assert long_tokens(df, 1, key="id", letters=False).count() == sum(len(v.split()) for v in lines)


def test_instalments(spark):
    df = spark.createDataFrame([(100, 360), (100, 0), (None, 360), (100, None)],
                               "LoanAmount int, Loan_Amount_Term int")
    rows = df.select(flat_emi().alias("flat"), amortized_emi().alias("amortized")).collect()
    assert rows[0].flat == pytest.approx(9.81)
    r = 0.09 / 12
    assert rows[0].amortized == pytest.approx(100 * r * (1 + r) ** 360 / ((1 + r) ** 360 - 1))
    assert rows[1].amortized is None and rows[2].flat is None and rows[3].amortized is None


def test_row_to_text_writes_null(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(row_to_text(["x", "y", "z"])).first()[0] == "anullc"
    assert df.select(row_to_text(["x", "z"], sep="|", prefix="Name: ")).first()[0] == "Name: a|c"


def test_vectorized_udf_as_column(spark):
    def is_diesel(s: pd.Series) -> pd.Series:
        return (s == "diesel").astype("boolean").mask(s.isna())

    name = register_vectorized(spark, "is_diesel_py", is_diesel, "boolean")
    df = spark.createDataFrame([("diesel",), ("petrol",), (None,), ("Diesel",)], "fuel string")
    assert [r[0] for r in df.select(call(name, "fuel")).collect()] == [True, False, None, False]


def test_map_rows_with_pandas(spark):
    df = spark.range(10)
    out = map_rows(df, lambda pdf: pdf[pdf.id % 3 == 0].assign(sq=lambda p: p.id * p.id), "id long, sq long")
    assert sorted((r.id, r.sq) for r in out.collect()) == [(0, 0), (3, 9), (6, 36), (9, 81)]


def test_intersection_of_sets(spark):
    a = spark.createDataFrame([(v,) for v in (1, 2, 3, 7, 8, 9, 30, 2, 3)], "v int")
    b = spark.createDataFrame([(v,) for v in (2, 3, 7, 9, 10, 20, 30, 80, 9)], "v int")
    assert sorted(r.v for r in intersect_rows(a, b).collect()) == [2, 3, 7, 9, 30]


def test_pivot_empty_cell_is_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "r string, c int")
    rows = {r.r: (r["1"], r["2"]) for r in pivot_count(df, "r", "c", [1, 2]).collect()}
    assert rows == {"a": (1, 1), "b": (1, None)}


def test_grid_count_with_awkward_values(spark):
    from quarry.operators.relational import grid_count
    df = spark.createDataFrame([("a", "x.y"), ("a", "x.y"), ("b", "p q"), ("b", None), (None, "x.y")],
                               "r string, c string")
    got = {(row.r, row.c): row["count"] for row in grid_count(df, "r", "c").collect()}
    assert got == {("a", "x.y"): 2, ("a", "p q"): 0, ("b", "x.y"): 0, ("b", "p q"): 1}
