import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.udfs import register_sql_function
from quarry.operators.text import word_count
from quarry.sources import memory, text, views
from quarry.sources.schemas import PEOPLE


def _write(path, lines, end="\n"):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(end.join(lines))


def test_text_round_trip_of_word_count(spark, tmp_path):
    src = tmp_path / "input.txt"
    _write(src, ["spark scala java program "] * 4 + ["c++ SQL JavaScript CSS"])
    counts = word_count(text.scan_text(spark, str(src)))
    out = str(tmp_path / "out")
    text.sink_text(counts, out, text.pair_line(F.col("word"), F.col("count")))
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(["(spark,4)", "(scala,4)", "(java,4)", "(program,4)",
                            "(c++,1)", "(SQL,1)", "(JavaScript,1)", "(CSS,1)"])
    with pytest.raises(Exception):
        text.sink_text(counts, out, text.pair_line(F.col("word"), F.col("count")))


def test_pair_list_line_format(spark, tmp_path):
    df = spark.createDataFrame([("Oppo", "12000", 8)], "brand string, price string, count long")
    out = str(tmp_path / "tally")
    text.sink_text(df, out, text.pair_list_line([F.col("brand"), F.col("price")], F.col("count")))
    assert spark.read.text(out).first().value == "([Oppo, 12000],8)"


def test_csv_as_strings_and_inferred(spark, tmp_path):
    src = tmp_path / "loans.csv"
    _write(src, ["Loan_ID,Gender,LoanAmount", "LP1,Male,120", "LP2,,", "LP3,Female,95"])
    raw = text.scan_csv(spark, str(src))
    assert all(isinstance(f.dataType, T.StringType) for f in raw.schema.fields)
    typed = text.scan_csv_infer(spark, str(src))
    assert isinstance(typed.schema["LoanAmount"].dataType, T.IntegerType)
    assert typed.where("Gender is null and LoanAmount is null").count() == 1


def test_json_bound_by_name(spark, tmp_path):
    src = tmp_path / "people.json"
    # People made up for this test.
    _write(src, ['{"name": "Ilse"}', '{"name": "Omar", "age": 30}', '{"age": 19, "name": "Wren"}'])
    df = text.scan_json(spark, str(src), PEOPLE)
    got = {r.name: r.age for r in df.collect()}
    assert got == {"Ilse": None, "Omar": 30, "Wren": 19}
    older = df.select("name", (F.col("age") + 1).alias("next")).where("age > 21").collect()
    assert [(r.name, r.next) for r in older] == [("Omar", 31)]


def test_parse_delimited_trims_and_casts(spark):
    lines = spark.createDataFrame([("Ilse, 29",), ("Omar, 30",), ("Wren,x",), ("Solo",)], "value string")
    df = text.parse_delimited(lines, ",", PEOPLE)
    assert [(r.name, r.age) for r in df.collect()] == [("Ilse", 29), ("Omar", 30), ("Wren", None),
                                                        ("Solo", None)]


def test_extract_fields_short_line_is_null(spark):
    lines = spark.createDataFrame([("a,b,c",), ("a",)], "value string")
    rows = text.extract_fields(lines, ",", {"first": 0, "third": 2}).collect()
    assert [(r.first, r.third) for r in rows] == [("a", "c"), ("a", None)]


def test_range_with_registered_predicate(spark):
    ids = memory.range_source(spark, 1, 10)
    name = register_sql_function(spark, "below_five", "id BIGINT", "BOOLEAN", "id < 5")
    kept = sorted(r.id for r in ids.where(F.call_function(name, F.col("id"))).collect())
    assert kept == [1, 2, 3, 4]


def test_from_rows_and_sql_view(spark):
    numbers = memory.from_rows(spark, [(v,) for v in (12, 10, 11, 40, 20, 30, 122)], "value int")
    row = views.sql_view(spark, "SELECT count(*) AS n, sum(value) AS total FROM numbers", numbers=numbers).first()
    assert (row.n, row.total) == (7, 245)
    squares = sorted(r[0] for r in numbers.select((F.col("value") * F.col("value"))).collect())
    assert squares == sorted([144, 100, 121, 1600, 400, 900, 14884])


def test_global_view_visible_from_new_session(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    name = views.global_view(df, "shared_numbers")
    assert spark.newSession().sql(f"SELECT sum(x) FROM {name}").first()[0] == 3


def test_versioned_table_ignores_uncommitted_versions(spark, tmp_path):
    from quarry.sources.tables import commit_version, latest_version, version_path

    root = str(tmp_path / "master")
    assert latest_version(spark, root) is None
    commit_version(spark.range(3), root)
    assert latest_version(spark, root) == 0
    # A version folder without its _SUCCESS marker stands for an interrupted write.
    (tmp_path / "master" / "version=1").mkdir()
    (tmp_path / "master" / "version=1" / "part-0.parquet").write_bytes(b"partial")
    assert latest_version(spark, root) == 0
    path = commit_version(spark.range(5), root)
    assert path == version_path(root, 2) and latest_version(spark, root) == 2
    assert spark.read.parquet(version_path(root, 0)).count() == 3


def test_types_inferred_from_values(spark):
    """Values made up for this test, one column for each rule."""
    columns = {
        "int": ([" 7 ", "-12", None, ""], "int"), "wide": (["2147483648", "1"], "long"), "huge": (["9223372036854775808"], "double"),
        "exponent": (["1e-3", "4.", ".5", "+2"], "double"), "grouped": (["4.500,00", "1"], "string"), "nan": (["NaN"], "string"),
        "suffix": (["1d"], "string"), "time": (["2025-01-06 00:00:00.000001", "2025-02-03"], "timestamp"), "year": (["2025", "7"], "int"),
        "no time": (["2025-13-01"], "string"), "flag": (["TRUE", " false"], "boolean"), "mixed": (["true", "1"], "string"),
        "blank": (["  ", None], "string"), "a.b": (["5"], "int"),
    }
    height = max(len(values) for values, _ in columns.values())
    rows = list(zip(*[values + [None] * (height - len(values)) for values, _ in columns.values()]))
    texts = spark.createDataFrame(rows, T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    assert text.infer_types(texts) == {c: expected for c, (_, expected) in columns.items()}
    assert set(text.infer_types(texts.limit(0)).values()) == {"string"}


def test_csv_loaded_by_inferred_types_and_compared(spark, tmp_path):
    for part, lines in enumerate((["a,b,c", '1, 2.5 ,"x, y"', ",,"], ["a,b,c", "30000000000,1,''"])):
        _write(tmp_path / f"{part}.csv", lines)
    loaded = text.scan_csv_infer(spark, str(tmp_path))
    assert loaded.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]
    assert {tuple(r) for r in loaded.collect()} == {(1, 2.5, "x, y"), (None, None, None), (30_000_000_000, 1.0, "''")}
    declared = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("c", T.StringType()), T.StructField("d", T.StringType())])
    assert [tuple(r) for r in text.compare_types(loaded, declared).collect()] == [
        ("a", "int", "long", 2, True), ("c", "string", "string", 2, False), ("d", "string", None, 0, True), ("b", None, "double", 2, True)]
