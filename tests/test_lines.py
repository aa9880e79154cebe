import pytest
from pyspark.sql import functions as F

from quarry.functions.text import split_tokens
from quarry.operators.text import field_tally, word_count
from quarry.plans import lines, logs
from tests.sql_compare import assert_matches_sql

SQL_JOBS = [
    (lines.hot_cold_places, lines.HOT_COLD_PLACES_SQL),
    (logs.log_long_tokens, logs.LOG_LONG_TOKENS_SQL),
    (lines.file_keywords, lines.FILE_KEYWORDS_SQL),
    (lines.word_count, lines.WORD_COUNT_SQL),
    (lines.purchase_tally, lines.PURCHASE_TALLY_SQL),
    (lines.letter_tokens, lines.LETTER_TOKENS_SQL),
    (lines.station_fields, lines.STATION_FIELDS_SQL),
    (lines.station_reading_values, lines.STATION_READING_VALUES_SQL),
    (lines.station_valid_readings, lines.STATION_VALID_READINGS_SQL),
    (lines.purchase_parse, lines.PURCHASE_PARSE_SQL),
    (lines.people_load, lines.PEOPLE_LOAD_SQL),
    (lines.people_age_counts, lines.PEOPLE_AGE_COUNTS_SQL),
    (lines.people_teenagers, lines.PEOPLE_TEENAGERS_SQL),
    (lines.people_over_21, lines.PEOPLE_OVER_21_SQL),
    (logs.log_level_count, logs.LOG_LEVEL_COUNT_SQL),
    (logs.hourly_level_pivot, logs.HOURLY_LEVEL_PIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_split_follows_java_rules(spark):
    texts = ["spark scala java program ", "", "   ", " a  b ", "a\tb c", "c++ SQL"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(split_tokens(F.col("v"))).collect()]
    assert got == [["spark", "scala", "java", "program"], [""], [], ["", "a", "", "b"],
                   ["a\tb", "c"], ["c++", "SQL"]]


def test_word_count_golden(spark):
    text = ["spark scala java program "] * 4 + ["c++ SQL JavaScript CSS"]
    df = spark.createDataFrame([(t,) for t in text], "value string")
    got = {r.word: r["count"] for r in word_count(df).collect()}
    assert got == {"spark": 4, "scala": 4, "java": 4, "program": 4,
                   "c++": 1, "SQL": 1, "JavaScript": 1, "CSS": 1}


def test_purchase_tally_golden(spark):
    rows = (["a Samsung 8000 Mobile"] * 6 + ["b Oppo 12000 Mobile"] * 8 + ["c Nokia 7500 Mobile"] * 3
            + ["d Oppo", ""])
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    got = {(r.brand, r.price): r["count"] for r in
           field_tally(df, {"brand": 1, "price": 2}, min_fields=3).collect()}
    assert got == {("Samsung", "8000"): 6, ("Oppo", "12000"): 8, ("Nokia", "7500"): 3}


def test_word_count_writes_text_once(spark, sf001, tmp_path):
    out = str(tmp_path / "words")
    counts = lines.word_count(spark, sf001, output=out)
    written = spark.read.text(out)
    assert written.count() == counts.count()
    first = written.first().value
    assert first.startswith("(") and first.endswith(")")
    with pytest.raises(Exception):
        lines.word_count(spark, sf001, output=out)


def test_purchase_tally_text_format(spark, sf001, tmp_path):
    out = str(tmp_path / "tally")
    lines.purchase_tally(spark, sf001, output=out)
    sample = spark.read.text(out).first().value
    assert sample.startswith("([") and "], " not in sample and sample.endswith(")")


def test_quarantine_holds_the_rest(spark, odd, tmp_path):
    out = str(tmp_path / "parsed")
    good = lines.purchase_parse(spark, odd, output=out)
    bad = spark.read.parquet(f"{out}/well_formed=false")
    total = spark.read.parquet(f"{odd}/purchase_lines.parquet").count()
    assert good.count() + bad.count() == total
    assert bad.where("line_id is null or value is null").count() == 0
    _, expected_bad = lines.parse_purchases(spark.read.parquet(f"{odd}/purchase_lines.parquet"))
    got = sorted((r.line_id, r.value) for r in bad.select("line_id", "value").collect())
    assert got == sorted((r.line_id, r.value) for r in expected_bad.collect())


def test_people_quarantine_keeps_ids_and_text(spark, odd, tmp_path):
    out = str(tmp_path / "people")
    lines.people_load(spark, odd, output=out)
    bad = spark.read.parquet(f"{out}/well_formed=false")
    _, expected = lines.parse_people(spark.read.parquet(f"{odd}/people_lines.parquet"))
    assert sorted((r.line_id, r.value) for r in bad.select("line_id", "value").collect()) == \
        sorted((r.line_id, r.value) for r in expected.collect())


def test_people_rules(spark):
    # Made-up JSON people lines covering each parsing rule.
    values = ['{"name": "Ann", "age": 31}', '{"name": "Bo", "age": "31"}', '{"name": 5, "age": 3}',
              '{"age": 31.5}', '[1, 2]', '{"name": "Cy"', 'Dee, 40', '{}',
              '{"name": "Éva", "age": 999, "x": 1}']
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    good, bad = lines.parse_people(df)
    got = {r.line_id: (r.name, r.age) for r in good.collect()}
    assert got == {0: ("Ann", 31), 1: ("Bo", None), 2: (None, 3), 3: (None, None),
                   7: (None, None), 8: ("Éva", 999)}
    assert sorted(r.line_id for r in bad.collect()) == [4, 5, 6]


def test_words_by_file(spark, tmp_path):
    """Two small files written for this test, with every kind of line end."""
    for name, text in (("a", "x  y \r\nx\rx\n\n"), ("b", "x")):
        (tmp_path / f"path={name}").mkdir()
        (tmp_path / f"path={name}" / "file.txt").write_bytes(text.encode())
    got = {(r.word, r.path): r["count"] for r in lines.word_file_index(spark.read.text(str(tmp_path))).collect()}
    assert got == {("x", "a"): 3, ("", "a"): 2, ("y", "a"): 1, ("x", "b"): 1}


def test_numbers_followed_by_a_line_break_are_no_numbers(spark):
    from quarry.functions.text import lenient_whole_number, whole_number

    df = spark.createDataFrame([("4500\n",)], "v string")
    assert df.select(whole_number(F.col("v")), lenient_whole_number(F.col("v"))).first() == (None, None)


def test_json_object_with_more_text_is_set_aside(spark):
    values = ['{"name": "A", "age": 3}', '{"name": "A"} x', '{"name": "A"}, {"name": "B"}', '[1]']
    good, bad = lines.parse_people(spark.createDataFrame(list(enumerate(values)), "line_id long, value string"))
    assert [r.line_id for r in good.collect()] == [0] and bad.count() == 3


def test_existing_output_folder_is_refused_first(spark, sf001, tmp_path):
    with pytest.raises(FileExistsError):
        lines.word_count(spark, sf001, output=str(tmp_path))


def test_only_a_single_json_object_is_a_person(spark):
    """Lines made up for this test."""
    good = {
        '{"name":"a","age":1}': ("a", 1), ' {"age": 2} ': (None, 2), '{}': (None, None), '{"name":"b","name":"c","age":3}': ("c", 3),
        '{"name":5,"age":"31"}': (None, None), '{"x":{"k":1,"k":2},"age":1.5,"name":"]"}': ("]", None), '{"name":"é\\"}","age":-1}': ('é"}', -1),
    }
    bad = ['{"name":"a","age":1}] x', '{"name":"a"}, 7]', '{"name":"a"} {"name":"b"}', '{"name":"a"},{"name":"b"}', '[{"name":"a"}]', '"{"', '"{}"',
           '{"name":"a"', "a, 7", "", "7", "null", '{"name":"a"}}', '{"name":"a"},"b"']
    rows = spark.createDataFrame(list(enumerate([*good, *bad, None])), "line_id long, value string")
    people, others = lines.parse_people(rows)
    assert {r.line_id: (r.name, r.age) for r in people.collect()} == dict(enumerate(good.values()))
    assert {r.line_id for r in others.collect()} == set(range(len(good), len(good) + len(bad) + 1))


def test_fields_are_split_at_unquoted_commas_whatever_the_text(spark):
    row = spark.createDataFrame([('a\x01b, "c,d" e ,,"f', )], "value string").select(lines.quoted_fields(F.col("value"))).first()
    assert row[0] == ["a\x01b", "c,d e", "", "f"]
