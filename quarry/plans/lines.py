"""Jobs over raw text lines: word counts, purchase tallies, weather fields, JSON people.

Every job reads its whole table; malformed lines are either counted as the
rules say or set aside in a quarantine output, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE, letters_only, split_tokens, whole_number
from quarry.operators.relational import count_by, value_ranks
from quarry.operators.text import field_tally, long_tokens, word_count as count_words
from quarry.session import fresh_path
from quarry.sources.tables import is_directory, read_table, write_table, write_with_quarantine
from quarry.sources.text import extract_fields, pair_line, pair_list_line, sink_text, split_fields


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _counted_with_text(spark: SparkSession, counts: DataFrame, line, label: str,
                       output: str | None) -> DataFrame:
    """Write the counts once as a table, then as text lines from that table; return the table."""
    if output and is_directory(spark, output):
        raise FileExistsError(f"output folder {output} exists")
    table = spark.read.parquet(write_table(counts, fresh_path(spark, label)))
    sink_text(table, output or fresh_path(spark, f"{label}-text"), line(table))
    return table


WORD_COUNT_SQL = """
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM text_lines)
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM t) GROUP BY word
"""


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of every space-separated word over all text lines.

    Writes ``(word,count)`` text lines to ``output``, a folder that must not
    exist yet, and returns the counts table.
    """
    counts = count_words(_lines(spark, data_dir, "text_lines"))
    return _counted_with_text(spark, counts, lambda t: pair_line(t.word, t["count"]),
                              "word_count", output)


PURCHASE_TALLY_SQL = """
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM purchase_lines)
SELECT f[2] AS brand, f[3] AS price, count(*) AS count FROM t WHERE len(f) >= 3 GROUP BY 1, 2
"""


def purchase_tally(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Purchases per (brand, price) text pair, fields taken by position after a single-space split.

    Writes ``([brand, price],count)`` text lines to a new ``output`` folder and
    returns the tally table.
    """
    tally = field_tally(_lines(spark, data_dir, "purchase_lines"), {"brand": 1, "price": 2},
                        sep=" ", min_fields=3)
    return _counted_with_text(spark, tally, lambda t: pair_list_line([t.brand, t.price], t["count"]),
                              "purchase_tally", output)


LETTER_TOKENS_SQL = """
WITH t AS (
  SELECT line_id, regexp_replace(value, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g') AS v FROM text_lines),
s AS (
  SELECT line_id, CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(v, ' '), ' ') END AS f FROM t),
k AS (SELECT line_id, list_filter(f, lambda x: length(x) > 2) AS kept FROM s)
SELECT line_id, CAST(i AS INTEGER) AS token_no, kept[i] AS token
FROM k, range(1, len(kept) + 1) r(i)
"""


def letter_tokens(spark: SparkSession, data_dir: str, longer_than: int = 2) -> DataFrame:
    """Words longer than ``longer_than`` after deleting all but ASCII letters and white space."""
    return long_tokens(_lines(spark, data_dir, "text_lines"), longer_than, key="line_id")


STATION_POSITIONS = {"station_name": 0, "latitude": 1, "longitude": 2, "station_number": 22}

STATION_FIELDS_SQL = """
SELECT line_id, f[1] AS station_name, f[2] AS latitude, f[3] AS longitude, f[23] AS station_number
FROM (SELECT line_id, string_split(value, ',') AS f FROM station_lines)
"""


def station_fields(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Station name, latitude, longitude and number by comma position, written to ``output``."""
    fields = extract_fields(_lines(spark, data_dir, "station_lines"), ",", STATION_POSITIONS,
                            keep=["line_id"])
    return spark.read.parquet(write_table(fields, output or fresh_path(spark, "station_fields")))


def _reading_fields(value: str = "value"):
    """Fields 5 to 21 of a comma-separated weather line (fewer when the line is short)."""
    return F.slice(split_fields(F.col(value), ","), 6, 17)


# DuckDB form of a reading field: spaces trimmed, whole numbers only.
_READING_SQL = "CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END"

STATION_READING_VALUES_SQL = f"""
WITH f AS (SELECT line_id, string_split(value, ',') AS f FROM station_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, (SELECT {_READING_SQL} FROM (SELECT f[i] AS x)) AS reading
FROM f, range(6, least(len(f), 22) + 1) r(i)
"""


def station_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading field (positions 5-21) of each weather line, parsed as a whole number."""
    return (_lines(spark, data_dir, "station_lines")
            .select("line_id", F.posexplode(_reading_fields()).alias("i", "field"))
            .select("line_id", (F.col("i") + 5).cast("int").alias("position"),
                    whole_number(F.col("field")).alias("reading")))


STATION_VALID_READINGS_SQL = f"""
SELECT line_id,
       [CAST(r AS DOUBLE) / 10 FOR r IN
          list_transform(string_split(value, ',')[6:22], lambda x: {_READING_SQL})
        IF r IS NOT NULL AND r != -9999] AS readings
FROM station_lines
"""


def station_valid_readings(spark: SparkSession, data_dir: str, missing: int = -9999) -> DataFrame:
    """Per line, the valid readings in position order, converted from tenths to units.

    Works on each line's array with higher-order functions, so no row is
    exploded or regrouped and nothing is shuffled.
    """
    parsed = F.transform(_reading_fields(), whole_number)
    valid = F.filter(parsed, lambda r: r.isNotNull() & (r != missing))
    return _lines(spark, data_dir, "station_lines").select(
        "line_id", F.transform(valid, lambda r: r.cast("double") / F.lit(10.0)).alias("readings"))


def _purchase_check(value: str = "value"):
    fields = F.split(F.trim(F.col(value)), " +")
    ok = (F.size(fields) == 4) & F.get(fields, 2).rlike(r"^[0-9]+\z") & \
        F.get(fields, 2).try_cast("bigint").isNotNull()
    return fields, ok


PURCHASE_PARSE_SQL = """
WITH f AS (SELECT line_id, string_split_regex(trim(value), ' +') AS f FROM purchase_lines)
SELECT line_id, f[1] AS buyer, f[2] AS brand, CAST(f[3] AS BIGINT) AS price, f[4] AS category
FROM f WHERE len(f) = 4 AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""


def parse_purchases(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed purchases from well-formed lines, and the other lines (id and raw text)."""
    fields, ok = _purchase_check()
    good = lines.where(ok).select(
        "line_id", F.get(fields, 0).alias("buyer"), F.get(fields, 1).alias("brand"),
        F.get(fields, 2).cast("bigint").alias("price"), F.get(fields, 3).alias("category"))
    bad = lines.where(~F.coalesce(ok, F.lit(False))).select("line_id", "value")
    return good, bad


def purchase_parse(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parse purchase lines into typed columns; malformed lines go to the quarantine part.

    Both parts are written in one pass under ``output``; the parsed rows are returned.
    """
    lines = _lines(spark, data_dir, "purchase_lines")
    fields, ok = _purchase_check()
    good = [F.get(fields, 0).alias("buyer"), F.get(fields, 1).alias("brand"),
            F.get(fields, 2).try_cast("bigint").alias("price"), F.get(fields, 3).alias("category")]
    accepted, _ = write_with_quarantine(lines, ok, good, ["value"], output or fresh_path(
        spark, "purchase_parse"), keys=["line_id"])
    return accepted.select("line_id", "buyer", "brand", "price", "category")


_INTEGER_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _people_columns(value: str = "value"):
    """Validity test and the name/age columns of a JSON people line.

    The record is bound to declared members with ``from_json``; as variants
    they keep their JSON types, so a member of the wrong type (a quoted age, a
    numeric name) reads as null instead of being coerced. Of a repeated member
    the last one counts.
    """
    text = F.col(value)
    # In a list before a number that its text cannot hold, a single value comes first and the number second.
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>")
    is_object = F.coalesce((F.get(listed, F.lit(1)) == mark) & F.get(listed, F.lit(0)).startswith("{")
                           & F.ltrim(F.translate(text, "\t\n\r", "   ")).startswith("{"), F.lit(False))
    record = F.from_json(text, "name variant, age variant")
    age = F.when(F.schema_of_variant(record["age"]).isin(_INTEGER_VARIANTS), F.try_variant_get(record["age"], "$", "bigint"))
    name = F.when(F.schema_of_variant(record["name"]) == "STRING", F.try_variant_get(record["name"], "$", "string"))
    return is_object, name.alias("name"), age.alias("age")


def parse_people(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``line_id, name, age`` for lines holding one JSON object, and the other lines."""
    ok, name, age = _people_columns()
    good = lines.where(ok).select("line_id", name, age)
    bad = lines.where(~ok).select("line_id", "value")
    return good, bad


PEOPLE_LOAD_SQL = """
SELECT line_id,
       CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN value->>'$.name' END AS name,
       CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(value->>'$.age' AS BIGINT) END AS age
FROM people_lines
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""


def people_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """People records under the declared schema; non-object lines go to the quarantine part."""
    lines = _lines(spark, data_dir, "people_lines")
    ok, name, age = _people_columns()
    accepted, _ = write_with_quarantine(lines, ok, [name, age], ["value"],
                                        output or fresh_path(spark, "people_load"), keys=["line_id"])
    return accepted.select("line_id", "name", "age")


PEOPLE_AGE_COUNTS_SQL = f"SELECT age, count(*) AS count FROM ({PEOPLE_LOAD_SQL}) GROUP BY age"


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_people(_lines(spark, data_dir, "people_lines"))[0]


def people_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per age, missing age as its own group."""
    return count_by(_people(spark, data_dir), ["age"])


PEOPLE_TEENAGERS_SQL = f"SELECT line_id, name, age FROM ({PEOPLE_LOAD_SQL}) WHERE age BETWEEN 13 AND 19"


def people_teenagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19 inclusive."""
    return _people(spark, data_dir).where(F.col("age").between(13, 19))


PEOPLE_OVER_21_SQL = f"SELECT line_id, name, age + 1 AS next_age FROM ({PEOPLE_LOAD_SQL}) WHERE age > 21"


def people_over_21(spark: SparkSession, data_dir: str) -> DataFrame:
    """People older than 21 with their age next year."""
    return (_people(spark, data_dir).where(F.col("age") > 21)
            .select("line_id", "name", (F.col("age") + 1).alias("next_age")))


_TENTHS_SQL = ("CASE WHEN regexp_full_match({0}, '-?[0-9]+') AND TRY_CAST({0} AS BIGINT) <> -9999 "
               "THEN TRY_CAST({0} AS BIGINT) / 10 END")

HOT_COLD_PLACES_SQL = f"""
WITH q AS (SELECT list_transform(string_split(value, '"'), lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', '"') ELSE s END)
           AS parts FROM station_lines),
f AS (SELECT list_transform(string_split(array_to_string(parts, ''), '"'), lambda s: trim(s)) AS f FROM q),
s AS (SELECT f[23] AS station_number, min(f[1]) AS station_name, max({_TENTHS_SQL.format('f[6]')}) AS highest,
             min({_TENTHS_SQL.format('f[7]')}) AS lowest
      FROM f WHERE len(f) > 22 AND regexp_full_match(f[23], '[0-9]+') GROUP BY 1)
SELECT *, CASE WHEN highest IS NOT NULL THEN rank() OVER (ORDER BY highest DESC NULLS LAST) END AS hot_rank,
       CASE WHEN lowest IS NOT NULL THEN rank() OVER (ORDER BY lowest NULLS LAST) END AS cold_rank
FROM s
"""


def quoted_fields(value):
    """Fields of a comma-separated line: quoted commas stay, quotes and outer spaces go.

    Once the line is split at its quotes, a quote can mark the commas that separate fields.
    """
    parts = F.transform(F.split(value, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.translate(part, ",", '"')).otherwise(part))
    return F.transform(F.split(F.array_join(parts, ""), '"', -1), lambda field: F.trim(field))


def hot_cold_places(spark: SparkSession, data_dir: str, missing: int = -9999) -> DataFrame:
    """Highest and lowest temperature of every weather station, and its rank among all stations by either."""
    fields = _lines(spark, data_dir, "station_lines").select(quoted_fields(F.col("value")).alias("f"))

    def degrees(position: int):
        text = F.get("f", position)
        tenths = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
        return F.when(tenths != missing, tenths) / 10

    places = (fields.where(F.get("f", 22).rlike(r"^[0-9]+\z")).groupBy(F.get("f", 22).alias("station_number"))
              .agg(F.min(F.get("f", 0)).alias("station_name"), F.max(degrees(5)).alias("highest"),
                   F.min(degrees(6)).alias("lowest")))
    places = spark.read.parquet(write_table(places, fresh_path(spark, "places")))
    for value, rank, order in (("highest", "hot_rank", F.desc), ("lowest", "cold_rank", F.asc)):
        places = places.join(value_ranks(places, value, rank, order(value)), value, "left")
    return places.select("station_number", "station_name", "highest", "lowest", "hot_rank", "cold_rank")


def word_file_index(lines: DataFrame) -> DataFrame:
    """``word, path, count``: which words occur in which file, and how often, by the rule of ``word_count``."""
    words = lines.select("path", F.explode(split_tokens(F.col("value"))).alias("word"))
    return words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("count"))


FILE_KEYWORDS_SQL = r"""
WITH w AS (SELECT path, unnest(string_split_regex(lower(regexp_replace(value, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+')) AS word
           FROM text_lines),
c AS (SELECT path, word, count(*) AS count FROM w WHERE length(word) > 2 GROUP BY ALL),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT path, word, count, round(count * ln(((SELECT count(DISTINCT path) FROM text_lines) + 1) / (files + 1)), 6) AS score
      FROM c JOIN f USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM s QUALIFY rank <= 10
"""


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each text file apart: frequent in it, and found in few other files.

    Words are runs of letters of more than two characters, in lower case. The
    counts per file are written once, for the number of files with each word
    and for the scores.
    """
    rows = _lines(spark, data_dir, "text_lines")
    words = F.split(F.lower(letters_only(F.col("value"))), f"[{WHITESPACE}]+", -1)
    counts = (rows.select("path", F.explode(words).alias("word")).where(F.length("word") > 2)
              .groupBy("path", "word").agg(F.count(F.lit(1)).alias("count")))
    counts = spark.read.parquet(write_table(counts, fresh_path(spark, "file-words")))
    files = rows.agg(F.count_distinct("path")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("count") * F.log((F.lit(files) + 1) / (F.col("files") + 1)), 6)
    order = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("path", "rank", "word", "count", "score"))
