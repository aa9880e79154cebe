"""Property tests: column expressions against plain-Python statements of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import lenient_whole_number, split_tokens, text_before


def java_split(text: str, sep: str = " ") -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lenient_price(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]+)(\.[0-9]+)?", text.strip(" "))
    if not m:
        return None
    value = int(m.group(1))
    return value if value < 2 ** 63 else None


lines = st.lists(st.text(alphabet="ab \té,.", max_size=12), min_size=1, max_size=40)
prices = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 .,-an/", max_size=10)),
                  min_size=1, max_size=40)


@settings(max_examples=25, deadline=None)
@given(lines)
def test_split_tokens_matches_java_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [list(r[0]) for r in df.select(split_tokens(F.col("v"))).collect()]
    assert got == [java_split(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(lines)
def test_level_is_trimmed_text_before_first_comma(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(text_before(F.col("v"))).collect()]
    assert got == [t.split(",", 1)[0].strip(" ") for t in texts]


@settings(max_examples=25, deadline=None)
@given(prices)
def test_lenient_price_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(lenient_whole_number(F.col("v"))).collect()]
    assert got == [lenient_price(t) for t in texts]
