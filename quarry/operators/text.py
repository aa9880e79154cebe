"""Counting over text lines: words, log levels and positional field tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import letters_only, split_tokens, text_before
from quarry.operators.relational import count_rows


def tokens(lines: DataFrame, value: str = "value", sep: str = " ", out: str = "word") -> DataFrame:
    """One row per token, split as Java's ``String.split`` does."""
    return lines.select(F.explode(split_tokens(F.col(value), sep)).alias(out))


def word_count(lines: DataFrame, value: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences of every token over all lines, case and punctuation kept.

    The count is aggregated per task before the shuffle, so frequent words
    reach the reducers as one partial count per task.
    """
    return tokens(lines, value, sep).groupBy("word").agg(count_rows("count"))


def level_count(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Lines per level, the level being the trimmed text before the first ``sep``."""
    return (lines.select(text_before(F.col(value), sep).alias("level"))
            .groupBy("level").agg(count_rows("count")))


def field_tally(lines: DataFrame, positions: dict[str, int], value: str = "value",
                sep: str = " ", min_fields: int | None = None) -> DataFrame:
    """Lines per combination of positional fields, fields kept as text.

    Lines with fewer than ``min_fields`` tokens (by default, enough to reach
    every position) are not counted.
    """
    need = min_fields if min_fields is not None else max(positions.values()) + 1
    fields = lines.select(split_tokens(F.col(value), sep).alias("f"))
    picked = fields.where(F.size("f") >= need).select(
        *[F.get("f", pos).alias(name) for name, pos in positions.items()])
    return picked.groupBy(*positions).agg(count_rows("count"))


def long_tokens(lines: DataFrame, longer_than: int, key: str, value: str = "value",
                sep: str = " ", letters: bool = True) -> DataFrame:
    """Tokens longer than ``longer_than`` with their 1-based position among the kept tokens.

    With ``letters`` every character that is not an ASCII letter or white space
    is deleted first.
    """
    text = letters_only(F.col(value)) if letters else F.col(value)
    kept = F.filter(split_tokens(text, sep), lambda t: F.length(t) > longer_than)
    return (lines.select(key, F.posexplode(kept).alias("pos", "token"))
            .select(key, (F.col("pos") + 1).cast("int").alias("token_no"), "token"))
