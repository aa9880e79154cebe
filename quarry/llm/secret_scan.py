"""Secrets in documents, found through an inverted index of trigrams.

Every rule's regular expression is reduced to a Boolean query: literals of
which at least one must occur, each of them a set of trigrams. A rule is tried
only on documents whose postings satisfy its query; a rule without mandatory
trigrams is tried on all. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import write_stage
from quarry.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    group=2, least=6)
ACCESS = SecretRule("access", r"AKIA[A-Z0-9]{16,}")
HEX = SecretRule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

# Literal variants of one part of a pattern that are followed up; a part with more counts as unknown.
_MOST_VARIANTS = 64
# Steps of a running sum that are taken within one array before starting the next.
_SUM_BLOCK = 256


def _variants(items) -> set[str] | None:
    """All texts that a part of a pattern can match, if these are few."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            ends = {chr(value)}
        elif kind is op.SUBPATTERN:
            ends = _variants(value[3])
        elif kind is op.BRANCH:
            branches = [_variants(branch) for branch in value[1]]
            ends = None if None in branches else set().union(*branches)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            ends = _variants(value[2])
            ends = ends and (ends | {""} if value[0] == 0 else ends)
        else:
            ends = None
        if ends is None or len(found) * len(ends) > _MOST_VARIANTS:
            return None
        found = {start + end for start in found for end in ends}
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams that a text with a match must hold, lower-cased: all of any one set, for every list.

    An empty query means that the pattern has no mandatory trigrams.
    """
    runs: list[set[str]] = [{""}]
    for item in parser.parse(pattern):
        ends = _variants([item])
        if ends is None or len(runs[-1]) * len(ends) > _MOST_VARIANTS:
            runs.append({""})
        if ends is not None:
            runs[-1] = {start + end for start in runs[-1] for end in ends}
    return [[{text[at:at + 3] for at in range(len(text) - 2)} for text in sorted({text.lower() for text in run})]
            for run in runs if min(map(len, run)) >= 3]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index ``trigram, doc_id`` of the given lower-case trigrams, from one pass over the texts."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    held = F.array(*[F.when(F.contains("text", F.lit(trigram)), F.lit(trigram)) for trigram in trigrams])
    return lowered.select("doc_id", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[list[set[str]]]]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query a document's postings satisfy."""

    def holds(query: list[list[set[str]]]) -> Column:
        every = F.lit(True)
        for run in query:
            some = F.lit(False)
            for trigrams in run:
                some |= F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(trigrams))))) == len(trigrams)
            every &= some
        return every

    met = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(F.array(*[F.when(holds(query), F.lit(kind)) for kind, query in queries.items()]))
    return met.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _running_sums(sizes: Column) -> Column:
    """Sums of an array up to each element, in blocks so that long arrays stay cheap."""

    def within(numbers: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(numbers, first, lambda done, n: F.struct(
            (done["sum"] + n).alias("sum"), F.array_append(done["sums"], done["sum"] + n).alias("sums")))["sums"]

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _SUM_BLOCK).cast("int")),
                         lambda b: F.slice(sizes, b * _SUM_BLOCK + 1, F.lit(_SUM_BLOCK)))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
    return F.flatten(F.zip_with(blocks, F.zip_with(within(totals, F.lit(0)), totals, lambda end, own: end - own), within))


def _spans(rule: SecretRule, order: int) -> Column:
    """Matches of a rule in ``text`` as (start, order, end, kind), in code points.

    The text between matches gives their positions.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    wide = F.transform(matches, F.char_length)
    between = F.transform(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)), F.char_length)
    judged = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
    ends = _running_sums(F.zip_with(between, wide, lambda gap, own: gap + own))
    found = F.transform(F.arrays_zip(ends.alias("end"), wide.alias("wide"), judged.alias("judged")), lambda m: F.struct(
        (m["end"] - m["wide"]).alias("start"), F.lit(order).alias("order"), m["end"].alias("end"),
        F.lit(rule.kind).alias("kind"), m["judged"].alias("judged")))
    return F.filter(found, lambda span: span["judged"] >= rule.least)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, text, found`` for every row of ``docs``, repeated rows too.

    ``found`` lists the secrets as (start, order, end, kind, judged) by start,
    then by the order of the rules. A null text counts as empty.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    if queries:
        trigrams = sorted({t for query in queries.values() for run in query for literal in run for t in literal})
        chosen = write_stage(candidates(postings(docs, trigrams), queries), "candidates")
        met = docs.alias("d").join(chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")), "left").select(
            "d.doc_id", "d.text", "kinds")
    else:
        met = docs.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = "array<struct<start: int, order: int, end: int, kind: string, judged: int>>"
    found = []
    for order, rule in enumerate(rules):
        tried = F.rlike("text", F.lit(rule.pattern))
        if rule.kind in queries:
            tried = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) & tried
        found.append(F.when(tried, _spans(rule, order)).otherwise(F.array().cast(none)).cast(none))
    return met.select("doc_id", "text", F.array_sort(F.concat(*found)).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the three basic kinds, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents")).drop("text")
    basic = F.filter("found", lambda span: span["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(rule.kind) for rule in BASE_RULES],
                        F.sha2(_joined(basic), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
