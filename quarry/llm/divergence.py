"""How far the sources of each language differ in the words they use.

The smoothed share of every common word is worked out for each source. Two
sources differ by the sum, over all words, of the differences between their
shares; a source's own words are those it uses more than its language does.

A word's share in a source depends only on how often it occurs there. So the
words of a language form a matrix with a row per word and a column per source
and count level, 1 where the word has that level. Its product with its own
transpose tells for every two sources how many words have which pair of
levels, and each pair of levels has one price: the difference between its
shares. The words are dealt out in blocks, whose products add up.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import character_table, slices, split_words, write_stage
from quarry.sources.tables import read_table

MIN_DOCUMENTS = 30  # a language keeps the words found in so many of its documents
SMOOTHING = 5  # added to every count
SCALE = 1_000_000_000  # shares are whole billionths
OWN_WORDS = 50  # reported for each source

BLOCK_WORDS = 2048
_BLOCK_CELLS = 1 << 21  # words times sources that one task holds
_COLUMNS_AT_ONCE = 1024
_LETTERS = character_table(string.ascii_letters)
_GROUP = ["lang", "source"]


def word_uses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``lang, source, term, n, docs``: uses of each word in each source, and the documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, lengths = split_words(batch.column("text"), _LETTERS)
            groups = pa.StructArray.from_arrays([batch.column(c) for c in _GROUP], _GROUP)
            names, group = np.unique(_codes(groups.field(0)) * len(batch) + _codes(groups.field(1)), return_index=True, return_inverse=True)[1:]
            size = max(len(words.dictionary), 1)
            pairs, uses = np.unique(np.repeat(np.arange(len(lengths)), lengths) * size + words.indices.to_numpy(), return_counts=True)
            cells, at = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True)
            n, found = np.bincount(at, weights=uses, minlength=len(cells)).astype(np.int64), np.bincount(at, minlength=len(cells))
            owners = groups.take(pa.array(names[cells // size]))
            yield pa.RecordBatch.from_arrays([*owners.flatten(), words.dictionary.take(pa.array(cells % size)), pa.array(n), pa.array(found)],
                                             [*_GROUP, "term", "n", "docs"])

    counted = docs.select(*_GROUP, F.col(text).alias("text")).mapInArrow(
        count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def smoothed_share(n: Column, total: Column, terms: Column) -> Column:
    """Share of a word with ``n`` of ``total`` uses among ``terms`` words, exactly, in whole billionths rounded down, plus 1."""
    wide = lambda number: number.cast("decimal(19,0)")
    parts = {"above": (wide(n) + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), "below": wide(total) + wide(terms) * SMOOTHING}
    return F.call_function("div", parts["above"], parts["below"]) + 1


def _block_differences(key: tuple, rows: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over one block of words.

    Rows without a term give each source and its share for words that it lacks.
    """
    named = pa.compute.is_valid(rows.column("term"))
    sources, uses = rows.filter(pa.compute.invert(named)).sort_by("source"), rows.filter(named)
    names, absent = sources.column("source").combine_chunks(), sources.column("share").to_numpy()
    term = _codes(uses.column("term").combine_chunks())
    group = pa.compute.index_in(uses.column("source"), names).to_numpy()
    levels = np.zeros((term.max(initial=-1) + 1, len(names)), np.int64)
    shares = np.broadcast_to(absent, levels.shape).copy()
    levels[term, group], shares[term, group] = uses.column("n").to_numpy(), uses.column("share").to_numpy()
    columns, owner, price = [], [], []
    for k in range(len(names)):
        found, first, level = np.unique(levels[:, k], return_index=True, return_inverse=True)
        columns.append(level + len(price))
        owner += [k] * len(found)
        price += shares[first, k].tolist()
    owner, price, total = np.array(owner, int), np.array(price, float), np.zeros((len(names), len(names)))
    # Products count at most BLOCK_WORDS words, and priced sums stay below 2^53: floating point is exact here.
    marks = np.zeros((len(levels), len(price)), np.float32)
    for column in columns:
        marks[np.arange(len(levels)), column] = 1
    for i in range(0, len(price), _COLUMNS_AT_ONCE):
        for j in range(i, len(price), _COLUMNS_AT_ONCE):
            a, b = slice(i, i + _COLUMNS_AT_ONCE), slice(j, j + _COLUMNS_AT_ONCE)
            priced = (marks[:, a].T @ marks[:, b]) * np.abs(price[a, None] - price[b])
            starts = [np.flatnonzero(np.diff(owner[part], prepend=-1)) for part in (a, b)]
            sums = np.add.reduceat(np.add.reduceat(priced, starts[0], axis=0), starts[1], axis=1)
            total[np.ix_(owner[a][starts[0]], owner[b][starts[1]])] += sums
    low, high = np.triu_indices(len(names), 1)
    return pa.table({"lang": pa.array([key[0].as_py()] * len(low), pa.string()), "a": names.take(pa.array(low)), "b": names.take(pa.array(high)),
                     "value": total[low, high].astype(np.int64)})


def source_differences(groups: DataFrame, uses: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed difference between each source and every other one of its language.

    ``groups`` holds ``lang, source, sources, terms, absent`` (their number in the
    language, its words, and the share of a word the source lacks), ``uses`` the
    ``lang, source, term, n, share, sources, terms`` of the words in use.
    """
    size = F.greatest(F.lit(16), F.least(F.lit(BLOCK_WORDS), F.floor(_BLOCK_CELLS / F.col("sources"))))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / size)).cast("int")
    heads = groups.select(*_GROUP, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(None).cast("string").alias("term"),
                          F.lit(0).cast("long").alias("n"), F.col("absent").alias("share"))
    cells = uses.select(*_GROUP, F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "term", "n", "share")
    found = heads.unionByName(cells).groupBy("lang", "block").applyInArrow(
        _block_differences, "lang string, a string, b string, value long")
    summed = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return summed.select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, own_words: int = OWN_WORDS, text: str = "text") -> DataFrame:
    """Compare the sources (``source``) of each language (``lang``) by their words.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every
    other source of the language, the most different first. Part ``term`` has up
    to ``own_words`` words that the source uses more than its language as a whole,
    by how much. Equal values go by the item. Null languages, sources and texts
    are read as empty ones. A language without common words has pairs of value 0.
    Repeated rows count as often as they occur; other columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in _GROUP], F.col(text).alias("text"))
    counted = write_stage(word_uses(docs), "word-uses")
    common = counted.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_documents)
    kept = write_stage(counted.drop("docs").join(common.drop("docs"), ["lang", "term"]), "common-words")
    languages = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    sources = docs.select(*_GROUP).distinct()
    zero = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    groups = write_stage(
        sources.join(kept.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
        .join(sources.groupBy("lang").agg(F.count("*").alias("sources")), "lang").join(languages, "lang", "left")
        .select(*_GROUP, "sources", *map(zero, ("total", "terms", "lang_total")))
        .withColumn("absent", F.when(F.col("terms") > 0, smoothed_share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)),
        "source-totals")
    priced = kept.join(groups, _GROUP).withColumn("share", smoothed_share(F.col("n"), F.col("total"), F.col("terms")))
    above = F.col("share") - smoothed_share(F.col("all"), F.col("lang_total"), F.col("terms"))
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select(*_GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    own = priced.select(*_GROUP, F.col("term").alias("item"), above.alias("value")).where("value > 0")
    return ranked(source_differences(groups, priced), "pair").unionByName(
        ranked(own, "term").where(F.col("rank") <= own_words))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
uses AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
grid AS (
  SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
  FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)),
shares AS (
  SELECT *, 1 + (1000000000 * (n + 5)) // (sum(n) OVER g + 5 * count(*) OVER g) AS p,
         1 + (1000000000 * (sum(n) OVER t + 5)) // (sum(n) OVER l + 5 * (count(DISTINCT term) OVER l)) AS q
  FROM grid WINDOW g AS (PARTITION BY lang, source), t AS (PARTITION BY lang, term), l AS (PARTITION BY lang)),
sums AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of each language, and the words that set each source apart."""
    return audit_sources(read_table(spark, data_dir, "documents"))
