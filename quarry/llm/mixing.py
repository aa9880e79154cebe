"""Repeat or thin out documents until their domains reach given shares of the tokens.

A classifier fitted on the labelled documents predicts how much of each text
belongs to each domain, also where a document has no label or mixes domains.
Projected gradient steps then fit a rate per document so that the expected
tokens per domain match their targets in the least-squares sense.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import free_name, slices, write_stage
from quarry.sources.tables import read_table

WINDOW_BYTES = 256  # texts are judged in windows of this size, whose domains may differ
SMOOTHING = 0.7  # exponent that brings the domains' own shares closer together
STEPS = 200
TOLERANCE = 1e-4

_PAIRS = 1 << 16
_WINDOWS_AT_ONCE = 1 << 13


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, the code of each byte pair, and where texts start; a text's last byte pairs with 0."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    codes = data.astype(np.int32) << 8
    codes[:-1] |= data[1:]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    codes[ends] &= 0xFF00
    return data, codes, offsets


def _word_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words per text, separated by ASCII white space."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = ~blank
    starts[1:] &= blank[:-1]
    full = np.diff(offsets) > 0
    firsts, counts = offsets[:-1][full], np.zeros(len(full), np.int64)
    starts[firsts] = ~blank[firsts]
    if len(firsts):
        counts[full] = np.add.reduceat(starts, firsts, dtype=np.int64)
    return counts


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over byte pairs: the log-probability of each pair in each domain."""

    domains: tuple[str, ...]
    prior: np.ndarray
    weights: np.ndarray

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text, and the share of each domain in it; an empty text has the shares of the labels."""
        data, codes, offsets = _pairs(texts)
        shares = np.tile(self.prior, (len(texts), 1))
        full = np.flatnonzero(np.diff(offsets) > 0)
        if len(full):
            begins, sizes = offsets[full], np.diff(offsets)[full]
            windows = -(-sizes // WINDOW_BYTES)
            first = np.cumsum(windows) - windows
            starts = np.repeat(begins - first * WINDOW_BYTES, windows) + np.arange(windows.sum()) * WINDOW_BYTES
            ends, scores = np.append(starts[1:], len(data)), []
            for k in range(0, len(starts), _WINDOWS_AT_ONCE):
                begin, end = starts[k], ends[k:k + _WINDOWS_AT_ONCE][-1]
                scores.append(np.add.reduceat(self.weights[codes[begin:end]], starts[k:k + _WINDOWS_AT_ONCE] - begin, axis=0))
            scores = np.concatenate(scores).astype(np.float64) + np.log(self.prior)
            likely = np.exp(scores - scores.max(axis=1, keepdims=True))
            likely *= ((ends - starts) / likely.sum(axis=1))[:, None]
            shares[full] = np.add.reduceat(likely, first, axis=0) / sizes[:, None]
        return _word_counts(data, offsets), shares


def fit_domains(docs: DataFrame, domain: str, text: str = "text") -> DomainClassifier:
    """Count the byte pairs of every labelled document per domain; rows without a label do not count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            _, codes, offsets = _pairs(batch.column("text"))
            names, kinds = batch.column("domain").to_pylist(), {}
            of = np.repeat([kinds.setdefault(name, len(kinds)) for name in names], np.diff(offsets))
            found = np.bincount(of * _PAIRS + codes, minlength=len(kinds) * _PAIRS).reshape(len(kinds), _PAIRS)
            for name, kind in kinds.items():
                totals[name] = totals.get(name, 0) + found[kind]
        for name, found in totals.items():
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some),
                                              pa.array(found[some])], ["domain", "pair", "n"])

    rows = docs.where(F.col(domain).isNotNull()).select(F.col(domain).cast("string").alias("domain"), F.col(text).alias("text"))
    counts = rows.mapInArrow(count, "domain string, pair long, n long").groupBy("domain", "pair").agg(F.sum("n").alias("n"))
    # At most 65,536 pairs per domain, however large the corpus.
    found = counts.toPandas()
    domains = sorted(found["domain"].unique())
    table = np.full((_PAIRS, max(len(domains), 1)), 0.1)
    table[found["pair"], [domains.index(name) for name in found["domain"]]] += found["n"]
    totals = table.sum(axis=0)
    return DomainClassifier(tuple(domains) or ("all",), totals / totals.sum(), np.log(table / totals).astype(np.float32))


@dataclass(frozen=True)
class Mixture:
    """Fitted rates: a document starts at 1, and every step moves it by its domain shares, not below ``least``.

    ``gap`` is what the expected tokens still lack or exceed in all domains
    together, as a share of the target tokens: near 0 when the targets are met,
    more when no rates can meet them or the steps ran out.
    """

    classifier: DomainClassifier
    steps: tuple[np.ndarray, ...]
    least: float
    targets: np.ndarray
    gap: float

    def rates(self, shares: np.ndarray) -> np.ndarray:
        return _rates(shares, self.steps, self.least)

    def measure(self, text: Column) -> Column:
        """``tokens, shares, rate`` of a text."""

        @F.arrow_udf("tokens long, shares array<double>, rate double")
        def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                found = [(np.empty(0, np.int64), np.empty((0, len(self.classifier.domains))))]
                found += [self.classifier.memberships(part.column("text")) for part in slices([pa.record_batch([batch], ["text"])], "text")]
                tokens, shares = map(np.concatenate, zip(*found))
                yield pa.StructArray.from_arrays([pa.array(tokens), _lists(shares), pa.array(self.rates(shares))], ["tokens", "shares", "rate"])

        return measured(text)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _rates(shares: np.ndarray, steps, least: float) -> np.ndarray:
    rates = np.maximum(np.ones(len(shares)), least)
    for step in steps:
        rates = np.maximum(rates - shares @ step, least)
    return rates


def _expected(members: DataFrame, steps: list[np.ndarray], least: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens per domain at the rates after ``steps``, and the tokens that every two domains share."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count + 1, count))
        for batch in batches:
            shares = batch.column("shares").flatten().to_numpy().reshape(-1, count)
            tokens = batch.column("tokens").to_numpy()
            sums[0] += (tokens * _rates(shares, steps, least)) @ shares
            sums[1:] += (shares * tokens[:, None]).T @ shares
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "n"])

    sums = np.zeros((count + 1) * count)
    for cell, n in members.select("tokens", "shares").mapInArrow(total, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
        sums[cell] = n
    sums = sums.reshape(count + 1, count)
    return sums[0], sums[1:]


def smoothed_targets(totals: np.ndarray) -> np.ndarray:
    """Tokens per domain with smoothed shares, as many as let every domain keep all it has."""
    wanted = totals ** SMOOTHING
    return wanted * np.max(totals / np.maximum(wanted, 1e-300), initial=0)


def fit_mixture(docs: DataFrame, domain: str, targets=smoothed_targets, least: float = 0.0, text: str = "text",
                most_steps: int = STEPS) -> Mixture:
    """Fit rates of at least ``least`` (0 or more) that bring the expected tokens per domain to their targets.

    ``targets`` turns the tokens that each domain has (in the order of the
    classifier's domains) into those it should have. Targets out of reach are
    approached in the least-squares sense, and the result's ``gap`` tells how
    near they came. Fitting ends when a step no longer changes the expected
    tokens, at the latest after ``most_steps``. Null and empty texts have no
    tokens, the domain shares of the whole corpus and a rate like any other.
    A step needs one pass over a table of
    domain shares; its direction is scaled by the tokens that domains share, so
    that one step suffices where no rate meets its bound.
    """
    classifier = fit_domains(docs, domain, text)
    count = len(classifier.domains)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, shares = classifier.memberships(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(tokens), _lists(shares)], ["tokens", "shares"])

    members = write_stage(docs.select(F.col(text).alias("text")).mapInArrow(
        measure, "tokens long, shares array<double>"), "domain-shares")
    steps: list[np.ndarray] = []
    reached, common = _expected(members, steps, 0.0, count)
    wanted = np.asarray(targets(reached), float)
    scale = np.linalg.pinv(common + 1e-9 * max(np.trace(common), 1e-9) * np.eye(count))
    before = np.full(count, np.inf)
    while len(steps) < most_steps and np.abs(reached - before).max() > TOLERANCE * max(wanted.sum(), 1.0):
        steps.append(scale @ (reached - wanted))
        before, (reached, _) = reached, _expected(members, steps, least, count)
    gap = float(np.abs(reached - wanted).sum() / max(wanted.sum(), 1.0))
    return Mixture(classifier, tuple(steps), least, wanted, gap)


def copies(rate: Column) -> Column:
    """Whole number of copies with the mean ``rate``; the fraction is settled by a hash of the row's place, whatever its id."""
    chance = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix_documents(docs: DataFrame, mixture: Mixture, text: str = "text") -> DataFrame:
    """Rows of ``docs``, each as often as its rate asks for, with all their columns.

    With ``least`` 1 or more, every row stays, also those with null or empty texts.
    """
    number = free_name(docs, "_copies")
    counted = docs.withColumn(number, copies(mixture.measure(F.col(text))["rate"]))
    repeated = F.when(F.col(number) > 0, F.array_repeat(F.lit(0), F.col(number))).otherwise(F.array().cast("array<int>"))
    return counted.withColumn(number, F.explode(repeated)).drop(number)


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, language shares, rate and copies of every document, for smoothed shares of the languages.

    Null and empty texts have 0 tokens and the languages' shares in the whole corpus.
    """
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_mixture(docs, domain="lang", least=1.0)
    measured = docs.select("doc_id", mixture.measure(F.col("text")).alias("m")).select("doc_id", "m.*")
    named = F.map_from_arrays(F.array(*map(F.lit, mixture.classifier.domains)), "shares")
    return measured.select("doc_id", "tokens", named.alias("shares"), "rate", copies(F.col("rate")).alias("copies"))
