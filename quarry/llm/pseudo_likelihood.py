"""Score documents by how well each word can be told from its neighbours.

A small network looks at the two words on either side of a masked word and
predicts it. The sum of its log-probabilities over all words of a document is
the document's pseudo-log-likelihood. Every task trains on its own documents;
the tasks' networks are then averaged.

The network tells frequent words apart and puts the others into shared codes.
A word's probability within its code is its share in the code's occurrences,
from the word counts of the whole corpus. These stay a distributed table: the
tasks know the more common words, and the rest are joined.

Texts are split into words and looked up once; training and scoring both read
the codes that are written then.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import slices, split_words, write_stage
from quarry.sources.tables import read_table

# A word's code is a pair (class, member): frequent words have their own, the others share the last quarter.
CLASSES, MEMBERS = 32, 64
CODES = CLASSES * MEMBERS
OWN_CODES = CODES * 3 // 4
PAD = CODES

# Tasks hold the counts of words that make up at least one in so many of the corpus, hence never more words than this.
KNOWN_SHARE = 1 << 20

OFFSETS = (-2, -1, 1, 2)
HIDDEN = 24
BATCH = 8192
RATE = 0.1
SEED = 3

_COUNTED_AT_ONCE = 1_000_000  # distinct words of single slices
_BLOCK = 4096  # weights sent together
_SURE = 60  # log-odds beyond this count as this, which keeps their exponentials within single precision


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all documents, counted in the tasks before they are shuffled."""

    def merged(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in slices(batches, "text"):
            words, _ = split_words(batch.column("text"))
            found = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            parts.append(pa.table({"word": words.dictionary, "n": found}))
            size += len(found)
            if size > _COUNTED_AT_ONCE:
                yield from merged(parts).to_batches()
                parts, size = [], 0
        if parts:
            yield from merged(parts).to_batches()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class WindowNetwork:
    """Predicts a word's class, and its member within the class, from the words around it."""

    def __init__(self, words: list[str], frequency: np.ndarray):
        """``words`` get codes of their own; ``frequency`` holds the corpus count of every code."""
        self.words = pa.array(words, pa.string())
        # A word that the corpus lacks counts as one more occurrence of its code.
        self.within = np.where(np.arange(CODES) < OWN_CODES, 0.0, -np.log(np.maximum(frequency, 0) + 1.0))
        self.known: dict[str, float] = {}
        self.counts: DataFrame | None = None
        random = np.random.default_rng(SEED)
        share = (frequency.reshape(CLASSES, MEMBERS) + 1) / (frequency.sum() + CODES)
        self.weights = {
            "inputs": random.normal(0, 0.1, (len(OFFSETS), CODES + 1, HIDDEN)).astype(np.float32),
            "outputs": random.normal(0, 0.1, (HIDDEN, CLASSES + MEMBERS)).astype(np.float32),
            "classes": np.log(share.sum(axis=1)).astype(np.float32),
            "members": np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32),
        }

    def __getstate__(self) -> dict:
        """Tasks get everything but the table of word counts."""
        return self.__dict__ | {"counts": None}

    def codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all texts with padding between them, the places of real words, and their number per text."""
        words, counts = split_words(texts)
        return *_sequence(self._look_up(words.dictionary)[0][words.indices.to_numpy()], counts), counts

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Codes of distinct words, and positions and text of those in shared codes."""
        codes = pa.compute.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int16)
        rare = np.flatnonzero(codes < 0)
        shared = words.take(pa.array(rare)).to_pylist()
        codes[rare] = [_shared_code(word) for word in shared]
        return codes, rare, shared

    def encode_texts(self, texts: pa.Array) -> list[pa.Array]:
        """Per text its words, their codes, the log-shares of words within their codes, and the words whose log-count is still to be added, with their uses."""
        words, counts = split_words(texts)
        codes, rare, shared = self._look_up(words.dictionary)
        logs = np.fromiter((self.known.get(word, -1.0) for word in shared), float, len(shared))
        within, unknown = self.within[codes], np.zeros(len(codes), bool)
        within[rare] += np.maximum(logs, 0)
        unknown[rare] = logs < 0
        indices, ends = words.indices.to_numpy(), np.cumsum(counts)
        left = np.flatnonzero(unknown[indices])
        text = np.searchsorted(ends, left, side="right")
        pairs, uses = np.unique(text * len(codes) + indices[left], return_counts=True)
        starts = np.searchsorted(pairs, np.arange(len(counts) + 1) * len(codes)).astype(np.int32)
        found = words.dictionary.take(pa.array(pairs % max(len(codes), 1)))
        offsets = np.append(0, ends * codes.itemsize).astype(np.int32)
        return [pa.array(counts), pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(codes[indices])]),
                pa.array(_sums(within[indices], counts)),
                pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays([found, pa.array(uses)], ["word", "uses"]))]

    def _forward(self, sequence: np.ndarray, places: np.ndarray):
        """Hidden layer, and the relative odds of all classes and of all members of the right class, each with its sum."""
        w, target = self.weights, sequence[places]
        hidden = np.tanh(sum(w["inputs"][k][sequence[places + offset]] for k, offset in enumerate(OFFSETS)))
        scores = hidden @ w["outputs"]
        odds = []
        for part in (scores[:, :CLASSES] + w["classes"], scores[:, CLASSES:] + w["members"][target // MEMBERS]):
            np.exp(np.clip(part, -_SURE, _SURE, out=part), out=part)
            odds.append((part, part @ np.ones(part.shape[1], part.dtype)))
        return hidden, *odds

    def score(self, sequence: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of every word given its neighbours."""
        found = [np.empty(0)]
        for start in range(0, len(places), BATCH):
            at = places[start:start + BATCH]
            _, (classes, every_class), (members, every_member) = self._forward(sequence, at)
            target, row = sequence[at], np.arange(len(at))
            chance = classes[row, target // MEMBERS].astype(np.float64) * members[row, target % MEMBERS] / every_class / every_member
            found.append(np.log(np.maximum(chance, 1e-60)))
        return np.concatenate(found)

    def train(self, sequence: np.ndarray, places: np.ndarray, memory: dict[str, np.ndarray]) -> None:
        """One pass of AdaGrad over the words; ``memory`` holds the squared gradients so far."""
        w = self.weights
        for start in range(0, len(places), BATCH):
            at = places[start:start + BATCH]
            hidden, *odds = self._forward(sequence, at)
            target, row = sequence[at], np.arange(len(at))
            kind = target // MEMBERS
            error = np.concatenate([part / total[:, None] for part, total in odds], axis=1)
            error[row, kind] -= 1
            error[row, CLASSES + target % MEMBERS] -= 1
            inner = (error @ w["outputs"].T) * (1 - hidden ** 2)
            _step(w["outputs"], memory["outputs"], slice(None), hidden.T @ error / len(at))
            _step(w["classes"], memory["classes"], slice(None), error[:, :CLASSES].sum(axis=0) / len(at))
            _step(w["members"], memory["members"], *_by_code(kind, error[:, CLASSES:]))
            for k, offset in enumerate(OFFSETS):
                _step(w["inputs"][k], memory["inputs"][k], *_by_code(sequence[at + offset], inner))


def _sequence(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in order, with padding between texts, and the places of real words."""
    places = np.arange(counts.sum()) + 2 * np.repeat(np.arange(1, len(counts) + 1), counts)
    sequence = np.full(counts.sum() + 2 * len(counts) + 2, PAD, np.int16)
    sequence[places] = codes
    return sequence, places


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    sums, some = np.zeros(len(counts)), counts > 0
    if some.any():
        sums[some] = np.add.reduceat(values, (np.cumsum(counts) - counts)[some])
    return sums


def _shared_code(word: str) -> int:
    return OWN_CODES + zlib.crc32(word.encode("utf-8", "surrogatepass")) % (CODES - OWN_CODES)


def _by_code(codes: np.ndarray, gradients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean gradient of the batch for each code that occurs in it."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    return ranked[starts], np.add.reduceat(gradients[order], starts, axis=0) / len(codes)


def _step(weights: np.ndarray, memory: np.ndarray, rows, gradient: np.ndarray) -> None:
    memory[rows] += gradient ** 2
    weights[rows] -= RATE * gradient / np.sqrt(memory[rows] + 1e-10)


def count_codes(docs: DataFrame, text: str = "text") -> WindowNetwork:
    """An untrained network that knows how often every word of the documents occurs."""
    counts = write_stage(word_counts(docs, text), "word-counts")
    own = counts.orderBy(F.desc("n"), "word").limit(OWN_CODES).toPandas()
    bucket = OWN_CODES + F.pmod(F.crc32("word"), F.lit(CODES - OWN_CODES))
    totals, frequency = counts.groupBy(bucket.alias("code")).agg(F.sum("n").alias("n")).collect(), np.zeros(CODES)
    for code, n in totals:
        frequency[code] = n
    for code, (word, n) in enumerate(zip(own["word"], own["n"])):
        frequency[code] = n
        frequency[_shared_code(word)] -= n
    network = WindowNetwork(own["word"].tolist(), frequency)
    known = counts.where(F.col("n") >= frequency.sum() / KNOWN_SHARE).toPandas()
    network.known = dict(zip(known["word"], np.log(known["n"].to_numpy(float)).tolist()))
    network.counts = counts
    return network


def encode_documents(docs: DataFrame, network: WindowNetwork, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every row's words as codes, for training and scoring."""
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *sent.value.encode_texts(batch.column("text"))],
                                             ["row", "doc_id", "words", "codes", "known", "rest"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("text"))
    return write_stage(rows.mapInArrow(encode, "row long, doc_id long, words long, codes binary, known double, "
                                               "rest array<struct<word: string, uses: long>>"), "word-codes")


def _encoded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes with padding, the places of words and their number per text, from written codes."""
    counts = batch.column("words").to_numpy()
    return *_sequence(np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.int16), counts), counts


def train_network(encoded: DataFrame, network: WindowNetwork) -> None:
    """Train on all encoded documents: one network per task from a common start, averaged by the words each has seen."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, memory = 0, {name: np.zeros_like(values) for name, values in network.weights.items()}
        for batch in slices(batches, "codes"):
            sequence, places, _ = _encoded(batch)
            network.train(sequence, places, memory)
            seen += len(places)
        flat = np.concatenate([values.ravel() for values in network.weights.values()]).astype(np.float64) * seen
        yield blocks(enumerate(np.split(np.append(seen, flat), range(_BLOCK, len(flat) + 1, _BLOCK))))

    def blocks(parts) -> pa.RecordBatch:
        numbers, values = zip(*parts)
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([v.tobytes() for v in values])], ["block", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(*(column.to_pylist() for column in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(values)
        if sums:
            yield blocks(sums.items())

    schema = "block int, n binary"
    trained = encoded.select("words", "codes").mapInArrow(train, schema).repartition("block").mapInArrow(add, schema)
    # As many numbers as the network has weights, whatever the size of the corpus.
    sums = np.concatenate([np.empty(0), *(np.frombuffer(row.n) for row in trained.orderBy("block").collect())])
    if len(sums) and sums[0] > 0:
        flat, start = (sums[1:] / sums[0]).astype(np.float32), 0
        for name, values in network.weights.items():
            network.weights[name] = flat[start:start + values.size].reshape(values.shape)
            start += values.size


def fit_network(docs: DataFrame, text: str = "text") -> WindowNetwork:
    """A network trained on all documents."""
    network = count_codes(docs, text)
    train_network(encode_documents(docs.select(F.lit(0).alias("doc_id"), F.col(text).alias("text")), network), network)
    return network


def score_encoded(encoded: DataFrame, network: WindowNetwork) -> DataFrame:
    """``doc_id, words, log_likelihood, mean_log_likelihood`` for every encoded row."""
    sent = encoded.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "codes"):
            sequence, places, counts = _encoded(batch)
            sums = _sums(sent.value.score(sequence, places), counts) + batch.column("known").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("words"), pa.array(sums)],
                                             ["row", "doc_id", "words", "known"])

    scored = encoded.select("row", "doc_id", "words", "codes", "known").mapInArrow(
        score, "row long, doc_id long, words long, known double")
    # The logarithm of a single occurrence is 0.
    rest = encoded.select("row", F.inline("rest")).join(network.counts.where("n > 1"), "word").groupBy("row").agg(
        F.sum(F.col("uses") * F.log("n")).alias("joined"))
    total = F.col("known") + F.coalesce("joined", F.lit(0.0))
    return scored.join(rest, "row", "left").select("doc_id", "words", total.alias("log_likelihood")).withColumn(
        "mean_log_likelihood", F.try_divide("log_likelihood", "words"))


def score_documents(docs: DataFrame, network: WindowNetwork, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, words, log_likelihood, mean_log_likelihood`` for every row.

    A null or empty text has no words, a sum of 0 and a null mean. A word that
    the network's corpus lacks is as likely as one that stands there once and
    has the same code.
    """
    return score_encoded(encode_documents(docs, network, doc_id, text), network)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    network = count_codes(docs)
    encoded = encode_documents(docs, network)
    train_network(encoded, network)
    return score_encoded(encoded, network)
