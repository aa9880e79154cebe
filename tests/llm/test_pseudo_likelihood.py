import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import pseudo_likelihood as pl
from tests.llm.conftest import documents


def test_neighbours_help_on_unseen_documents(spark, data_root):
    """The network gives held-out words more probability than their frequency alone does."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text")
    network = pl.fit_network(docs.where("crc32(text) % 5 != 0"))
    table = docs.where("crc32(text) % 5 = 0").limit(300).toArrow()
    sequence, places, counts = network.codes(table.column("text").combine_chunks())
    assert len(places) == counts.sum() > 10_000
    frequency = np.bincount(sequence[places], minlength=pl.CODES) / len(places)
    assert network.score(sequence, places).mean() > np.log(frequency[sequence[places]]).mean() + 0.1


def test_scores_sum_over_the_words(spark, odd_docs):
    network = pl.fit_network(odd_docs)
    rows = {r.doc_id: r for r in pl.score_documents(odd_docs, network).collect()}
    assert [(rows[k].words, rows[k].log_likelihood, rows[k].mean_log_likelihood) for k in (1, 2, 3)] == [(0, 0.0, None)] * 3
    assert rows[4].words == 5 and rows[4].log_likelihood < 0 and rows[8].words == 1
    assert rows[4].log_likelihood == pytest.approx(rows[5].log_likelihood)


def test_probabilities_sum_to_one():
    network = pl.WindowNetwork(["a"], np.arange(pl.CODES))
    sequence = np.full(5, pl.PAD, np.int16)
    total = 0
    for code in range(pl.CODES):
        sequence[2] = code
        total += np.exp(network.score(sequence, np.array([2]))[0])
    assert abs(total - 1) < 1e-4


def test_words_of_one_code_have_their_own_probabilities(spark, monkeypatch):
    """Whether tasks know a word's count or it is joined, its share in the code counts; all shares sum to one."""
    same = [word for word in map("r{}".format, range(5000)) if pl._shared_code(word) == pl.OWN_CODES][:3]
    frequent = " ".join(f"w{k}" for k in range(pl.OWN_CODES))
    corpus = documents(spark, [(k, frequent, None) for k in range(9)] + [(9, f"{same[0]} " * 5 + same[1], None)])
    for share in (pl.KNOWN_SHARE, 1):
        monkeypatch.setattr(pl, "KNOWN_SHARE", share)
        network = pl.fit_network(corpus)
        assert bool(network.known) == (share > 1)
        alone = {r.doc_id: r.log_likelihood for r in pl.score_documents(documents(
            spark, [(k, word, None) for k, word in enumerate(same)] + [(3, f"{same[0]} {same[0]}", None)]), network).collect()}
        sequence, places, _ = network.codes(pa.array([same[0], f"{same[0]} {same[0]}"]))
        code, *pair = network.score(sequence, places)
        assert np.exp([alone[k] - code for k in range(3)]) == pytest.approx([5 / 7, 1 / 7, 1 / 7])
        assert alone[3] == pytest.approx(sum(pair) + 2 * np.log(5 / 7))


def test_equals_scoring_word_by_word(spark, odd_docs):
    """Every probability from the network's weights and the counts of all words, one word at a time."""
    corpus = odd_docs.unionByName(documents(spark, [(20, "one two one rare", None), (21, "two one five one two", None)]))
    network = pl.fit_network(corpus)
    texts = {r.doc_id: (r.text or "").encode().split() for r in corpus.collect()}
    counts = Counter(word for r in corpus.collect() for word in (r.text or "").encode().split())
    ranked = sorted(counts, key=lambda word: (-counts[word], word))
    code = {word: k for k, word in enumerate(ranked)}  # few enough words for codes of their own
    w = {name: values.astype(float) for name, values in network.weights.items()}
    for row in pl.score_documents(corpus, network).collect():
        padded, total = [pl.PAD] * 2 + [code[word] for word in texts[row.doc_id]] + [pl.PAD] * 2, 0.0
        for at in range(2, len(padded) - 2):
            hidden = np.tanh(sum(w["inputs"][k][padded[at + offset]] for k, offset in enumerate(pl.OFFSETS)))
            scores, (kind, member) = hidden @ w["outputs"], divmod(padded[at], pl.MEMBERS)
            for part, right in ((scores[:pl.CLASSES] + w["classes"], kind), (scores[pl.CLASSES:] + w["members"][kind], member)):
                total += part[right] - np.log(np.exp(part).sum())
        assert row.log_likelihood == pytest.approx(total, rel=1e-4, abs=1e-9)


def test_no_documents(spark):
    none = documents(spark, [])
    assert pl.score_documents(none, pl.fit_network(none)).collect() == []
