import random
from itertools import combinations

import pytest
import xxhash

from quarry.llm import common, simhash
from quarry.llm.components import connected_components
from tests.llm.conftest import ODD_ROWS, documents


def plain_simhash(text):
    """The definition, one bit at a time."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\r", " ")
    words = [w for w in words.replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, distance=3):
    """Smallest id reachable from each, trying all pairs."""
    found = {doc: doc for doc, _ in prints}
    changed = True
    while changed:
        changed = False
        for (a, p), (b, q) in combinations(prints, 2):
            low = min(found[a], found[b])
            if (p ^ q).bit_count() <= distance and (found[a], found[b]) != (low, low):
                found[a] = found[b] = low
                changed = True
    return found


@pytest.mark.parametrize("text", [None, "", "a", "A b", "a B c d", "é É x y z " * 50])
def test_fingerprint_follows_the_definition(text):
    assert simhash.simhash(text) == plain_simhash(text)


def test_odd_documents(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    want = groups([(doc, plain_simhash(text)) for doc, text, _ in ODD_ROWS])
    assert sorted((r.doc_id, int(r.fingerprint, 16), r.component_id) for r in rows) == sorted(
        (doc, plain_simhash(text), want[doc]) for doc, text, _ in ODD_ROWS)
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("block_rows", [None, 16])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, block_rows):
    """Fingerprints around few centres, so that buckets are crowded and chains of links arise."""
    if block_rows:
        monkeypatch.setattr(common.spread_blocks, "__defaults__", (block_rows,))
    chance, prints = random.Random(1), {}
    centres = [chance.getrandbits(64) for _ in range(4)]
    while len(prints) < 300:
        value = chance.choice(centres)
        for _ in range(chance.randrange(9)):
            value ^= 1 << chance.randrange(64)
        prints[value] = len(prints)
    rows = [(value - (1 << 64) if value >> 63 else value, doc) for value, doc in prints.items()]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "fp long, doc long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = groups([(doc, value) for value, doc in prints.items()])
    assert {doc: found.get(doc, doc) for doc in want} == want


def test_allowances_sum_to_what_finds_every_pair():
    cost, chosen = simhash.allot([{-1: 0, 0: 5, 1: 50}, {-1: 0, 0: 100, 1: 900}, {-1: 0, 0: 1, 1: 2}], 2)
    assert (cost, chosen) == (7, [0, -1, 1])


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)}
