import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from quarry.llm import exact
from tests.llm.conftest import ODD_ROWS, documents


def expected(rows):
    key = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    found = []
    for doc, text, _ in rows:
        group = [(-len(t or ""), d) for d, t, _ in rows if key(t) == key(text)]
        found.append((doc, min(group)[1], len(group), min(group)[1] == doc, hashlib.sha256(key(text).encode()).hexdigest()))
    return sorted(found)


@given(st.binary(max_size=200), st.binary(max_size=200))
def test_fingerprints_of_parts_combine(left, right):
    assert exact.fingerprint(left) + exact.fingerprint(right) == exact.fingerprint(left + right)


def test_long_text_is_hashed_by_chunks():
    data = bytes(range(256)) * 1000
    value = 0
    for byte in data:
        value = (value * exact.BASES[0] + byte) % exact.PRIMES[0]
    assert exact.fingerprint(data).values[0] == value


def test_odd_documents(spark, odd_docs):
    assert sorted(map(tuple, exact.exact_duplicates(odd_docs).collect())) == expected(ODD_ROWS)
    assert exact.exact_duplicates(documents(spark, [])).collect() == []


def test_texts_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    """With a fingerprint that sees only the length, the comparison has to separate the texts."""
    monkeypatch.setattr(exact, "fingerprint", lambda data: exact.Fingerprint((0, 0), len(data)))
    rows = [(i, f"é{i % 3} tail", "en") for i in range(30)]
    assert sorted(map(tuple, exact.exact_duplicates(documents(spark, rows)).collect())) == expected(rows)
