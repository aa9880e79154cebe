import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import pieces
from tests.llm.conftest import ODD_ROWS, documents

LATTICE = pieces.PieceLattice(pieces.load_model(), 3)


def all_segmentations(word: bytes, lattice) -> list[int]:
    """Scores of every way to cut a short word into pieces, by recursion."""
    if not word:
        return [0]
    return [lattice.pieces[word[:k]][0] + rest for k in range(1, len(word) + 1) if word[:k] in lattice.pieces
            for rest in all_segmentations(word[k:], lattice)]


@pytest.mark.parametrize("word", [" the", "there", " encoding", "  a", "aaaaaa", " über"])
def test_search_finds_the_best_of_all_segmentations(word):
    want = sorted(all_segmentations(word.encode(), LATTICE), reverse=True)[:3]
    assert [score for score, _ in LATTICE.search(word.encode())] == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=4))
def test_texts_come_back_and_words_apart_equal_the_whole_text(texts):
    texts = [text.encode("utf-8", "replace").decode() for text in texts]
    for text, found in zip(texts, LATTICE.encode(pa.array(texts))):
        assert all(LATTICE.decode(ids) == text for _, ids in found)
        assert len({tuple(ids) for _, ids in found}) == len(found)
        if text:
            whole = LATTICE.search(b" " + text.encode())
            assert [score for score, _ in found] == pytest.approx([score / 2**20 for score, _ in whole])


def test_odd_documents(spark, odd_docs):
    rows = pieces.encode_and_restore(odd_docs, pieces.load_model()).collect()
    assert sorted((r.doc_id, r.restored) for r in rows if r.doc_id != 1) == sorted((d, t) for d, t, _ in ODD_ROWS if d != 1)
    assert [r.segmentations for r in rows if r.doc_id == 1] == [None]
    assert [len(r.segmentations[0].ids) for r in rows if r.doc_id == 2] == [0]


def test_decoding_table(spark):
    encoded = pieces.encode_documents(documents(spark, [(1, " two  words", "en")]), pieces.load_model(), n=1)
    ids = encoded.selectExpr("doc_id", "segmentations[0].ids AS ids")
    assert pieces.decode_documents(ids, pieces.load_model()).collect() == [(1, " two  words")]


def test_no_documents(spark):
    assert pieces.encode_and_restore(documents(spark, []), pieces.load_model()).collect() == []
