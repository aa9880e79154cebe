"""SentencePiece encoding to the N best segmentations, and decoding.

All pieces that fit a text form a lattice. A forward Viterbi pass scores the
best way to reach each position; a backward A* search then uses these scores
as its exact estimate of what is left, so it completes segmentations in falling
order of score. No piece spans the gap between two words, so words are searched
apart: the forward pass runs over the distinct words of many texts at once, and
the A* search over those words whose change costs a text least.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import slices
from quarry.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 3

SPACE = "▁"  # how piece models write a space

# Scores are whole numbers of 2**-20 nats, so that equal sums compare equal.
_UNIT = 1 << 20
_UNKNOWN_LOSS = 10
_NEVER = -(1 << 60)

# Words up to this many bytes are searched together, so many at once; longer ones singly.
_LONG = 48
_WORDS_AT_ONCE = 20_000


class PieceLattice:
    """N-best segmentation with the pieces of a SentencePiece model.

    Unigram models bring log-probabilities. Merge (BPE) models only rank their
    pieces; rank ``r`` then counts as probability ``1 / ((r + 1) H)`` (Zipf's
    law). Characters without a piece are written as byte pieces, so decoding
    returns every text unchanged; texts are not normalised.
    """

    def __init__(self, model: bytes, n: int = N_BEST):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        normal = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i)
                                                 or processor.is_byte(i) or processor.is_unused(i))]
        scores = {i: processor.get_score(i) for i in normal}
        if all(score == int(score) for score in scores.values()):
            total = math.log(sum(1 / (rank + 1) for rank in range(len(normal))))
            scores = {i: -math.log(rank + 1) - total for rank, i in enumerate(sorted(normal, key=lambda i: -scores[i]))}
        self.n = n
        # Pieces as the bytes they stand for; a space that a text itself writes as SPACE has no piece.
        self.pieces = {processor.id_to_piece(i).replace(SPACE, " ").encode(): (round(scores[i] * _UNIT), i) for i in normal}
        self.longest = max(map(len, self.pieces))
        self.bytes = np.array([processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32)
        if not all(processor.is_byte(int(i)) for i in self.bytes):
            raise ValueError("the model has no byte pieces, so texts could not be restored")
        self.byte_score = min(score for score, _ in self.pieces.values()) - _UNKNOWN_LOSS * _UNIT
        self.surface = [b""] * size
        for piece, (_, i) in self.pieces.items():
            self.surface[i] = piece
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        # Texts are cut before a space that follows another character, and around bytes that stand in no longer piece.
        self.cut_at_spaces = not any(b" " in piece.lstrip(b" ") for piece in self.pieces)
        joined = set(b"".join(piece for piece in self.pieces if len(piece) > 1))
        self.alone = np.array([value < 128 and value not in joined for value in range(256)])
        self._build_trie()

    def _build_trie(self) -> None:
        """Store the pieces' prefix tree in arrays: the child of ``node`` by ``byte`` is at ``base[node] + byte``."""
        children: list[dict[int, int]] = [{}]
        ends: dict[int, tuple[int, int]] = {}
        for piece, end in self.pieces.items():
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = end
        self.base = np.zeros(len(children), np.int32)
        owner, child, free, beyond = {}, {}, 256, 0
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            own = children[node]
            if len(own) > 1:  # placed one after the other, leaving gaps
                start = beyond
                while any(start + byte in owner for byte in own):
                    start += 1
                beyond = max(beyond, start - 64)
            elif own:  # single children fill the gaps
                while free in owner:
                    free += 1
                start = free - min(own)
            else:
                break
            self.base[node] = start
            for byte, to in own.items():
                owner[start + byte], child[start + byte] = node, to
        self.owner, self.child = (np.full(max(owner) + 257, -1, np.int32) for _ in range(2))
        self.owner[list(owner)], self.child[list(child)] = list(owner.values()), list(child.values())
        self.end_score = np.array([ends.get(node, (0, -1))[0] for node in range(len(children))], np.int64)
        self.end_id = np.array([ends.get(node, (0, -1))[1] for node in range(len(children))], np.int32)

    def search(self, word: bytes) -> list[tuple[int, list[int]]]:
        """The ``n`` best segmentations of a word as (score, ids), best first."""
        pieces, longest, size = self.pieces, self.longest, len(word)
        spelled = bytearray(size)
        for start, byte in enumerate(word):
            width = _char_width(byte)
            if width and word[start:start + width] not in pieces:
                spelled[start:start + width] = b"\1" * width
        ahead, arcs = [0] + [None] * size, [[]]
        for end in range(1, size + 1):
            into = []
            if spelled[end - 1]:
                into.append((end - 1, self.byte_score, int(self.bytes[word[end - 1]])))
            for start in range(max(0, end - longest), end):
                piece = pieces.get(word[start:end])
                if piece:
                    into.append((start, *piece))
            into = [arc for arc in into if ahead[arc[0]] is not None]
            ahead[end] = max((ahead[start] + score for start, score, _ in into), default=None)
            arcs.append(into)
        found, order, visits = [], 0, [0] * (size + 1)
        queue = [(-ahead[size], size, 0, 0, None)]
        while queue and len(found) < self.n:
            _, at, _, behind, path = heapq.heappop(queue)
            if visits[at] == self.n:  # further ways from here to the end cannot be among the best
                continue
            visits[at] += 1
            if at == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((behind, ids))
                continue
            for start, score, piece in arcs[at]:
                order += 1
                heapq.heappush(queue, (-(behind + score + ahead[start]), start, order, behind + score, (piece, path)))
        return found

    def _forward(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward pass over words of one length, given as columns of bytes.

        Returns each word's best score, what its second best loses, and its
        best pieces (flat, from last to first) with their numbers per word.
        """
        size, count = chars.shape
        best, second = np.full((size + 1, count), _NEVER), np.full((size + 1, count), _NEVER)
        width, piece = np.zeros((size + 1, count), np.int64), np.zeros((size + 1, count), np.int32)
        spelled, best[0] = np.zeros((size + 4, count), bool), 0

        def relax(rows, start, end, score, ids):
            first, other = best[start, rows] + score, second[start, rows] + score
            old, runner = best[end, rows], second[end, rows]
            up = first > old
            best[end, rows] = np.where(up, first, old)
            second[end, rows] = np.where(up, np.maximum(old, other), np.maximum(runner, first))
            width[end, rows[up]], piece[end, rows[up]] = end - start, ids[up]

        for start in range(size):
            rows = np.flatnonzero(best[start] > _NEVER // 2)
            node, wide = np.zeros(len(rows), np.int32), _WIDTHS[chars[start, rows]]
            all_rows, covered = rows, np.zeros(count, bool)
            for end in range(start + 1, min(size, start + self.longest) + 1):
                slot = self.base[node] + chars[end - 1, rows]
                on = np.flatnonzero(self.owner[slot] == node)
                if not len(on):
                    break
                rows, node, wide = rows[on], self.child[slot[on]], wide[on]
                ids = self.end_id[node]
                whole = np.flatnonzero(ids >= 0)
                if len(whole):
                    covered[rows[whole[wide[whole] == end - start]]] = True
                    relax(rows[whole], start, end, self.end_score[node[whole]], ids[whole])
            bare = all_rows[~covered[all_rows]]
            for more in range(4):
                spelled[start + more, bare[_WIDTHS[chars[start, bare]] > more]] = True
            bare = np.flatnonzero(spelled[start])
            if len(bare):
                relax(bare, start, start + 1, self.byte_score, self.bytes[chars[start, bare]])
        ids, owners, rows, at = [], [], np.arange(count), np.full(count, size)
        while len(rows):
            ids.append(piece[at, rows])
            owners.append(rows)
            at = at - width[at, rows]
            rows, at = rows[at > 0], at[at > 0]
        ids, owners = np.concatenate(ids), np.concatenate(owners)
        return best[size], best[size] - second[size], ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=count)

    def best(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best segmentation of every word: scores, losses of the second best, flat ids, and their offsets."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        data, sizes = np.frombuffer(words.buffers()[2], np.uint8), np.diff(offsets)
        scores, gaps, counts = (np.zeros(len(words), np.int64) for _ in range(3))
        rows_of, ids_of = [], []
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            if size > _LONG:
                for row in group:
                    (score, ids), *others = self.search(words[row].as_py())
                    scores[row], gaps[row], counts[row] = score, score - others[0][0] if others else -_NEVER, len(ids)
                    ids_of.append(np.array(ids, np.int32))
                    rows_of.append(np.full(len(ids), row))
                continue
            for rows in np.array_split(group, len(group) // _WORDS_AT_ONCE + 1):
                chars = data[offsets[rows] + np.arange(size)[:, None]]
                scores[rows], gaps[rows], ids, counts[rows] = self._forward(chars)
                # Each word's pieces were found from last to first.
                ends = np.cumsum(counts[rows])
                owner = np.repeat(np.arange(len(rows)), counts[rows])
                ids_of.append(ids[(ends - counts[rows] + ends - 1)[owner] - np.arange(len(ids))])
                rows_of.append(rows[owner])
        order = np.argsort(np.concatenate(rows_of), kind="stable")
        return scores, gaps, np.concatenate(ids_of)[order], np.concatenate([[0], np.cumsum(counts)])

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words of all texts, each text with a leading space, and the number of the first word of each text."""
        led = pa.compute.binary_join_element_wise(pa.scalar(b" "), texts, pa.scalar(b""))
        offsets = np.frombuffer(led.buffers()[1], np.int32)[led.offset:led.offset + len(led) + 1]
        data = np.frombuffer(led.buffers()[2], np.uint8)[:offsets[-1]]
        cut, space, alone = np.zeros(len(data) + 1, bool), data == 32, self.alone[data]
        if self.cut_at_spaces:
            cut[1:-1] = space[1:] & ~space[:-1]
        cut[:-1] |= alone
        cut[1:] |= alone
        cut[offsets] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), led.buffers()[2]])
        return words, np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> list[list[tuple[float, np.ndarray]]]:
        """The ``n`` best segmentations of each text as (log-probability, ids), best first.

        An empty text has one segmentation, without pieces.
        """
        texts = texts.cast(pa.binary())
        words, first = self._cut(texts)
        coded = words.dictionary_encode()
        code, distinct = coded.indices.to_numpy(), coded.dictionary
        scores, gaps, ids, offsets = self.best(distinct)
        sizes = np.diff(offsets)[code]
        ends = np.cumsum(sizes)
        flat = ids[np.repeat(offsets[code] - ends + sizes, sizes) + np.arange(ends[-1])]
        begins, totals, losses = ends - sizes, np.add.reduceat(scores[code], first[:-1]), gaps[code]
        near = []  # per text, the words that lose least by a change: only they can differ in its n best
        for _ in range(self.n - 1):
            least = np.minimum.reduceat(losses, first[:-1])
            hit = np.flatnonzero(losses == np.repeat(least, np.diff(first)))
            hit = hit[np.unique(np.searchsorted(first, hit, side="right"), return_index=True)[1]]
            near.append(np.where(least < -_NEVER // 2, hit, -1))
            losses[hit] = -_NEVER
        found, known = [], {}
        for row, text in enumerate(pa.compute.binary_length(texts).to_numpy()):
            if not text:
                found.append([(0.0, np.empty(0, np.int32))])
                continue
            start, choices = begins[first[row]], []
            whole = flat[start:ends[first[row + 1] - 1]]
            for at in sorted(int(several[row]) for several in near if several[row] >= 0):
                ways = known.get(code[at])
                if ways is None:
                    ways = known[code[at]] = self.search(distinct[code[at]].as_py())
                choices.append([(ways[0][0] - score, begins[at] - start, ends[at] - start, way) for score, way in ways])
            changes = heapq.nsmallest(self.n, product(*choices), key=lambda change: sum(loss for loss, *_ in change))
            found.append([((totals[row] - sum(loss for loss, *_ in change)) / _UNIT, _replaced(whole, change))
                          for change in changes])
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded to ``ids``."""
        surface = self.surface
        return b"".join([surface[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def _char_width(byte: int) -> int:
    """Bytes of the UTF-8 character that starts with ``byte``; 0 inside a character."""
    return 1 if byte < 0x80 else 0 if byte < 0xC0 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4


_WIDTHS = np.array([_char_width(byte) for byte in range(256)])


def _replaced(ids: np.ndarray, changes: tuple) -> np.ndarray:
    parts, done = [], 0
    for _, start, end, way in changes:
        parts += [ids[done:start], way]
        done = end
    return np.concatenate([*parts, ids[done:]]).astype(np.int32)


def load_model(path: str | None = None) -> bytes:
    """Contents of a model file, by default the 32,000-piece model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _offsets(sizes: list[int]) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def encode_documents(docs: DataFrame, model: bytes, n: int = N_BEST, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id, segmentations`` for every row: up to ``n`` (score, ids), best first.

    A null text has null segmentations, an empty one a single segmentation without ids.
    """
    lattice = docs.sparkSession.sparkContext.broadcast(PieceLattice(model, n))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            found = lattice.value.encode(texts.fill_null(""))
            every = [one for several in found for one in several]
            ids = pa.ListArray.from_arrays(_offsets([len(one) for _, one in every]),
                                           pa.array(np.concatenate([one for _, one in every])))
            items = pa.StructArray.from_arrays([pa.array([s for s, _ in every], pa.float64()), ids], ["score", "ids"])
            lists = pa.ListArray.from_arrays(_offsets([len(several) for several in found]), items, mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "segmentations"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, segmentations array<struct<score: double, ids: array<int>>>")


def decode_documents(encoded: DataFrame, model: bytes, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id, text`` from lists of piece ids; null ids give a null text."""
    lattice = encoded.sparkSession.sparkContext.broadcast(PieceLattice(model, 1))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [lattice.value.decode(row.values.to_numpy()) if row.is_valid else None for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = encoded.select(F.col(doc_id).alias("doc_id"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def encode_and_restore(docs: DataFrame, model: bytes, n: int = N_BEST) -> DataFrame:
    """Segmentations of every document, and the text decoded again from the best one."""
    encoded = encode_documents(docs, model, n)
    lattice = docs.sparkSession.sparkContext.broadcast(PieceLattice(model, 1))

    @F.pandas_udf("string")
    def restore(ids):
        return ids.map(lambda row: None if row is None else lattice.value.decode(np.asarray(row)))

    return encoded.withColumn("restored", restore(F.col("segmentations")[0]["ids"]))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best segmentations of every document, with the text restored from the first."""
    return encode_and_restore(read_table(spark, data_dir, "documents"), load_model())
