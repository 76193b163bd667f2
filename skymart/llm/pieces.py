"""SentencePiece encoding and decoding over a lattice of pieces.

A text falls into words, and no piece reaches across two of them.  For each
word, its substrings of at most a piece's length are joined with the piece table;
the matches are the edges of the word's lattice, and a fold over them gives the
segmentation: the best sum of scores for unigram models, or the best merge
first for BPE models.  BPE words of up to SHORT_WORD characters bypass the
lattice: merging their neighbouring parts directly gives the same ids.  Words
repeat, so each process keeps the ids of those it has seen, and documents never
leave their task.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Bytes that a process spends on remembered words, and what one takes beside its characters.
CACHE_BYTES = 200_000_000
WORD_BYTES = 200
#: Characters up to which a word's neighbours are scanned instead of queued.
SHORT_WORD = 48
_WORDS = re.compile(rf"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
Edges = dict[tuple[int, int], tuple[float, int]]


def viterbi(size: int, edges: Edges) -> list[tuple[int, int]]:
    """Spans of the path from 0 to ``size`` with the best sum of scores; a character without an edge is a span of its own."""
    worst = min((s for s, _ in edges.values()), default=0.0) - 10
    best = [(0.0, 0)] + [(float("-inf"), 0)] * size
    by_end: dict[int, list[tuple[int, float]]] = {}
    for (a, b), (score, _) in edges.items():
        by_end.setdefault(b, []).append((a, score))
    for b in range(1, size + 1):
        ways = by_end.get(b, [])
        if all(a != b - 1 for a, _ in ways):
            ways = [*ways, (b - 1, worst)]
        best[b] = max((best[a][0] + score, -a) for a, score in ways)
        best[b] = best[b][0], -best[b][1]
    spans, b = [], size
    while b:
        spans.append((best[b][1], b))
        b = best[b][1]
    return spans[::-1]


def merges(size: int, edges: Edges) -> list[tuple[int, int]]:
    """Spans left after joining, again and again, the two neighbours whose edge scores best, the first of equals."""
    right, left = list(range(1, size + 1)), list(range(-1, size))
    queue: list[tuple[float, int, int, int]] = []

    def offer(a: int, middle: int) -> None:
        if 0 <= a and middle < size and (a, right[middle]) in edges:
            heapq.heappush(queue, (-edges[a, right[middle]][0], a, middle, right[middle]))

    for a in range(size - 1):
        offer(a, a + 1)
    while queue:
        _, a, middle, b = heapq.heappop(queue)
        if right[a] == middle and middle < size and right[middle] == b:
            right[a], right[middle] = b, -1
            if b < size:
                left[b] = a
            offer(left[a], a)
            offer(a, b)
    spans, a = [], 0
    while a < size:
        spans.append((a, right[a]))
        a = right[a]
    return spans


def merge_parts(word: str, score: Callable[[str, float], float]) -> list[str]:
    """The spans of ``merges`` as text, found by scanning all neighbours at each step.

    The steps grow with the square of the length; on short words they take a
    fraction of the time that building the lattice and its queue does.
    """
    none = float("-inf")
    parts = list(word)
    gains = [score(a + b, none) for a, b in pairwise(parts)]
    while gains and (best := max(gains)) > none:
        i = gains.index(best)
        parts[i] += parts.pop(i + 1)
        del gains[i]
        if i < len(gains):
            gains[i] = score(parts[i] + parts[i + 1], none)
        if i:
            gains[i - 1] = score(parts[i - 1] + parts[i], none)
    return parts


class KnownWords(dict[str, bytes]):
    """Ids of words as 32-bit integers, found on first use and kept while CACHE_BYTES last."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode, self.room = encode, CACHE_BYTES

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode(word)).tobytes()
        size = WORD_BYTES + 2 * len(word) + len(ids)
        if size <= self.room:
            self[word] = ids
            self.room -= size
        return ids


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model file's bytes."""

    def __init__(self, model: bytes, unigram: bool = False):
        import sentencepiece

        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(table.get_piece_size())
        self.text = [table.id_to_piece(i) for i in ids]
        self.bytes = {int(self.text[i][3:5], 16): i for i in ids if table.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.control = {i for i in ids if table.is_control(i)}
        self.unknown, self.fold = table.unk_id(), viterbi if unigram else merges
        self.pieces = {self.text[i]: (table.get_score(i), i) for i in ids if not (table.is_byte(i) or i in self.control or table.is_unknown(i))}
        self.starts = {p[:k]: self.pieces.get(p[:k]) for p in self.pieces for k in range(1, len(p) + 1)}
        self.scores = {p: score for p, (score, _) in self.pieces.items()}
        self.raw = [bytes([self.byte_of[i]]) if i in self.byte_of else b"" if i in self.control else self.text[i].encode() for i in ids]
        self.known = KnownWords(self.encode_word)

    def lattice(self, word: str) -> Edges:
        """Edges (start, end) -> (score, id) of all substrings that are pieces, each start tried while some piece goes on."""
        n, starts, found = len(word), self.starts, {}
        for a in range(n):
            b = a + 1
            while b <= n and (part := word[a:b]) in starts:
                if piece := starts[part]:
                    found[a, b] = piece
                b += 1
        return found

    def parts(self, word: str) -> list[str]:
        """The word cut into pieces and characters that no piece covers."""
        if self.fold is merges and len(word) <= SHORT_WORD:
            return merge_parts(word, self.scores.get)
        return [word[a:b] for a, b in self.fold(len(word), self.lattice(word))]

    def encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self.parts(word):
            if piece := self.pieces.get(part):
                ids.append(piece[1])
            elif self.bytes:
                ids += [self.bytes[x] for x in part.encode("utf-8", "replace")]
            else:
                ids.append(self.unknown)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Piece ids of a whole text as 32-bit integers; null and empty texts have none."""
        words = _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; control pieces have none."""
        raw = b"".join([self.raw[i] for i in ids])
        return raw.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def codec(model: bytes, unigram: bool = False) -> PieceCodec:
    """The codec of this process, which keeps its words from one task to the next."""
    return PieceCodec(model, unigram)


def encode_pieces(text: Column, model: bytes, unigram: bool = False) -> Column:
    """Array of the piece ids of each whole text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [codec(model, unigram).encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text of each array of piece ids; null stays null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([codec(model).decode(r.values.to_numpy().tolist()) if r.is_valid else None for r in rows], pa.string())

    return decode(ids)
