"""Packing of documents into token sequences of equal length.

Pieces of documents go into bins: the longest first, each into the fullest bin
with room.  A local search then works on the bins that are not full.  It takes
the emptiest one and moves a piece to another bin, or exchanges one or two of
its pieces for one there, always so that the fuller bin gains.  That increases
the sum of squared fills, until the emptiest bin has nothing left.

Pieces are dealt to groups of bounded size, which are packed apart.  The bins
of a group that are not full are packed again with those of other groups, until
one group is left or packing again saves less than a thousandth of them.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.common import WordCache, stored, text_runs

SEQUENCE = 4096
END_ID = 1
#: Pieces that are packed together at most, on average.
GROUP = 1 << 15
#: Words whose ids a process remembers.
CACHED_WORDS = 1_000_000
#: A control character that is a token of its own.
MARK = "\x01"
NO_ID = -(2**63)


class WordIds:
    """Token ids of texts, put together from those of their words, for a tokenizer that drops white space.

    Texts with a string of an added token, which may hold spaces, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = WordCache(CACHED_WORDS)
        mark = self._ids(MARK)
        self.mark = int(mark[0]) if len(mark) == 1 else -1

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode words in one text, with a mark after each."""
        ids = self._ids(f" {MARK} ".join([*words, ""]))
        ends = (4 * np.flatnonzero(ids == self.mark)).tolist()
        if len(ends) == len(words):
            raw = ids.tobytes()
            self.known.add({w: raw[a:b] for w, a, b in zip(words, [0, *(e + 4 for e in ends)], ends)})
        else:
            self.known.add({w: self._ids(w).tobytes() for w in words})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers."""
        words = [[] if any(a in t for a in self.added) else t.replace("\n", " ").split(" ") for t in texts]
        self._learn([w for w in set().union(*words) if w not in self.known])
        return [b"".join(map(self.known.__getitem__, w)) if w else self._ids(t).tobytes() for w, t in zip(words, texts)]


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The encoder of this process, which keeps its words from one task to the next."""
    return WordIds(tokenizer_json)


def cut_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Pieces of at most SEQUENCE ids: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    Every document ends with END_ID; a null text has no other.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches):
        encoder = word_ids(tokenizer_json)
        for batch in batches:
            rows = []
            encoded = (ids for run in text_runs(batch["text"]) for ids in encoder.encode(run))
            for doc_id, ids in zip(batch["doc_id"], encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                    part = ids[at : at + 4 * SEQUENCE]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin of each length: the longest first, each into the fullest bin with room for it."""
    bins, rooms, count = np.empty(len(lengths), np.int64), [], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, (length, -1))
        room, number = rooms.pop(at) if at < len(rooms) else (size, count)
        count += number == count
        bins[i] = number
        if room > length:
            insort(rooms, (room - length, number))
    return bins


def exchange(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, size: int) -> bool:
    """Make the exchange between bin ``source`` and a fuller one that fills that one best; False if there is none.

    Most exchanges fill a bin to the last token, so about one is made per bin.
    """
    own = np.flatnonzero(bins == source)
    own = own[np.argsort(lengths[own], kind="stable")]
    third = np.concatenate([[False, False], lengths[own][2:] == lengths[own][:-2]])[: len(own)]
    own = own[~third]  # two pieces of a length offer all that more of them would
    i, j = np.triu_indices(len(own), 1)
    first, second = np.concatenate([own, own[i]]), np.concatenate([np.full(len(own), -1), own[j]])
    given = lengths[first] + np.where(second < 0, 0, lengths[second])
    order = np.argsort(given, kind="stable")

    targets = np.flatnonzero((fill >= fill[source]) & (fill < size) & (np.arange(len(fill)) != source))
    there = np.flatnonzero(np.isin(bins, targets))
    taken = np.concatenate([np.zeros(len(targets), np.int64), lengths[there]])
    room = size - np.concatenate([fill[targets], fill[bins[there]]])
    best = np.searchsorted(given[order], taken + room, side="right") - 1
    gain = np.where(best >= 0, given[order[best]] - taken, 0)
    if not (gain > 0).any():
        return False
    k = int(np.where(gain > 0, taken + room - given[order[best]], size).argmin())
    target = targets[k] if k < len(targets) else bins[there[k - len(targets)]]
    if k >= len(targets):
        bins[there[k - len(targets)]] = source
    chosen = order[best[k]]
    bins[first[chosen]] = target
    if second[chosen] >= 0:
        bins[second[chosen]] = target
    fill[target] += gain[k]
    fill[source] -= gain[k]
    return True


def pack(lengths: np.ndarray, size: int = SEQUENCE) -> np.ndarray:
    """Bin of each length, at least 1 and at most ``size``, in as few bins as the local search finds."""
    bins = best_fit(lengths, size)
    fill = np.bincount(bins, lengths).astype(np.int64)
    moving = np.flatnonzero(fill[bins] < size)  # full bins stay as they are
    own, own_bins, stuck = lengths[moving], bins[moving], set()
    open_bins = np.unique(own_bins)
    spare = len(open_bins) - -(-own.sum() // size)
    for _ in range(100 + len(open_bins) // 2):
        waiting = [b for b in open_bins[fill[open_bins] % size > 0].tolist() if b not in stuck]
        if not waiting or (fill[open_bins] == 0).sum() == spare:
            break
        source = min(waiting, key=fill.__getitem__)
        if exchange(own, own_bins, fill, source, size):
            stuck.clear()
        else:
            stuck.add(source)
    bins[moving] = own_bins
    return bins


def _pack_groups(pieces: DataFrame, groups: int, turn: int) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``fill`` of their sequence, packed in ``groups`` groups."""

    def place(key, rows):
        rows = rows.assign(bin=pack(rows["length"].to_numpy())).sort_values(["bin", "doc_id", "piece"], kind="stable")
        by_bin = rows.groupby("bin")["length"]
        rows["offset"] = by_bin.cumsum() - rows["length"]
        rows["fill"] = by_bin.transform("sum")
        rows["sequence_id"] = (turn << 56) + (key[0] << 24) + rows["bin"]
        return rows[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "fill"]]

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    dealt = pieces.select(*columns, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long"
    return dealt.groupBy("group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Sequences of at most SEQUENCE ids that hold all whole texts of ``docs`` (``doc_id``, ``text``).

    Only documents longer than a sequence are cut.  Returns a row per piece:
    ``doc_id``, ``piece``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, its place there.

    Null and empty texts are their end id alone.  Rows that repeat an id, or
    have none, are packed each.  An empty table gives no rows; other columns
    are ignored.
    """
    waiting, done, turn = stored(cut_pieces(docs, tokenizer_json), "pieces"), [], 0
    count, before = waiting.count(), math.inf
    while count:
        groups = -(-count // GROUP)
        packed = stored(_pack_groups(waiting, groups, turn), "packed")
        in_use = packed.filter("offset = 0").count()
        full, waiting = packed.filter(F.col("fill") == SEQUENCE), packed.filter(F.col("fill") < SEQUENCE)
        left = waiting.agg(F.count("*"), F.count_if(F.col("offset") == 0), F.sum("length")).first()
        if groups == 1 or not left[0] or left[1] == -(-left[2] // SEQUENCE) or in_use > 0.999 * before:
            done.append(packed)
            break
        done.append(full)
        count, before, turn = left[0], left[1], turn + 1
    result = done[0] if done else waiting.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    for more in done[1:]:
        result = result.union(more)
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return result.select(doc_id, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
