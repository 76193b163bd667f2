"""Benchmark passages in documents, found by pigeonhole edit matching.

A test item may occur with up to k edits.  Cut into k + 1 pieces, at least one
piece then occurs unchanged: an Aho-Corasick automaton finds all exact pieces
in one pass over a text, and Myers' bit-parallel edit distance checks the text
around each hit.  Case and the kind of white space don't count.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed, as a share of an item's characters.
MAX_ERROR = 0.05
#: Items shorter than this must occur without edits and as whole words, as near ones are common by chance.
EXACT_CHARS = 40
#: Characters of items searched for in one pass; more items take more passes.
PASS_CHARS = 8_000_000
MATCHES = "array<struct<item_id: long, distance: int, start: int, end: int>>"


def plain(text: str | None) -> str:
    """Lower-cased text with single spaces."""
    return " ".join((text or "").split()).lower()


def in_word(text: str, at: int) -> bool:
    """True if position ``at`` lies between two letters or digits."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def closest(pattern: str, text: str) -> tuple[int, int]:
    """(edits, end) of the first best place of ``pattern`` in ``text``, by Myers' bit-parallel distance."""
    full, high = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    equal: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        equal[c] |= 1 << i
    up, down, score = full, 0, len(pattern)
    best = score, 0
    for end, c in enumerate(text, 1):
        eq = equal.get(c, 0)
        x = (((eq & up) + up) ^ up) | eq
        grow, shrink = down | (full & ~(x | up)), up & x
        score += bool(grow & high) - bool(shrink & high)
        grow, shrink = (grow << 1) & full, (shrink << 1) & full
        eq |= down
        up, down = shrink | (full & ~(eq | grow)), grow & eq
        if score < best[0]:
            best = score, end
    return best


@dataclass
class ItemMatcher:
    """Finds test items in texts; ``items`` are (item id, text)."""

    items: list[tuple[int, str]]
    max_error: float = MAX_ERROR
    pieces: dict[str, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self):
        self.items = [(i, p) for i, t in self.items if (p := plain(t))]
        for n, (_, text) in enumerate(self.items):
            count = self.budget(text) + 1
            cuts = [len(text) * k // count for k in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                self.pieces[text[a:b]].append((n, a))

    def budget(self, item: str) -> int:
        """Edits with which an item still counts as found."""
        return int(self.max_error * len(item)) if len(item) >= EXACT_CHARS else 0

    def _automaton(self):
        if not hasattr(self, "_built"):
            import ahocorasick

            self._built = ahocorasick.Automaton()
            for piece, places in self.pieces.items():
                self._built.add_word(piece, (len(piece), places))
            self._built.make_automaton()
        return self._built

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, edits, start, end) for each item in the text, at its best place; offsets are those of ``plain``."""
        text, windows = plain(text), defaultdict(list)
        if not text or not self.items:
            return []
        for last, (size, places) in self._automaton().iter(text):
            for n, at in places:
                length, room = len(self.items[n][1]), self.budget(self.items[n][1])
                start = last + 1 - size - at
                if length < EXACT_CHARS and (in_word(text, start) or in_word(text, last + 1)):
                    continue
                own = [max(0, start - room), start + length + room]
                while windows[n] and own[0] <= windows[n][-1][1]:
                    before = windows[n].pop()
                    own = [min(own[0], before[0]), max(own[1], before[1])]
                windows[n].append(own)
        found = []
        for n, spans in windows.items():
            item_id, pattern = self.items[n]
            edits, end = min((e, a + z) for a, b in spans for e, z in [closest(pattern, text[a:b])])
            if edits <= self.budget(pattern):
                back = text[max(0, end - len(pattern) - edits) : end][::-1]
                found.append((item_id, edits, end - closest(pattern[::-1], back)[1], end))
        return sorted(found)


def matchers(benchmark: DataFrame, max_error: float = MAX_ERROR) -> list[ItemMatcher]:
    """Matchers over all items of ``benchmark`` (item_id, text), each of bounded size."""
    out, items, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct().toLocalIterator():
        items.append((row[0], row[1]))
        size += len(row[1])
        if size >= PASS_CHARS:
            out.append(ItemMatcher(items, max_error))
            items, size = [], 0
    return [*out, ItemMatcher(items, max_error)] if items or not out else out


def benchmark_matches(text: Column, found_by: list[ItemMatcher]) -> Column:
    """Array of the items that each whole text contains, each at its best place, the first of equals.

    Empty for null, empty and clean texts, and without items.  Texts may have
    any length; rows that repeat are searched each.
    """

    def column(matcher: ItemMatcher) -> Column:
        @F.pandas_udf(MATCHES)
        def find(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("item_id", "distance", "start", "end"), m)) for m in matcher.find(t)] for t in texts])

        return find(text)

    return F.concat(*[column(m) for m in found_by])
