"""Vectors compressed to one code byte for each of their parts.

Vectors are cut into equal parts, and each part position learns a codebook by
rounds of exact integer k-means.  The vectors are stored as tiles.  In a tile,
each part's points lie in the order of a Hilbert curve, in flat blocks of
neighbours with their bounding box and sum.  The distances from a box to the
codebook's entries leave a short list of those that can be nearest to any of
its points.  A block with a single such entry adds its stored sum; the others
compare their points with the short list only.

Only codebooks and their sums pass through the driver: ENTRIES numbers for
each component of a vector, however many vectors there are.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.common import stored
from skymart.llm.vectors import exact_kind, integers, matrix, shape, usable

ENTRIES = 256
#: Vectors of a tile, which is one row of the stored table.
TILE = 8192
#: Points of a block.
BLOCK = 128
NO_ID, NO_LABEL = -(2**63), -(2**40)


def curve_order(points: np.ndarray, spread: float) -> np.ndarray:
    """Order of points along a Hilbert curve over cells of about ``spread`` / 2; components after the 63rd don't count."""
    dims = min(points.shape[1], 63)
    bits = max(1, min(8, 63 // dims))
    half = 1 << (bits - 1)
    x = np.clip(np.floor(points[:, :dims].T * (half / (2 * spread + 1e-9))) + half, 0, 2 * half - 1).astype(np.int64)
    bit = half
    while bit > 1:
        low = bit - 1
        for axis in x:
            swap = np.where(axis & bit, 0, (x[0] ^ axis) & low)
            flip = np.where(axis & bit, low, 0)
            axis ^= swap
            x[0] ^= swap ^ flip
        bit >>= 1
    gray = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for b in range(1, bits):
        turn ^= np.where(gray[-1] >> b & 1, (1 << b) - 1, 0)
    gray ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for b in reversed(range(bits)):
        for axis in gray:
            key = key << 1 | (axis >> b & 1)
    return np.argsort(key, kind="stable")


@dataclass
class Blocks:
    """One part of a tile's vectors in curve order, with the box and sum of each run of BLOCK points."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, spread: float) -> Blocks:
        order = curve_order(points, spread)
        points = points[order]
        starts = np.arange(0, len(points), BLOCK)
        return cls(order, points, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts), np.add.reduceat(points.astype(np.int64), starts))

    def short_lists(self, book: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """(block, its points' range, entries that can be nearest to one of its points, ascending)."""
        for i, (low, high) in enumerate(zip(self.low.astype(np.int64), self.high.astype(np.int64))):
            below, above = low - book, book - high
            near = np.square(np.maximum(np.maximum(below, above), 0)).sum(1)
            far = np.square(np.maximum(book - low, high - book)).sum(1)
            yield i, slice(i * BLOCK, (i + 1) * BLOCK), np.flatnonzero(near <= far.min())


def nearest(points: np.ndarray, entries: np.ndarray, kind: type) -> np.ndarray:
    """Index of each point's nearest entry, the first of equals."""
    squares = np.square(entries).sum(1).astype(kind)
    return (squares - 2 * (points.astype(kind) @ entries.T.astype(kind))).argmin(1)


@dataclass(frozen=True)
class Codebooks:
    """One codebook per part: ``books[p]`` has an entry in each row."""

    books: list[np.ndarray]
    kind: type

    def sums(self, part: int, blocks: Blocks) -> np.ndarray:
        """Per entry, the sum of the points nearest to it, and in the last column their number."""
        book = self.books[part]
        out = np.zeros((len(book), book.shape[1] + 1), np.int64)
        for i, at, ids in blocks.short_lists(book):
            points = blocks.points[at]
            if len(ids) == 1:
                out[ids[0], :-1] += blocks.sums[i]
                out[ids[0], -1] += len(points)
            else:
                best = ids[nearest(points, book[ids], self.kind)]
                np.add.at(out, best, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        return out

    def codes(self, part: int, blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each vector's part, in the tile's order."""
        book, entries = self.books[part], np.empty(len(blocks.order), np.int64)
        for _, at, ids in blocks.short_lists(book):
            entries[at] = ids[nearest(blocks.points[at], book[ids], self.kind)]
        errors = np.square(blocks.points - book[entries]).sum(1)
        back = np.argsort(blocks.order)
        return entries[back], errors[back]

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for book in self.books for x in book.ravel()).encode()).hexdigest()


def _tiles(rows: DataFrame, cuts: list[int], spread: float) -> DataFrame:
    def build(batches):
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= TILE:
                whole = pd.concat(held)
                for a in range(0, len(whole) - len(whole) % TILE, TILE):
                    yield tile(whole[a : a + TILE])
                held = [whole[len(whole) - len(whole) % TILE :]]
        if held and (rest := pd.concat(held)).size:
            yield tile(rest)

    def tile(batch: pd.DataFrame) -> pd.DataFrame:
        points = matrix(batch["vector"])
        parts = [Blocks.of(points[:, a:b], spread) for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({"tile": [pickle.dumps((batch["vec_id"].to_numpy(), batch["label"].to_numpy(), parts))]})

    return stored(rows.mapInPandas(build, "tile binary"), "vector-tiles")


def _learn(tiles: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with each used entry moved to the mean of its points, rounded down."""

    def add(batches):
        total = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books.books]
        for batch in batches:
            for content in batch["tile"]:
                for part, blocks in enumerate(pickle.loads(content)[2]):
                    total[part] += books.sums(part, blocks)
        flat = np.concatenate([t.ravel() for t in total])
        cells = np.flatnonzero(flat)
        yield pd.DataFrame({"cell": cells, "total": flat[cells]})

    found = tiles.mapInPandas(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    flat = np.zeros(sum(b.size + len(b) for b in books.books), np.int64)
    flat[found["cell"]] = found["total"]
    moved, at = [], 0
    for book in books.books:
        sums = flat[at : at + book.size + len(book)].reshape(len(book), -1)
        counts = sums[:, -1:]
        moved.append(np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), book))
        at += sums.size
    return Codebooks(moved, books.kind)


def compress(vectors: DataFrame, scale: int = 1024, parts: int = 4, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``) and the codebooks learnt from all of them.

    Components become floor(``scale`` * x).  The codebooks start as the
    vectors with the ENTRIES smallest ids.  Returns ``vec_id``, ``label``,
    ``code`` (two hex digits per part), ``error`` (squared distance) and
    ``label_error`` (its sum over equal labels, nulls together).

    Left out are vectors that are null, empty or hold a component that is null
    or not finite, and those of another length than the first.  Repeated rows
    are coded each; an empty table gives no rows.  Other columns are ignored.
    Components beyond LIMIT / ``scale`` count as that.
    """
    rows = vectors.filter(usable(F.col("embedding"))).select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("vec_id"),
        F.coalesce(F.col("label").cast("long"), F.lit(NO_LABEL)).alias("label"),
        integers(F.col("embedding"), scale).alias("vector"),
    )
    found = shape(rows)
    rows = rows.filter(F.size("vector") == found.length)
    first = rows.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").toPandas()
    cuts = [found.length * p // parts for p in range(parts + 1)]
    start = matrix(first["vector"]).astype(np.int64) if len(first) else np.zeros((1, found.length), np.int64)
    books = Codebooks([start[:, a:b] for a, b in zip(cuts, cuts[1:])], exact_kind(4 * found.length * found.most**2))
    tiles = _tiles(rows, cuts, found.square**0.5)
    for _ in range(rounds):
        books = _learn(tiles, books)

    def encode(batches):
        for batch in batches:
            for content in batch["tile"]:
                ids, labels, blocks = pickle.loads(content)
                entries, errors = zip(*[books.codes(p, b) for p, b in enumerate(blocks)])
                text = np.stack(entries, 1).astype(np.uint8).tobytes().hex()
                codes = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pd.DataFrame({"vec_id": ids, "label": labels, "code": codes, "error": sum(errors)})

    coded = stored(tiles.mapInPandas(encode, "vec_id long, label long, code string, error long"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    known = lambda name, missing: F.when(F.col(name) != missing, F.col(name)).alias(name)
    return coded.join(by_label, "label").select(known("vec_id", NO_ID), known("label", NO_LABEL), "code", "error", "label_error"), books
