"""Helpers shared by the text operators: stored tables and vectorised word hashing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.storage import scratch_path

#: Bytes of text hashed at once; bounds the working arrays of a task.
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WordCache(dict[str, bytes]):
    """Token ids of words: the first ``most`` stay, those added after them until more are added."""

    def __init__(self, most: int):
        self.most, self.rare = most, {}

    def __missing__(self, word: str) -> bytes:
        return self.rare[word]

    def add(self, found: dict[str, bytes]) -> None:
        self.rare = found if len(self) >= self.most else {}
        if not self.rare:
            self.update(found)


def text_runs(texts: pd.Series) -> Iterator[list[str]]:
    """Runs of neighbouring texts with about BLOCK characters each; null counts as empty."""
    texts = texts.fillna("")
    for _, run in texts.groupby((texts.str.len().cumsum() // BLOCK).to_numpy()):
        yield run.tolist()


def crc_part(doc_id: Column, parts: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that near values have unrelated hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if not hasattr(_powers, "kept"):
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        up, down = np.full(BLOCK + 1, _BASE), np.full(BLOCK + 1, inverse)
        up[0] = down[0] = 1
        _powers.kept = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers.kept


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a byte array; white space is 0x20 and 0x09 to 0x0D."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word with A-Z lower-cased.

    A word's hash is a polynomial in its bytes, read from running sums over
    blocks of at most BLOCK bytes; a longer word is hashed on its own.
    """
    up, down = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + BLOCK, side="right"))
        if j <= i:
            code = 0
            for at in range(base, ends[i], BLOCK):
                part = _lower(data[at : min(at + BLOCK, ends[i])])
                code = (code * 31 + int((_BYTE_CODES[part] * up[: len(part)]).sum(dtype=np.uint64))) % 2**64
            out[i] = code
            i += 1
            continue
        block = _lower(data[base : ends[j - 1]])
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[block] * up[: len(block)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; a shorter sequence gives one hash of all its words, none gives none."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def text_blocks(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first, last, bytes, offsets) for runs of texts of about BLOCK bytes; null counts as empty.

    Text ``first + k`` is ``bytes[offsets[k]:offsets[k + 1]]``, which ends in one space.
    """
    parts, size, first = [], 0, 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "replace") + b" ")
        size += len(parts[-1])
        if size >= BLOCK or i == len(texts) - 1:
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            yield first, i + 1, np.frombuffer(b"".join(parts), np.uint8), offsets
            parts, size, first = [], 0, i + 1
