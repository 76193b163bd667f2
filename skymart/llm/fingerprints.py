"""Document fingerprints by a homomorphic multiset hash.

A text is taken as a multiset of paragraphs: its lines, cut further where a
sentence ends.  Each paragraph is hashed to a wide vector of +1 and -1, and the
fingerprint is the sum of the vectors modulo 2**16.  Sums don't depend on the
order of paragraphs, and a paragraph is added to or taken from a fingerprint
without reading the rest of the text.  Because the vectors of different
paragraphs are nearly orthogonal, the distance of two fingerprints also
estimates how many paragraphs the texts share.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lanes of a fingerprint: one per bit of a paragraph's hash.
WIDTH = 256
_ENDS = re.compile(r"\n|(?<=[.!?]) ")


def paragraphs(text: str | None) -> list[str]:
    """The non-empty lines and sentences of a text."""
    return [p for p in _ENDS.split(text or "") if p]


def fingerprint(parts: list[str]) -> np.ndarray:
    """Sum of the parts' hash vectors modulo 2**16; without parts all lanes are 0."""
    digests = b"".join(hashlib.blake2b(p.encode("utf-8", "replace"), digest_size=WIDTH // 8).digest() for p in parts)
    ones = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, WIDTH // 8), axis=1).sum(0, dtype=np.int64)
    return (2 * ones - len(parts)).astype(np.int16)


def insert(mark: np.ndarray, parts: list[str]) -> np.ndarray:
    """Fingerprint after adding ``parts`` anywhere in the text."""
    return mark + fingerprint(parts)


def delete(mark: np.ndarray, parts: list[str]) -> np.ndarray:
    """Fingerprint after taking ``parts`` out of the text."""
    return mark - fingerprint(parts)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common paragraphs, from 0 to 1; equal fingerprints have 1."""
    if (a == b).all():
        return 1.0
    size_a, size_b, apart = (float(np.square(x.astype(np.float64)).mean()) for x in (a, b, a - b))
    shared = max(0.0, (size_a + size_b - apart) / 2)
    return min(1.0, shared / max(size_a + size_b - shared, 1e-9))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the next one's text by descending id; after the last comes the first.

    Null texts become empty.  Rows without an id come last; rows of one id are
    ordered by text.  Documents are dealt out by ranges of ids, and the first
    document of each range is also sent to the range before it, so that no
    task sees more than its range.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    at = F.coalesce(F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b <= F.col("doc_id"))), F.lit(0)) if bounds else F.lit(0)
    at = F.when(F.col("doc_id").isNull(), 0).otherwise(at)
    tops = [(r["range"], r["top"]) for r in docs.groupBy(at.alias("range")).agg(F.max("doc_id").alias("top")).orderBy("range").collect()]
    heads = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    heads = docs.sparkSession.createDataFrame(heads, "top long, copy_to int")
    copies = docs.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("top"))).select("doc_id", "text", F.col("copy_to").alias("range"), F.lit(True).alias("copy"))
    rows = docs.select("doc_id", "text", at.alias("range"), F.lit(False).alias("copy")).union(copies)
    order = Window.partitionBy("range").orderBy("copy", F.col("doc_id").desc_nulls_last(), "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).filter("not copy").select("doc_id", "text", "next_text")


def _compare(text: pd.Series, edited: pd.Series, next_text: pd.Series) -> pd.DataFrame:
    last, out = ("", fingerprint([])), []
    for own, changed, after in zip(text, edited, next_text):
        mark = last[1] if last[0] == own else fingerprint(paragraphs(own))
        last = after, fingerprint(paragraphs(after))
        other = fingerprint(paragraphs(changed))
        out.append((mark.tobytes().hex(), other.tobytes().hex(), likeness(mark, other), likeness(mark, last[1])))
    return pd.DataFrame(out, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each whole text and of an edit of it, and their likeness.

    The edit replaces the last half of the code points by the first as many of
    the next document.  Returns ``doc_id``, ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    compare = F.pandas_udf(_compare, "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", 1, F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(docs).withColumn("edited", edited)
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited", compare("text", "edited", "next_text").alias("marks"))
    return rows.select("doc_id", "n_chars", "edited", "marks.*")
