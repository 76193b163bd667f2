"""Packing against known best packings and the tokenizer's own ids; the texts are made up."""

import os
import random
import zlib

import numpy as np

from rows import odd_documents, sentence
from skymart.llm import packing


def fills(lengths, size):
    bins = packing.pack(np.array(lengths, np.int64), size)
    fill = np.bincount(bins, lengths)
    assert fill.max() <= size
    return np.sort(fill[fill > 0]).astype(int).tolist()


def test_search_saves_bins_that_best_fit_leaves():
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6])
    assert packing.best_fit(lengths, 60).max() + 1 == 4 and len(fills(lengths, 60)) == 3


def test_random_cuts_of_full_bins_are_packed_well():
    rng, extra, more = random.Random(1), 0, 0
    for _ in range(200):
        lengths = [b - a for _ in range(6) for c in [sorted(rng.sample(range(1, 60), 2))] for a, b in zip([0, *c], [*c, 60])]
        extra += len(fills(lengths, 60)) - 6
        more += int(packing.best_fit(np.array(lengths), 60).max()) + 1 - 6
    assert extra < more


def test_equal_and_unpairable_lengths():
    assert fills([60] * 5, 60) == [60] * 5
    assert fills([31] * 7, 60) == [31] * 7
    assert fills([1] * 130, 60) == [10, 60, 60]


def test_sequences_hold_all_ids_of_whole_texts(spark, tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json")) as f:
        json = f.read()
    rng = random.Random(2)
    extra = [(100 + i, sentence(rng, rng.randint(1, 900)), "", "", 0) for i in range(60)]
    extra += [(40, "it's a\tb\n\nC <|endoftext|>   é ", "", "", 0), (41, "a b " * 7000, "", "", 0)]
    docs = odd_documents(spark).union(spark.createDataFrame(extra, odd_documents(spark).schema))
    monkeypatch.setattr(packing, "GROUP", 50)
    rows = packing.pack_documents(docs, json).collect()
    own, wanted = Tokenizer.from_str(json), []
    for r in docs.collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            wanted.append((r.doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    key = lambda r: (r[0] is None, *r) if r[0] is not None else (True, 0, *r[1:])
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(wanted, key=key)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) <= -(-sum(ends.values()) // 4096) + 1
    assert packing.pack_documents(docs.limit(0), json).count() == 0
