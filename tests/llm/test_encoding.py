"""Piece ids, token files and fingerprints against the tokenizers' own results and exact round trips."""

import itertools
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from rows import odd_documents, sentence
from skymart.llm import fingerprints, pieces, token_files
from skymart.storage import scratch_path


def test_piece_ids_equal_the_library_and_decode_exactly(spark, tokenizer_dir):
    import sentencepiece

    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = odd_documents(spark).union(spark.createDataFrame([(20, "  a  b\n\n c ", "", "", 0)], odd_documents(spark).schema))
    rows = docs.select("text", pieces.encode_pieces(F.col("text"), model).alias("ids")).select("*", pieces.decode_pieces(F.col("ids"), model).alias("back")).collect()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in rows:
        assert r.ids == own.encode(r.text or "") and r.back == (r.text or "")


def test_viterbi_finds_the_best_path():
    rng = random.Random(8)
    for _ in range(50):
        n = 7
        edges = {(a, b): (-rng.random() * 9, 0) for a in range(n) for b in range(a + 1, n + 1) if b == a + 1 or rng.random() < 0.4}
        cuts = [(0, *c, n) for k in range(n) for c in itertools.combinations(range(1, n), k)]
        paths = [list(zip(c, c[1:])) for c in cuts if all(e in edges for e in zip(c, c[1:]))]
        assert pieces.viterbi(n, edges) == max(paths, key=lambda p: sum(edges[e][0] for e in p))


def test_token_files_hold_every_id_in_order(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json")) as f:
        json = f.read()
    docs = odd_documents(spark).union(
        spark.createDataFrame([(30, "a  b <|endoftext|> c\t d ", "", "", 0), (31, " lead", "", "", 0)], odd_documents(spark).schema)
    )
    path = scratch_path(spark, f"token-test-{random.random()}")
    token_files.write_tokens(docs, path, json)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    own, at, wanted = Tokenizer.from_str(json), 0, {}
    for r in docs.collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids + [0]
        wanted.setdefault(r.doc_id, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    for r in found:
        wanted[r.doc_id].remove((r.n_tokens, r.ids_crc32))
        assert r.start == at
        at += r.n_tokens
    file = token_files.read_file(spark.read.format("binaryFile").load(path).first().content)
    bits = np.unpackbits(file.mask, axis=1, bitorder="little")
    assert file.ids.shape == bits.shape and bits.sum() == file.lengths.sum() and not file.ids.flags.owndata
    empty = scratch_path(spark, f"token-test-{random.random()}")
    token_files.write_tokens(docs.limit(0), empty, json)
    assert token_files.read_documents(spark, empty).count() == 0


def test_fingerprints_add_and_subtract():
    rng = random.Random(9)
    parts = [sentence(rng) for _ in range(30)]
    mark = fingerprints.fingerprint(parts)
    assert (mark == fingerprints.fingerprint(parts[::-1])).all()
    assert (fingerprints.insert(fingerprints.delete(mark, parts[:5]), parts[:5]) == mark).all()
    half = fingerprints.fingerprint(parts[:15] + [sentence(rng) for _ in range(15)])
    assert 0.2 < fingerprints.likeness(mark, half) < 0.5 and fingerprints.likeness(mark, mark) == 1


def test_next_document_by_descending_id(spark):
    rng = random.Random(10)
    rows = [(i * 7 % 101, sentence(rng)) for i in range(101)]
    found = {r.doc_id: r for r in fingerprints.compare_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(rows, reverse=True)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        assert found[doc_id].edited == text[: len(text) - half] + after[:half]
    odd = fingerprints.compare_edits(odd_documents(spark))
    assert odd.count() == 11 and fingerprints.compare_edits(odd_documents(spark).limit(0)).count() == 0
