"""Token-id sequences in Arrow files with fixed-size lists.

Documents are encoded in ascending order of their id, each followed by an end
id, and the stream of ids is cut into sequences of equal length.  A file holds
``input_ids`` and ``mask`` as fixed-size lists, so a reader maps the file and
takes any sequence by its number without copying.  The mask has one bit per id,
which is set at tokens and not at the padding that ends a file; the ids and
lengths of the file's documents are in the schema's metadata.

Files are written by Spark's own text writer, which commits whole tasks and
reaches every file system: each file is one record of raw bytes, and the
format's closing magic word serves as the line separator.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.llm.common import WordCache, stored, text_runs

SEQUENCE = 2048
#: Ids after which a file is closed at the next end of a document.
FILE_TOKENS = 1 << 21
END_ID = 0
MAGIC = b"ARROW1"
NO_ID = -(2**63)
#: Words whose ids a process remembers.
CACHED_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of words.

    Such a tokenizer never joins characters across a single space that stands
    between two others, so words are encoded once, each with its space.  Texts
    with other runs of white space or strings of added tokens are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        self.known = WordCache(CACHED_WORDS)

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it: encoded in one text, which is cut at the tokens that begin with a space."""
        raw = self._plain([" " + " ".join(words)])[0] if words else b""
        cuts = [*(4 * np.flatnonzero(self.spaced[np.frombuffer(raw, np.uint32)])).tolist(), len(raw)]
        if len(cuts) != len(words) + 1:
            return self._plain([" " + w for w in words])
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text."""
        words = [t.split(" ") for t in texts]
        for w in words:
            w[0] = " " + w[0]  # marks the first word, which has no space before it
        new = {w for w in set().union(*words) if w not in self.known}
        odd = {w for w in new if w in ("", " ") or w[-1].isspace() or w[0] != " " and w[0].isspace()}
        first, later = [w for w in new - odd if w[0] == " "], [w for w in new - odd if w[0] != " "]
        self.known.add(dict(zip([*first, *later], [*self._plain([w[1:] for w in first]), *self._words(later)])))
        whole = [not odd.isdisjoint(w) or any(a in t for a in self.added) for w, t in zip(words, texts)]
        ids = [self._plain([t])[0] if alone else b"".join(map(self.known.__getitem__, w)) for alone, w, t in zip(whole, words, texts)]
        return [np.frombuffer(i, np.uint32) for i in ids]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    return WordEncoder(tokenizer_json)


def _file(order: int, ids: list[np.ndarray], doc_ids: list[int], kind: type) -> bytes:
    """One Arrow file of the documents' ids, which already have their end ids."""
    tokens = np.concatenate(ids).astype(kind)
    padding = -len(tokens) % SEQUENCE
    mask = np.arange(len(tokens) + padding) < len(tokens)
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(a), SEQUENCE) for a in (np.pad(tokens, (0, padding)), mask)]
    meta = {"order": str(order), "doc_ids": np.array(doc_ids, np.int64).tobytes(), "lengths": np.array([len(i) for i in ids], np.int64).tobytes()}
    schema = pa.schema([("input_ids", columns[0].type), ("mask", columns[1].type)], metadata=meta)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(pa.record_batch(columns, schema=schema))
    return sink.getvalue().to_pybytes()


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Encode every whole text and write the sequences to the new folder ``path``.

    A null text has only its end id.  Rows without an id come first.
    """

    def encode(batches):
        encoder = word_encoder(tokenizer_json)
        kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        ids, doc_ids, size, order = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            encoded = (found for run in text_runs(batch["text"]) for found in encoder.encode(run))
            for doc_id, found in zip(batch["doc_id"], encoded):
                ids.append(np.append(found, np.uint32(END_ID)))
                doc_ids.append(doc_id)
                size += len(ids[-1])
                if size >= FILE_TOKENS:
                    yield pd.DataFrame({"value": [_file(order, ids, doc_ids, kind).removesuffix(MAGIC)]})
                    ids, doc_ids, size, order = [], [], 0, order + 1
        if ids:
            yield pd.DataFrame({"value": [_file(order, ids, doc_ids, kind).removesuffix(MAGIC)]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    files = rows.mapInPandas(encode, "value binary").select(F.col("value").cast("string"))
    files.write.option("lineSep", MAGIC.decode()).option("maxRecordsPerFile", 1).text(path)


@dataclass(frozen=True)
class TokenFile:
    """A file's content: ``ids`` and the ``mask`` bits, lowest first, are views with one row per sequence."""

    ids: np.ndarray
    mask: np.ndarray
    doc_ids: np.ndarray
    lengths: np.ndarray
    order: int


def read_file(content: bytes | pa.Buffer) -> TokenFile:
    """Open a file, or the buffer of a mapped one, without copying its sequences."""
    file = pa.ipc.open_file(pa.BufferReader(content))
    ids, mask = (file.get_batch(0)[c].values for c in ("input_ids", "mask"))
    bits = np.frombuffer(mask.buffers()[1], np.uint8)[: len(mask) // 8]
    meta = file.schema.metadata
    doc_ids, lengths = (np.frombuffer(meta[k], np.int64) for k in (b"doc_ids", b"lengths"))
    return TokenFile(ids.to_numpy().reshape(-1, SEQUENCE), bits.reshape(-1, SEQUENCE // 8), doc_ids, lengths, int(meta[b"order"]))


def _documents(batches):
    for batch in batches:
        for content in batch["content"]:
            file = read_file(content)
            ends = np.cumsum(file.lengths)
            starts = ends - file.lengths
            sums = [zlib.crc32(file.ids.ravel()[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
            yield pd.DataFrame({"order": file.order, "doc_id": file.doc_ids, "start": starts, "n_tokens": file.lengths, "ids_crc32": sums})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files in ``path``: ``doc_id``, ``start`` in the whole stream, ``n_tokens`` and ``ids_crc32``."""
    content = spark.read.format("binaryFile").load(path).select("content")
    docs = stored(content.mapInPandas(_documents, "order long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-documents")
    sizes = docs.groupBy("order").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return docs.join(sizes.select("order", before.alias("before")), "order").select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
