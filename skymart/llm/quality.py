"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages of 64 words.  Each passage is encoded as a
vector (characters used, word lengths, repetition), passed through a small
learned layer, and weighted by gated attention; the weighted mean of the
passages is scored.  Only the document has a label, so training finds out by
itself which passages decide.

The model is fitted on a bounded sample of labelled documents and is a few
kilobytes; scoring reads every whole text in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.common import hash_words, shingles, text_blocks, words

PASSAGE_WORDS = 64
SAMPLE_DOCS = 6000
HIDDEN, GATE = 32, 16
N_FEATURES = 134


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(one row of features per passage, first row of each text).

    A null, empty or blank text has one passage of zeros, marked as empty.
    """
    rows, firsts, done = [], [], 0
    for first, last, data, offsets in text_blocks(texts):
        starts, ends = words(data)
        hashes = hash_words(data, starts, ends)
        cut = np.searchsorted(starts, offsets)
        n_words = np.diff(cut)
        n_pass = np.maximum(1, -(-n_words // PASSAGE_WORDS))
        begin = np.concatenate([[0], np.cumsum(n_pass)])
        doc = np.repeat(np.arange(last - first), n_words)
        at = np.arange(len(starts)) - cut[doc]
        passage = begin[doc] + at // PASSAGE_WORDS
        total = int(begin[-1])
        x = np.zeros((total, N_FEATURES), np.float32)
        size = np.bincount(passage, ends - starts, total)
        count = np.bincount(passage, minlength=total)
        some, many = np.maximum(size, 1), np.maximum(count, 1)
        inside = np.repeat(passage, ends - starts)
        kept = data[(data != 32) & ((data < 9) | (data > 13))]
        x[:, :129] = np.bincount(inside * 129 + np.minimum(kept, 128), minlength=total * 129).reshape(total, 129) / some[:, None]
        x[:, 129] = size / many / 8
        x[:, 130] = 1 - _repeated(hashes, passage, total) / many
        runs = np.flatnonzero(doc[:-2] == doc[2:])  # three words of one text
        three = shingles(hashes, 3)[runs] if len(runs) else hashes[:0]
        x[:, 131] = _repeated(three, doc[runs], total, passage[runs]) / many
        x[:, 132] = np.log1p(count) / 5
        x[:, 133] = count == 0
        rows.append(x)
        firsts.append(begin[:-1] + done)
        done += total
    if not rows:
        return np.zeros((0, N_FEATURES), np.float32), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(firsts)


def _repeated(hashes: np.ndarray, group: np.ndarray, total: int, by: np.ndarray | None = None) -> np.ndarray:
    """Per passage, how many of its hashes occur earlier in the same group."""
    key = hashes ^ (group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.ones(len(key), bool)
    order = np.argsort(key, kind="stable")
    first[order[1:]] = key[order[1:]] != key[order[:-1]]
    return np.bincount(group if by is None else by, ~first, total)


@dataclass
class AttentionModel:
    """Scores bags of passages: standardisation, encoder, attention gates and output weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (t * g) @ w["attend"]
        doc = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(x))))
        e = np.exp(raw - np.maximum.reduceat(raw, firsts)[doc])
        a = e / np.add.reduceat(e, firsts)[doc]
        z = np.add.reduceat(a[:, None] * h, firsts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "doc": doc, "p": 1 / (1 + np.exp(-(z @ w["out"] + w["out0"])))}

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the label 1 for each text."""
        if not texts:
            return np.zeros(0)
        out = []
        for at in range(0, len(texts), 512):
            x, firsts = encode_passages(texts[at : at + 512])
            out.append(self.forward((x - self.mean) / self.scale, firsts)["p"])
        return np.concatenate(out).astype(float)


def fit(x: np.ndarray, firsts: np.ndarray, labels: np.ndarray, epochs: int = 40, rate: float = 0.004, seed: int = 1) -> AttentionModel:
    """Train on bags: rows ``firsts[i]`` up to the next bag's belong to label ``i``."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(0), x.std(0) + 0.01
    x = ((x - mean) / scale).astype(np.float32)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode0": (HIDDEN,), "value": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "out": (HIDDEN,), "out0": (1,)}
    w = {k: (rng.normal(0, s[0] ** -0.5, s) if not k.endswith("0") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    model = AttentionModel(mean, scale, w)
    ends = np.append(firsts[1:], len(x))
    m, v, step = {k: 0 * a for k, a in w.items()}, {k: 0 * a for k, a in w.items()}, 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 128):
            bags = order[at : at + 128]
            rows = np.concatenate([np.arange(firsts[b], ends[b]) for b in bags])
            begin = np.concatenate([[0], np.cumsum(ends[bags] - firsts[bags])[:-1]])
            step += 1
            for k, g in _gradients(model, x[rows], begin, labels[bags]).items():
                g = g + 1e-4 * w[k]
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.999 * v[k] + 0.001 * g * g
                w[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _gradients(model: AttentionModel, x: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    w, f = model.weights, model.forward(x, firsts)
    err = ((f["p"] - labels) / len(labels)).astype(np.float32)
    dz = err[:, None] * w["out"]
    per = dz[f["doc"]]
    da = (per * f["h"]).sum(1)
    draw = f["a"] * (da - np.add.reduceat(f["a"] * da, firsts)[f["doc"]])
    dt = draw[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
    dg = draw[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
    dh = (f["a"][:, None] * per + dt @ w["value"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ dh, "encode0": dh.sum(0), "value": f["h"].T @ dt, "gate": f["h"].T @ dg,
        "attend": (f["t"] * f["g"]).T @ draw, "out": f["z"].T @ err, "out0": err.sum(keepdims=True),
    }


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_docs: int = SAMPLE_DOCS) -> AttentionModel:
    """Fit the model on up to ``sample_docs`` labelled documents, picked by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``.  Labels that are null or belong to no document are passed
    over.  Passages are encoded on the executors; only the sample's features
    reach the driver.  Without any labelled document every score is 0.5.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def encode(batches):
        for batch in batches:
            x, firsts = encode_passages(batch["text"].tolist())
            ends = np.append(firsts[1:], len(x))
            yield pd.DataFrame({"label": batch["label"], "x": [x[a:b].astype(np.float16).tobytes() for a, b in zip(firsts, ends)]})

    bags = rows.mapInPandas(encode, "label int, x binary").toPandas()
    if bags.empty:
        x, firsts, y = np.zeros((1, N_FEATURES), np.float32), np.zeros(1, np.int64), np.array([0.5])
        model = fit(x, firsts, y, epochs=1)
        model.weights["out"][:], model.weights["out0"][:] = 0, 0
        return model
    bags = bags.sort_values("x", ignore_index=True)
    parts = [np.frombuffer(b, np.float16).reshape(-1, N_FEATURES) for b in bags["x"]]
    firsts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
    return fit(np.concatenate(parts).astype(np.float32), firsts, bags["label"].to_numpy(np.float32))


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)
