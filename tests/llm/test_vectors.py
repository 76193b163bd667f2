"""Vector codes and hard negatives against plain searches over all pairs; the vectors are made up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymart.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, code string, anchor int"
ODD = [(None, None), (3, []), (3, [None] * 8), (1, [float("nan")] * 8), (1, [float("inf")] + [0.0] * 7), (2, [0.5] * 7)]


def table(spark, count, seed, dims=8):
    """Clustered vectors, a third of them equal, ties among them, and unusable ones after them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    points = (centres[rng.integers(0, 5, count)] + rng.normal(size=(count, dims)) * 0.2).round(2).astype(np.float32)
    points[::3] = points[0]
    labels = rng.integers(0, 4, count)
    rows = [(i, p.tolist(), None if i % 17 == 0 else int(k), "v", "c", 1) for i, (p, k) in enumerate(zip(points, labels))]
    return spark.createDataFrame(rows + [(count + i, v, k, "v", "c", 1) for i, (k, v) in enumerate(ODD)], SCHEMA), points, rows


def test_codes_equal_plain_rounds(spark):
    docs, points, rows = table(spark, 1500, 1)
    whole = np.floor(points.astype(np.float64) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        apart = lambda: np.square(part[:, None] - book[None]).sum(2)
        for _ in range(4):
            best = apart().argmin(1)
            for e in set(best.tolist()):
                book[e] = part[best == e].sum(0) // (best == e).sum()
        codes.append(apart().argmin(1))
        errors = errors + apart().min(1)
        books += book.ravel().tolist()
    found, learnt = vector_codes.compress(docs.repartition(5))
    found = {r.vec_id: r for r in found.collect()}
    assert len(found) == 1500
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    for i, r in found.items():
        assert r.code == "".join(f"{c[i]:02x}" for c in codes) and r.error == errors[i]
        assert r.label == rows[i][2] and r.label_error == errors[labels == labels[i]].sum()
    assert learnt.digest() == hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def test_codes_of_few_and_no_vectors(spark):
    docs, _, _ = table(spark, 3, 2)
    assert {r.error for r in vector_codes.compress(docs)[0].collect()} == {0}
    assert vector_codes.compress(docs.limit(0))[0].count() == 0
    again, _ = vector_codes.compress(docs.union(docs))
    assert again.count() == 6


@pytest.mark.parametrize("dims", [2, 16])
def test_curve_keeps_neighbours_together(dims):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(4000, dims)) * 100
    step = lambda order: np.linalg.norm(np.diff(points[order], axis=0), axis=1).mean()
    order = vector_codes.curve_order(points, 100)
    assert sorted(order) == list(range(4000)) and step(order) < (0.1 if dims == 2 else 0.9) * step(np.arange(4000))


def expected(points, rows):
    whole = np.floor(points.astype(np.float64) * 256).astype(np.int64)
    scores, labels = whole @ whole.T, [r[2] for r in rows]
    first = lambda i, fits, n: sorted((j for j in range(len(rows)) if j != i and labels[j] is not None and fits(j)), key=lambda j: (-scores[i, j], j))[:n]
    for i in range(0, len(rows), 50):
        if labels[i] is None:
            continue
        for p in first(i, lambda j: labels[j] == labels[i], 5):
            good = scores[i, p]
            for rank, n in enumerate(first(i, lambda j: labels[j] != labels[i] and 50 * good <= 100 * scores[i, j] <= 95 * good, 3), 1):
                yield i, p, rank, n, good, scores[i, n]


def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK", 8)
    monkeypatch.setattr(hard_negatives, "LEAST_CANDIDATES", 300)
    docs, points, rows = table(spark, 1500, 4)
    found = hard_negatives.mine(docs.union(docs.limit(30)), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected(points, rows))
    assert hard_negatives.mine(docs.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_tree_covers_its_points():
    rng = np.random.default_rng(5)
    points = np.vstack([rng.integers(-300, 300, (3000, 6)), np.zeros((900, 6), int)]).astype(np.int32)
    tree = hard_negatives.CoverTree(np.arange(3900), np.zeros(3900), points)
    assert sorted(tree.ids) == list(range(3900)) and (tree.points == points[tree.ids]).all()
    lift = np.sqrt(np.maximum(tree.norm**2 - np.square(tree.points.astype(float)).sum(1), 0))
    unit = np.column_stack([tree.points, lift]) / tree.norm
    for node in tree.nodes:
        assert np.arccos(np.clip(unit[node.start : node.end] @ unit[node.start], -1, 1)).max() <= node.radius
        assert not node.children or [tree.nodes[node.children[0]].start, tree.nodes[node.children[-1]].end] == [node.start, node.end]
