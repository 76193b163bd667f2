"""Hard negatives by cover trees over norm-augmented vectors.

An inner product can't be searched by distance as long as vectors differ in
length.  One more component therefore lifts all candidates to the same length,
which leaves their products with an anchor unchanged.  On that sphere the
candidates of a tree are covered level by level: a node's first point is its
centre, its children's centres lie further apart than the radius that covers
their points, and the radius shrinks from level to level.  Centre and radius
bound every product below a node.  The search goes down the node with the
highest bound first, skips nodes outside the wanted window of scores or below
what has been found, and computes the scores of the leaves exactly.

Candidates are dealt to trees of bounded size by a hash of their id, anchors to
blocks, and every block visits every tree; Spark merges the trees' findings.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.common import stored
from skymart.llm.vectors import Shape, exact_kind, integers, matrix, shape, usable

#: Bytes of vectors that a tree may hold, and candidates from which a further tree is worth while.
TREE_BYTES = 1 << 24
LEAST_CANDIDATES = 4096
#: Anchors of a block.
BLOCK = 1024
#: Points of a leaf, and children of a node at most.
LEAF = 512
FAN = 16
NONE = np.iinfo(np.int64).min
ALL = np.iinfo(np.int64).max


@dataclass
class Node:
    """Points ``start`` to ``end`` of a tree, within ``radius`` (an angle) of the one at ``start``; children by number."""

    start: int
    end: int
    radius: float = 0.0
    children: range = range(0)


class CoverTree:
    """Candidates in tree order with their ids, labels and nodes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        squares = np.square(points.astype(np.float64)).sum(1)
        self.norm = max(float(squares.max()) ** 0.5, 1.0)
        lift = np.sqrt(np.maximum(self.norm**2 - squares, 0))
        unit, order = np.column_stack([points, lift]) / self.norm, np.arange(len(ids))
        self.nodes = [Node(0, len(ids))]
        for node in self.nodes:
            self._cover(node, unit, order)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]

    def _cover(self, node: Node, unit: np.ndarray, order: np.ndarray) -> None:
        """Find the node's radius and add its children, whose points become neighbours in ``order``."""
        own = order[node.start : node.end].copy()
        near = unit[own] @ unit[own[0]]
        node.radius = float(np.arccos(np.clip(near.min(), -1, 1))) + 1e-6
        if len(own) <= LEAF or node.radius < 1e-5:
            return
        near[0] = 2
        child, count, half = np.zeros(len(own), np.int64), 1, np.cos(node.radius / 2)
        while count < FAN and near.min() < half:
            centre = near.argmin()
            to_centre = unit[own] @ unit[own[centre]]
            to_centre[centre] = 2
            child[to_centre > near] = count
            near = np.maximum(near, to_centre)
            count += 1
        order[node.start : node.end] = own[np.lexsort((near < 2, child))]
        ends = node.start + np.cumsum(np.bincount(child))
        node.children = range(len(self.nodes), len(self.nodes) + count)
        self.nodes += [Node(int(a), int(b)) for a, b in zip([node.start, *ends], ends)]


@dataclass
class Anchors:
    """Anchors with one or more windows of scores each, ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _first(rows: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` best rows of each anchor and window; rows are (anchor, window, -score, id)."""
    rows = rows[:, np.lexsort(rows[::-1])]
    fresh = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
    begins = np.concatenate([[0], np.flatnonzero(fresh) + 1]) if rows.size else np.zeros(0, np.int64)
    rank = np.arange(rows.shape[1]) - np.repeat(begins, np.diff([*begins, rows.shape[1]]))
    return rows[:, rank < wanted]


def search(tree: CoverTree, anchors: Anchors, wanted: int, same_label: bool, kind: type) -> np.ndarray:
    """The first candidates of each anchor's windows as columns (anchor, window, -score, id).

    ``same_label`` tells whether candidates need the anchor's label or another.
    """
    points = anchors.points.astype(kind)
    reach = np.sqrt(np.square(anchors.points.astype(np.float64)).sum(1)) * tree.norm
    slack = 1 + 1e-6 * reach
    found, floor, top = np.zeros((4, 0), np.int64), anchors.low.copy(), anchors.high.max(1)

    def bounds(node: Node) -> tuple[np.ndarray, np.ndarray]:
        score = anchors.points.astype(np.float64) @ tree.points[node.start]
        angle = np.arccos(np.clip(score / np.maximum(reach, 1e-9), -1, 1))
        return reach * np.cos(np.minimum(angle + node.radius, np.pi)) - slack, reach * np.cos(np.maximum(angle - node.radius, 0)) + slack

    def active(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.flatnonzero((low <= top) & (high >= floor.min(1)))

    queue = [(0.0, 0, *bounds(tree.nodes[0]))]
    while queue:
        _, number, low, high = heapq.heappop(queue)
        node = tree.nodes[number]
        rows = active(low, high)
        if not len(rows):
            continue
        if node.children:
            for child in node.children:
                low, high = bounds(tree.nodes[child])
                if len(rows := active(low, high)):
                    heapq.heappush(queue, (-float(high[rows].max()), child, low, high))
            continue
        at = slice(node.start, node.end)
        scores = points[rows] @ tree.points[at].T.astype(kind)
        fits = (scores >= floor[rows].min(1)[:, None]) & (scores <= top[rows][:, None])
        fits &= (anchors.labels[rows][:, None] == tree.labels[at]) == same_label
        i, j = np.nonzero(fits)
        score, anchor, ids = scores[i, j].astype(np.int64), rows[i], tree.ids[at][j]
        inside = (score[:, None] >= floor[anchor]) & (score[:, None] <= anchors.high[anchor]) & (ids != anchors.ids[anchor])[:, None]
        i, window = np.nonzero(inside)
        if len(i):
            found = _first(np.hstack([found, np.stack([anchor[i], window, -score[i], ids[i]])]), wanted)
            last = np.flatnonzero(np.bincount(found[0] * floor.shape[1] + found[1], minlength=floor.size) == wanted)
            worst = np.full(floor.size, NONE)
            np.maximum.at(worst, found[0] * floor.shape[1] + found[1], found[2])
            floor.ravel()[last] = -worst[last]
    return found


def _blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
    """Rows dealt to ``count`` groups by a hash of their id, each packed into one row (``name``, ``content``)."""

    def pack(key, rows):
        points = matrix(rows["vector"])
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        whole = Anchors(ids, labels, points, np.stack(rows["low"]), np.stack(rows["high"])) if "low" in rows else CoverTree(ids, labels, points)
        return pd.DataFrame({name: [key[0]], "content": [pickle.dumps(whole)]})

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    return dealt.groupBy(name).applyInPandas(pack, f"{name} int, content binary")


def first_partners(trees: DataFrame, anchors: DataFrame, size: Shape, wanted: int, same_label: bool) -> DataFrame:
    """The first ``wanted`` candidates of each anchor and window: (anchor_id, window, rank, partner_id, score).

    ``anchors`` has ``vec_id``, ``label``, ``vector``, and the windows' bounds in the arrays ``low`` and ``high``.
    """
    kind = exact_kind(size.length * size.most**2)
    count = trees.agg(F.max("tree")).first()[0] + 1
    blocks = stored(_blocks(anchors, -(-anchors.count() // BLOCK) or 1, "block"), "anchor-blocks")
    visits = blocks.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).select("tree", "block", "content")
    rows = trees.select("tree", F.lit(-1).alias("block"), "content").union(visits)

    def visit(batches):
        at, tree = -1, None
        for batch in batches:
            for number, block, content in zip(batch["tree"], batch["block"], batch["content"]):
                own = pickle.loads(content)
                if block < 0:
                    at, tree = number, own
                if block < 0 or number != at:
                    continue
                anchor, window, minus, ids = search(tree, own, wanted, same_label, kind)
                yield pd.DataFrame({"anchor_id": own.ids[anchor], "window": window, "partner_id": ids, "score": -minus})

    rows = rows.repartitionByRange(count, "tree").sortWithinPartitions("tree", "block")
    found = rows.mapInPandas(visit, "anchor_id long, window int, partner_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "partner_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def mine(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks
    the anchors.  Components become floor(``scale`` * x), and a score is the
    inner product of such vectors.  An anchor's positives are the ``positives``
    best other vectors of its label.  Negatives have another label and a score
    of ``least`` to ``most`` per cent of the positive's; the ``negatives`` best
    are returned with their ``rank``.  Of equal scores the smaller id is first.

    Rows without an id or a label take no part, nor do vectors that are null,
    empty or hold a component that is null or not finite, nor those of another
    length than the first.  Rows that repeat an id count once, with the least
    label and vector.  An empty table gives no rows; other columns are ignored.
    """
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), integers(F.col("embedding"), scale).alias("vector"), is_anchor.alias("anchor"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows, "candidates")
    size = shape(rows)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size.rows:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == size.length)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    count = max(-(-size.rows * size.length * 4 // TREE_BYTES), min(cores, -(-size.rows // LEAST_CANDIDATES)))
    trees = stored(_blocks(rows.select("vec_id", "label", "vector"), count, "tree"), "cover-trees")
    anchors = rows.filter("anchor").select("vec_id", "label", "vector")
    anywhere = anchors.withColumns({"low": F.array(F.lit(NONE + 1)), "high": F.array(F.lit(ALL))})
    near = stored(first_partners(trees, anywhere, size, positives, True), "positives")

    low, high = F.col("score") * least, F.col("score") * most
    low, high = low + F.pmod(-low, F.lit(100)), high - F.pmod(high, F.lit(100))
    window = F.struct("rank", (low / 100).cast("long").alias("low"), (high / 100).cast("long").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(window)).alias("w"))
    bound = lambda name, empty: F.array(*[F.coalesce(F.get(F.col(f"w.{name}"), F.lit(i)), F.lit(empty)) for i in range(positives)]).alias(name)
    bounded = anchors.join(windows, "vec_id").select("vec_id", "label", "vector", bound("low", ALL), bound("high", NONE + 1))
    far = first_partners(trees, bounded, size, negatives, False)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = far.withColumnsRenamed({"partner_id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor_id", "window"])
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
