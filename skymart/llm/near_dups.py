"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct shingles of five words.  Documents with
equal sets are merged first.  Each of several independent trees then branches
every remaining document twice per level: a node picks two minwise functions
and a document goes to the children named by its minwise shingles, so similar
documents keep meeting while others part.  Small nodes are compared
exhaustively; a candidate pair counts only after its full sets confirm it.

Two steps keep very large groups cheap without losing a link.  First the
nodes of the first tree are compared in blocks, which joins groups of copies.
Then the recursion of all trees goes on only in nodes that hold several
groups, and only documents of different groups are compared.

With two branches per level, a pair at the threshold of 0.75 misses each
other in one tree with a chance of at most 1/9, in four trees of 1/6500.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.common import hash_words, mix, shingles, stored, text_blocks, words

SHINGLE_WORDS = 5
PERCENT = 75
TREES = 4
BRANCHES = 2
FUNCTIONS = 128
NODE_DOCS = 1024
MAX_DEPTH = 8
#: Bits of the filter that spares most texts a shuffle; its size is fixed at 1 MB.
FILTER_BITS = 2**23
#: Share of equal minwise values from which a pair's full sets are compared: 4.5 standard errors below the threshold.
LIKELY = PERCENT / 100 - 4.5 * (PERCENT / 100 * (1 - PERCENT / 100) / FUNCTIONS) ** 0.5

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, FUNCTIONS, dtype=np.uint64)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each whole text; empty without words."""
    out = []
    for first, last, data, offsets in text_blocks(texts):
        starts, ends = words(data)
        hashes = hash_words(data, starts, ends)
        cut = np.searchsorted(starts, offsets)
        out += [np.unique(shingles(hashes[cut[i] : cut[i + 1]], SHINGLE_WORDS)) for i in range(last - first)]
    return out


def minwise(shingle_set: np.ndarray) -> np.ndarray:
    """Minimum of each minwise function over the set, 32 bits each."""
    low = np.full(FUNCTIONS, 2**32 - 1, np.uint32)
    for at in range(0, len(shingle_set), 4096):
        values = (shingle_set[at : at + 4096, None] * _FACTORS + _OFFSETS) >> np.uint64(32)
        low = np.minimum(low, values.min(0).astype(np.uint32))
    return low


def signature(low: np.ndarray) -> bytes:
    """Last byte of each minimum: unequal minima agree in one of 256 cases, which can't hide a similar pair."""
    return low.astype(np.uint8).tobytes()


def _describe(batches):
    for batch in batches:
        sets = shingle_sets(batch["text"].tolist())
        low = [minwise(s) for s in sets]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "sum": [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets],
            "mixed": [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
            "roots": [m[: TREES * BRANCHES].tobytes() for m in low],
            "signature": [signature(m) for m in low],
        })


def _first_nodes(reps: DataFrame) -> DataFrame:
    """(node, id, tree) of every document's first branches, named by whole minima so that they part all of a corpus."""

    def child(tree: int, k: int) -> Column:
        token = F.substring("roots", (tree * BRANCHES + k) * 4 + 1, 4)
        return F.struct(F.xxhash64(F.lit(tree), F.lit(k), token).alias("node"), F.lit(tree).alias("tree"))

    children = [child(tree, k) for tree in range(TREES) for k in range(BRANCHES)]
    return reps.select("id", F.explode(F.array(*children)).alias("at")).select("at.node", "id", "at.tree")


def _branch(rows: DataFrame) -> DataFrame:
    """Send each (node, id, signature) to the children that the node's minwise functions choose."""

    def child(k: int) -> Column:
        at = F.pmod(F.xxhash64("node", F.lit(k)), F.lit(FUNCTIONS)).cast("int")
        return F.xxhash64("node", F.lit(k), F.substring("signature", at + 1, F.lit(1)))

    return rows.select(F.explode(F.array(*[child(k) for k in range(BRANCHES)])).alias("node"), "id")


def _similar(gathered: list[bytes]) -> np.ndarray:
    s = np.frombuffer(b"".join(gathered), np.uint8).reshape(-1, FUNCTIONS)
    return np.stack([np.count_nonzero(s == row, axis=1) for row in s]) / FUNCTIONS


def _likely(batches):
    """Members of each node that are probably similar to one of another group."""
    for batch in batches:
        for node, block, docs in zip(batch["node"], batch["block"], batch["docs"]):
            ids, groups = np.array([d["id"] for d in docs]), np.array([d["group"] for d in docs])
            found = ((_similar([d["signature"] for d in docs]) >= LIKELY) & (groups[:, None] != groups)).any(1)
            if found.any():
                yield pd.DataFrame({"node": node, "block": block, "id": ids[found], "group": groups[found]})


def _links(batches):
    """Links that join the groups of each node, confirmed on full shingle sets, likeliest pairs first."""
    for batch in batches:
        for docs in batch["docs"]:
            ids, groups = [d["id"] for d in docs], np.array([d["group"] for d in docs])
            sets = shingle_sets([d["text"] for d in docs])
            alike = _similar([signature(minwise(s)) for s in sets])
            members = [set(s.tolist()) for s in sets]
            i, j = np.nonzero(np.triu(alike >= LIKELY, 1))
            found = []
            for k in np.argsort(-alike[i, j], kind="stable"):
                x, y = i[k], j[k]
                if groups[x] != groups[y]:
                    shared = len(members[x] & members[y])
                    if 100 * shared >= PERCENT * (len(members[x]) + len(members[y]) - shared):
                        found.append((ids[x], ids[y]))
                        groups[groups == groups[y]] = groups[x]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents in ``ids``, which are distinct; a bitmap of hashed ids drops most others before the join.

    The join is an inner one: the optimizer would move a semi-join ahead of the bitmap.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.bitmap_bit_position(slot)
    maps = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    maybe = docs.join(F.broadcast(maps), F.bitmap_bucket_number(slot) == F.col("bucket"))
    maybe = maybe.filter(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1).select("doc_id", "text")
    return maybe.join(ids, "doc_id").groupBy(F.col("doc_id").alias("id")).agg(F.min("text").alias("text"))


def _joining(rows: DataFrame, reps: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between different groups among the (node, block, id, group) that meet in a block."""
    gathered = rows.join(reps, "id").groupBy("node", "block").agg(F.collect_list(F.struct("id", "group", "signature")).alias("docs"))
    likely = stored(gathered.filter(F.size("docs") > 1).mapInPandas(_likely, "node long, block long, id long, group long"), "likely")
    texts = _texts_of(docs, likely.select(F.col("id").alias("doc_id")).distinct())
    gathered = likely.join(texts, "id").groupBy("node", "block").agg(F.collect_list(F.struct("id", "group", "text")).alias("docs"))
    return gathered.select("docs").mapInPandas(_links, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, group) for each id in ``links`` (a, b): the smallest id that it reaches.

    Alternates two steps until nothing changes: every id's larger, then its
    smaller neighbours are linked with the smallest one.  The number of rounds
    grows with the logarithm of a group's size.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "star")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
        links = stored(small.filter("a != b").distinct(), "star")
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if last == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("group")).union(links.select("b", "b").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when they share at least 75 % of their joint
    shingles; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that bears it.  Null, empty and blank texts
    have no shingles and are linked with nothing.  Rows that repeat an id
    share one result.  A row without an id joins the group of an equal text
    and is kept only if that group has no id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(docs.mapInPandas(_describe, "doc_id long, n_shingles long, sum long, mixed long, roots binary, signature binary"), "sets")
    same = ["n_shingles", "sum", "mixed"]
    equal = stored(sets.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.min("roots").alias("roots"), F.min("signature").alias("signature")), "equal")
    reps = equal.filter("id is not null").select("id", "signature")

    nodes = _first_nodes(equal.filter("id is not null"))
    crowded = nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
    nodes = stored(nodes.join(crowded, "node"), "nodes")
    block = F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("n") / NODE_DOCS))
    first = nodes.filter("tree = 0").select("node", block.alias("block"), "id", F.col("id").alias("group"))
    groups = components(_joining(first, reps, docs))
    rest = _mixed_leaves(nodes.select("node", "id"), groups, reps)
    groups = components(_joining(rest, reps, docs).union(groups))

    named = equal.join(groups, "id", "left").select(*same, F.coalesce("group", "id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _mixed_leaves(nodes: DataFrame, groups: DataFrame, reps: DataFrame) -> DataFrame:
    """(node, block, id, group) of the documents to compare, for every node that holds several groups.

    A node is small when few of its documents are outside its largest group:
    these are compared with all of the node, in blocks.  Larger nodes branch on.
    """
    label = F.coalesce("group", "id").alias("group")
    leaves = []
    for depth in range(1, MAX_DEPTH + 1):
        nodes = nodes.join(groups, "id", "left").select("node", "id", label)
        sizes = nodes.groupBy("node", "group").agg(F.count("*").alias("n")).groupBy("node").agg(
            F.sum("n").alias("n"), F.max_by("group", F.struct("n", "group")).alias("largest"), (F.sum("n") - F.max("n")).alias("others")
        )
        nodes = stored(nodes.join(sizes.filter("others > 0"), "node"), "mixed")
        large = nodes.filter(F.col("others") > NODE_DOCS)
        last = F.ceil(F.col("n") / NODE_DOCS) - 1
        own = F.pmod(F.xxhash64("id"), last + 1)
        blocks = F.when(F.col("group") == F.col("largest"), F.array(own)).otherwise(F.sequence(F.lit(0).cast("long"), last))
        leaves.append(nodes.filter(F.col("others") <= NODE_DOCS).select(blocks.alias("blocks"), "node", "id", "group"))
        if large.isEmpty():
            break
        if depth == MAX_DEPTH:
            # What branching can't part meets in all pairs of blocks.
            pairs = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda k: F.least(k, own) * (last + 1) + F.greatest(k, own))
            leaves.append(large.select(pairs.alias("blocks"), "node", "id", "group"))
        nodes = _branch(large.join(reps, "id"))
    return reduce(DataFrame.union, leaves).select("node", F.explode("blocks").alias("block"), "id", "group")
