"""Route-network analytics: connected groups, hub rank and hop distance.

The graph is built by aggregating facts to one row per directed pair of
airport codes, so its size is bounded by the number of airport pairs however
many flights there are.  Each algorithm iterates with DataFrame joins and
aggregations; the working tables are checkpointed into the session's
checkpoint folder every few rounds so that lineage stays short and a lost
executor recomputes only from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def route_edges(wh, flown_only: bool = False) -> DataFrame:
    """Directed (src, dst, w) edges between airport codes, w counting facts.

    ``flown_only`` keeps facts whose CancelledFlag is false.
    """
    facts = wh.facts
    if flown_only:
        facts = facts.filter(~F.col("CancelledFlag"))
    per_key = facts.groupBy("OriginAirportKey", "DestAirportKey").agg(F.count("*").alias("w"))
    codes = wh.dim_airport.select("AirportKey", "IATA_CODE")
    return (
        per_key.join(codes.withColumnRenamed("AirportKey", "OriginAirportKey").withColumnRenamed("IATA_CODE", "src"), "OriginAirportKey")
        .join(codes.withColumnRenamed("AirportKey", "DestAirportKey").withColumnRenamed("IATA_CODE", "dst"), "DestAirportKey")
        .groupBy("src", "dst")
        .agg(F.sum("w").alias("w"))
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node: ``component`` (smallest code of its undirected component) and ``size``.

    Min-label propagation: every round each node takes the smallest label
    among itself and its neighbours, until no label changes.
    """
    und = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    und = und.checkpoint()
    labels = _nodes(edges).select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = und.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("offer"))
        new = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        ).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("IATA_CODE"), F.col("label").alias("component"), "size"
    )


def hub_rank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-13, max_rounds: int = 1000, every: int = CHECKPOINT_EVERY
) -> DataFrame:
    """Weighted PageRank of the directed route network; ranks sum to 1.

    r(v) = (1 - d)/N + d * (sum over edges u->v of r(u) w(u,v) / out(u)
    + dangling mass / N).  With uniform teleport and dangling shares, r is
    x / sum(x) for the solution x of x(v) = (1 - d)/N + d * sum over edges
    u->v of x(u) w(u,v) / out(u), in which dangling nodes simply send
    nothing.  So a round is one join and one aggregation over the edges with
    no global sum; the total is taken once at the end.  Iterates until the
    L1 change of x, checked and checkpointed every ``every`` rounds, is
    below ``tol``.
    """
    edges = edges.checkpoint()  # one row per route, counted from all facts
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    trans = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    base = (1.0 - damping) / n
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        inflow = trans.join(x.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("x") * F.col("p")).alias("inflow"))
        new = nodes.join(inflow, "node", "left").select(
            "node", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("x")
        )
        if rounds % every == 0:
            new = new.checkpoint()
            delta = new.join(x.withColumnRenamed("x", "old"), "node").agg(
                F.sum(F.abs(F.col("x") - F.col("old")))
            ).first()[0]
            x = new
            if delta < tol:
                break
        else:
            x = new
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("IATA_CODE"), (F.col("x") / F.lit(total)).alias("rank"))


def hop_distance(edges: DataFrame, source: str, nodes: DataFrame) -> DataFrame:
    """Fewest directed legs from ``source`` to each of ``nodes`` (NULL when unreachable).

    Breadth-first search: each round expands the frontier by one leg and
    keeps only codes not reached before.
    """
    links = edges.select("src", "dst").distinct().checkpoint()
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0)], "node string, hops int").checkpoint()
    frontier = reached
    hops = 0
    while True:
        hops += 1
        nxt = (
            frontier.join(links.withColumnRenamed("src", "node"), "node")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .select("node", F.lit(hops).alias("hops"))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    return nodes.join(reached, "node", "left").select(F.col("node").alias("IATA_CODE"), "hops")


def busiest_origin(wh) -> DataFrame:
    """One row: the airport code with the most facts as origin, ties to the smallest code."""
    per_key = wh.facts.groupBy("OriginAirportKey").agg(F.count("*").alias("n"))
    codes = wh.dim_airport.select(F.col("AirportKey").alias("OriginAirportKey"), "IATA_CODE")
    return per_key.join(codes, "OriginAirportKey").orderBy(F.col("n").desc(), "IATA_CODE").limit(1)


def used_airports(wh) -> DataFrame:
    """Codes with at least one fact as origin or destination."""
    keys = wh.facts.select(F.col("OriginAirportKey").alias("AirportKey")).union(
        wh.facts.select(F.col("DestAirportKey").alias("AirportKey"))
    ).distinct()
    return keys.join(wh.dim_airport.select("AirportKey", F.col("IATA_CODE").alias("node")), "AirportKey").select("node").distinct()
