"""Network jobs against brute-force answers on small made-up graphs."""

from collections import defaultdict, deque

from skymart.operators import graph


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string, w bigint")


EDGES = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("D", "E", 5), ("B", "F", 1), ("G", "H", 1), ("H", "G", 2), ("E", "D", 1), ("C", "F", 4)]


def test_components(spark):
    got = {r.IATA_CODE: (r.component, r.size) for r in graph.connected_components(edges_df(spark, EDGES)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for s, d, _ in EDGES:
        parent[find(s)] = find(d)
    groups = defaultdict(list)
    for n in {x for e in EDGES for x in e[:2]}:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_hop_distance(spark):
    nodes = spark.createDataFrame([(n,) for n in "ABCDEFGHZ"], "node string")
    got = {r.IATA_CODE: r.hops for r in graph.hop_distance(edges_df(spark, EDGES), "A", nodes).collect()}
    adj = defaultdict(list)
    for s, d, _ in EDGES:
        adj[s].append(d)
    dist, q = {"A": 0}, deque(["A"])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    assert got == {n: dist.get(n) for n in "ABCDEFGHZ"}


def test_hub_rank(spark):
    got = {r.IATA_CODE: r.rank for r in graph.hub_rank(edges_df(spark, EDGES)).collect()}
    nodes = sorted({x for e in EDGES for x in e[:2]})
    out = defaultdict(float)
    for s, _, w in EDGES:
        out[s] += w
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nr = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for s, d, w in EDGES:
            nr[d] += 0.85 * r[s] * w / out[s]
        r = nr
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[v]) <= 1e-6 * r[v]
