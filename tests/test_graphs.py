"""Graph queries on a small invented cast list equal brute-force answers."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest
from cinelytics.plans import graphs

# Made-up acting credits: two groups of performers and a loner, with a
# repeated credit, a non-acting credit and one very busy performer.
CREDITS = [
    ("t1", "a"), ("t1", "b"), ("t1", "c"),
    ("t2", "c"), ("t2", "d"),
    ("t3", "d"), ("t3", "e"), ("t3", "a"),
    ("t4", "a"), ("t4", "b"),
    ("t5", "a"), ("t5", "b"),
    ("t6", "f"), ("t6", "g"),
    ("t7", "h"),
    ("t8", "e"), ("t8", "e"),
]


@pytest.fixture
def principals(spark):
    rows = [(t, i, f"nm{p}", "actor" if i % 2 else "self", None, None) for i, (t, p) in enumerate(CREDITS)]
    rows.append(("t1", 99, "nmz", "director", None, None))
    schema = "tconst string, ordering int, nconst string, category string, job string, characters string"
    return spark.createDataFrame(rows, schema)


def _neighbours():
    by_title = defaultdict(set)
    for t, p in CREDITS:
        by_title[t].add(f"nm{p}")
    weight = defaultdict(int)
    nodes = set()
    for people in by_title.values():
        nodes |= people
        for u in people:
            for v in people:
                if u != v:
                    weight[(u, v)] += 1
    adj = defaultdict(set)
    for u, v in weight:
        adj[u].add(v)
    return nodes, adj, weight


def test_distances(principals):
    nodes, adj, _ = _neighbours()
    src = "nma"
    dist = {src: 0}
    q = deque([src])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r["nconst"]: r["distance"] for r in graphs.degrees_of_separation(principals).collect()}
    assert got == dist


def test_components(principals):
    nodes, adj, _ = _neighbours()
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        seen, stack = {n}, [n]
        while stack:
            u = stack.pop()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        for m in seen:
            comp[m] = min(seen)
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    got = {r["nconst"]: (r["component"], r["component_size"]) for r in graphs.collaboration_components(principals).collect()}
    assert got == {n: (c, size[c]) for n, c in comp.items()}


def test_rank(principals):
    _, adj, weight = _neighbours()
    linked = sorted(u for u in adj if adj[u])
    idx = {u: i for i, u in enumerate(linked)}
    n = len(linked)
    m = np.zeros((n, n))
    for (u, v), w in weight.items():
        total = sum(weight[(u, x)] for x in adj[u])
        m[idx[v], idx[u]] = w / total
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = 0.15 / n + 0.85 * m @ s
    got = {r["nconst"]: r["score"] for r in graphs.person_rank(principals, tolerance=1e-12).collect()}
    assert set(got) == set(linked)
    for u in linked:
        assert abs(got[u] - s[idx[u]]) <= 1e-6 * s[idx[u]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_distances_from_a_given_performer(principals):
    got = {r["nconst"]: r["distance"] for r in graphs.degrees_of_separation(principals, source="nmf").collect()}
    assert got == {"nmf": 0, "nmg": 1}
    assert graphs.degrees_of_separation(principals, source="nmunknown").count() == 0


def test_rank_at_the_default_tolerance(principals):
    got = {r["nconst"]: r["score"] for r in graphs.person_rank(principals).collect()}
    exact = {r["nconst"]: r["score"] for r in graphs.person_rank(principals, tolerance=1e-12).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[u] - exact[u]) < 1e-4 * exact[u] for u in exact)


def test_rank_needs_few_rounds(spark):
    # A made-up chain of performers, each on a title with the next; its scores settle slowly.
    rows = [(f"t{i}", 1, f"nm{i + d:03}", "actor", None, None) for i in range(60) for d in (0, 1)]
    schema = "tconst string, ordering int, nconst string, category string, job string, characters string"
    got = graphs.person_rank(spark.createDataFrame(rows, schema), max_rounds=24).collect()
    assert len(got) == 61
    assert abs(sum(r["score"] for r in got) - 1.0) < 1e-9
