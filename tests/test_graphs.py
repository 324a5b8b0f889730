"""PageRank and connected groups against plain-Python computations."""

import pytest
import numpy as np

from echolens.operators.network import connected_components, pagerank, retweet_communities, retweet_edges, weighted_retweet_graph
from echolens.plans import jobs

from conftest import data_dir


def _graph(spark):
    edges = retweet_edges(jobs.typed_retweets(spark, data_dir("sf0.01")))
    return edges, weighted_retweet_graph(edges)


def test_pagerank_solves_the_linear_system(spark):
    _, g = _graph(spark)
    rows = g.collect()
    nodes = sorted({r.src for r in rows} | {r.dst for r in rows})
    ix = {n: i for i, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    m = np.zeros((n, n))
    out = np.zeros(n)
    for r in rows:
        m[ix[r.dst], ix[r.src]] += r.w
        out[ix[r.src]] += r.w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    # PR = (1-d)/N + d (M PR + sum(PR[dangling]) / N): solve (I - d M - d/N 1 e_dangling^T) PR = (1-d)/N
    a = np.eye(n) - d * m - d / n * np.outer(np.ones(n), dangling.astype(float))
    exact = np.linalg.solve(a, np.full(n, (1 - d) / n))
    got = {r.user_id: r.pagerank for r in pagerank(g).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[k] - exact[ix[k]]) for k in nodes) < 1e-8


def test_communities_match_union_find(spark):
    edges, _ = _graph(spark)
    pairs = [(r.retweeter_id, r.author_id) for r in edges.select("retweeter_id", "author_id").distinct().collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.user_id: (r.component_id, r.component_size) for r in retweet_communities(edges).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 200)], "src long, dst long")
    got = connected_components(chain).collect()
    assert len(got) == 200 and {r.component for r in got} == {1}


def test_unfinished_ranks_are_an_error(spark):
    from echolens.operators.network import pagerank

    graph = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(graph, max_rounds=2)


def test_pagerank_rounds_leave_out_users_who_are_never_retweeted(spark, monkeypatch):
    from echolens.operators import network

    sizes, keep = [], network._round_result
    monkeypatch.setattr(network, "_round_result", lambda df, *a: sizes.append(df.count()) or keep(df, *a))
    fans = [(i, 1 + i % 2, 1.0) for i in range(10, 40)]
    ranks = {r.user_id: r.pagerank for r in network.pagerank(spark.createDataFrame([*fans, (1, 2, 1.0)], "src long, dst long, w double")).collect()}
    assert set(sizes) == {2} and len(ranks) == 32
    assert abs(sum(ranks.values()) - 1) < 1e-9 and len({round(ranks[f], 12) for f, _, _ in fans}) == 1
