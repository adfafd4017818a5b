"""Graph operators against brute-force versions."""

import numpy as np

from tessera.operators.graph import build_vertices, degrees, page_rank, triplets


def _graph(spark):
    edges = spark.createDataFrame(
        [(1, 2), (1, 2), (2, 1), (2, 3), (3, 3), (4, 1), (1, 5), (6, 1)], "src long, dst long")
    members = spark.createDataFrame([(1, "a", "M", 3), (2, "b", "F", 4), (2, "b2", "F", 4), (9, "z", "M", 1)],
                                    "id long, name string, gender string, age int")
    return members, edges


def test_vertices_and_degrees(spark):
    members, edges = _graph(spark)
    vertices = build_vertices(members, edges, ["name", "gender", "age"])
    got = {r.id: (r.has_record, r.name) for r in vertices.collect()}
    assert got == {1: (True, "a"), 2: (True, "b2"), 3: (False, None), 4: (False, None), 5: (False, None),
                   6: (False, None), 9: (True, "z")}
    deg = {r.id: (r.in_degree, r.out_degree) for r in degrees(vertices, edges).collect()}
    assert deg == {1: (3, 3), 2: (2, 2), 3: (2, 1), 4: (0, 1), 5: (1, 0), 6: (0, 1), 9: (0, 0)}
    trip = triplets(edges, vertices, "name")
    assert trip.count() == edges.count()


def test_page_rank_matches_linear_solve(spark):
    members, edges = _graph(spark)
    vertices = build_vertices(members, edges, ["name", "gender", "age"])
    got = {r.id: r.rank for r in page_rank(vertices, edges, tol=1e-12).collect()}
    ids = sorted(got)
    ix = {v: i for i, v in enumerate(ids)}
    pairs = [tuple(r) for r in edges.collect()]
    out = np.zeros(len(ids))
    for s, _ in pairs:
        out[ix[s]] += 1
    m = np.zeros((len(ids), len(ids)))
    for s, d in pairs:
        m[ix[d], ix[s]] += 0.85 / out[ix[s]]
    want = np.linalg.solve(np.eye(len(ids)) - m, np.full(len(ids), 0.15))
    assert max(abs(got[v] - want[ix[v]]) / want[ix[v]] for v in ids) < 1e-9
    assert abs(got[9] - 0.15) < 1e-12


def plain_hops(ids, edges, centre):
    """Distances and next vertices by a breadth-first search."""
    hops, frontier = {centre: 0}, [centre]
    while frontier:
        frontier = sorted({s for s, d in edges if d in frontier and s not in hops})
        hops.update(dict.fromkeys(frontier, 1 + max(hops.values())))
    next_id = lambda v: min((d for s, d in edges if s == v and hops.get(d, -9) == hops[v] - 1), default=None)
    return sorted((v, hops.get(v), next_id(v) if v in hops else None) for v in ids)


def test_hops_equal_a_breadth_first_search(spark):
    import random

    from tessera.operators.graph import hop_distances

    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(80)] + [(100 + i, 99 + i) for i in range(1, 9)] + [(7, 7), (99, 1)]
    edges += edges[:4]
    ids = sorted({v for e in edges for v in e} | {500})
    got = hop_distances(spark.createDataFrame([(i,) for i in ids], "id long"),
                        spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(1,)], "id long"))
    assert sorted(map(tuple, got.collect())) == plain_hops(ids, edges, 1)


def test_hops_of_user_links(spark, data_root):
    import os
    from collections import Counter

    from tessera.plans import links

    tables = os.path.join(data_root, "odd")
    edges = [(r.src, r.dst) for r in links.link_edges(spark, tables).collect()]
    ids = [r.id for r in links.link_vertices(spark, tables).collect()]
    centre = min(Counter(d for _, d in edges).items(), key=lambda x: (-x[1], x[0]))[0]
    assert sorted(map(tuple, links.link_hop_distances(spark, tables).collect())) == plain_hops(ids, set(edges), centre)
