"""Co-star graph queries against plain Python breadth-first search and union-find."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from lexicell.operators import graph
from lexicell.sources import inputs
from tests.catalog_data import EDGE_MOVIES, movies_df


def _casts(path):
    table = pq.read_table(path, columns=["row_key", "actors"]).to_pylist()
    return {r["row_key"]: sorted({v for _, v in r["actors"]}) for r in table}


def _components(casts):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in casts.values():
        for i in ids:
            find(i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    return {x: min(group, key=lambda s: s.encode()) for group in members.values() for x in group}


def _bfs(casts, source):
    by_actor = collections.defaultdict(set)
    for movie, ids in casts.items():
        for i in ids:
            by_actor[i].add(movie)
    if source not in by_actor:
        return {}
    dist, queue = {source: 0}, collections.deque([source])
    while queue:
        x = queue.popleft()
        for movie in by_actor[x]:
            for y in casts[movie]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    queue.append(y)
    return dist


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_components_match_union_find(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    movies = inputs.movies(spark, data_dir)
    got = {r["person_id"]: r["component"] for r in graph.costar_components(movies).collect()}
    assert got == _components(_casts(inputs.table_path(data_dir, "movie")))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_separation_matches_bfs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    movies = inputs.movies(spark, data_dir)
    casts = _casts(inputs.table_path(data_dir, "movie"))
    for source in ["1", "x-not-cast"]:
        got = {r["person_id"]: r["degree"] for r in graph.separation_degrees(movies, source).collect()}
        assert got == _bfs(casts, source)


def test_small_graph(spark):
    # Made-up chain of movies: 10-20 share e1, 09 and x7 share e3, 30 is alone.
    m = movies_df(spark, EDGE_MOVIES)
    comps = {r["person_id"]: r["component"] for r in graph.costar_components(m).collect()}
    assert comps == {"10": "10", "20": "10", "09": "09", "x7": "09", "30": "30"}
    pairs = {(r["person_a"], r["person_b"]): r["n_movies"] for r in graph.co_star_pairs(m).collect()}
    assert pairs == {("10", "20"): 1, ("09", "x7"): 1}
    assert {r["person_id"]: r["degree"] for r in graph.separation_degrees(m, "20").collect()} == {"20": 0, "10": 1}
