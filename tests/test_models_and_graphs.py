"""Models and graph reports checked against exact solutions computed here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from cinerank.operators.graph import bipartite_components


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        parent[find(("u", u))] = find(("m", m))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(n[1] for n in members if n[0] == "m")
        for n in members:
            label[n] = smallest
    return label


def test_components_on_made_up_chain(spark):
    # made-up graph: a long user-movie chain (slow for plain propagation), an island, a star
    edges = [(u, u) for u in range(1, 40)] + [(u, u + 1) for u in range(1, 40)]
    edges += [(100, 500), (101, 500), (101, 501)]
    edges += [(200, m) for m in range(600, 620)]
    df = spark.createDataFrame(edges, "user_id long, movie_id long")
    users, movies = bipartite_components(df, "user_id", "movie_id")
    got = {("u", r[0]): r[1] for r in users.collect()}
    got.update({("m", r[0]): r[1] for r in movies.collect()})
    assert got == _union_find_components(edges)


def test_a_long_path_is_one_component(spark):
    # made-up path of 300 movies in shuffled order, with the smallest id at its far end
    ids = np.random.default_rng(1).permutation(np.arange(2, 301)).tolist() + [1]
    edges = [(i, m) for i, pair in enumerate(zip(ids, ids[1:])) for m in pair]
    users, movies = bipartite_components(spark.createDataFrame(edges, "user_id long, movie_id long"), "user_id", "movie_id")
    assert {r.component for r in users.collect()} == {r.component for r in movies.collect()} == {1}
    assert movies.count() == 300
