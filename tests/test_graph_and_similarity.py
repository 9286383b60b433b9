"""Graph scores and set similarity against plain versions on small made-up tables."""

import numpy as np
import pytest
from conftest import DATA_ROOT
from oracle import same_rows

from tessera.operators.graph import page_rank
from tessera.operators.set_similarity import most_similar
from tessera.plans import flights, reviews


def exact_scores(edges, damping=0.85):
    names = sorted({v for a, b, _ in edges for v in (a, b)})
    n, at = len(names), {v: i for i, v in enumerate(names)}
    given = np.zeros((n, n))
    for a, b, w in edges:
        given[at[b], at[a]] += w
    out = given.sum(0)
    given = np.where(out > 0, given / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * given, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("edges", [
    [("a", "b", 1)], [("a", "a", 3), ("a", "b", 1), ("b", "c", 2)], [("a", "b", 1), ("b", "a", 1)],
    [(f"v{i}", f"v{(i * 7 + j) % 23}", 1 + i % 5) for i in range(15) for j in (1, 2, 5)],
])
def test_page_rank_is_as_exact_as_promised(spark, edges):
    want = exact_scores(edges)
    got = {r.vertex: r.score for r in page_rank(spark.createDataFrame(edges, "src string, dst string, weight bigint")).collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1, abs=1e-9)
    assert all(got[v] == pytest.approx(want[v], rel=1e-4) for v in want)


def test_page_rank_of_nothing_is_empty(spark):
    assert page_rank(spark.createDataFrame([], "src string, dst string, weight bigint")).count() == 0


def test_airports_keep_their_arrivals_and_missing_names(spark, sf0001):
    rows = flights.airport_pagerank(spark, sf0001).collect()
    total = flights.unique_flights(spark, sf0001, "dest").count()
    assert sum(r.flights_in for r in rows) == total and sum(r.score for r in rows) == pytest.approx(1)
    assert any(r.name is None for r in rows) and len({r.airport for r in rows}) == len(rows)


@pytest.mark.parametrize("cell", [2, 500])
def test_most_similar_sets_whatever_the_size_of_groups(spark, monkeypatch, cell):
    monkeypatch.setattr("tessera.operators.set_similarity.shared_members.__defaults__", (cell,))
    pick = np.random.default_rng(3)
    pairs = [(f"s{a}", int(b)) for a in range(30) for b in pick.integers(0, 40, 6)] + [(f"s{a}", 99) for a in range(25)] + [("lone", 1000), (None, 1), ("s1", None)]
    sets = {}
    for s, m in pairs:
        if s is not None and m is not None:
            sets.setdefault(s, set()).add(m)
    want = set()
    for a, mine in sets.items():
        near = sorted((-len(mine & other) / len(mine | other), b, len(mine & other)) for b, other in sets.items() if b != a and mine & other)
        want |= {(a, i, b, n, -s) for i, (s, b, n) in enumerate(near[:5], 1)}
    got = most_similar(spark.createDataFrame([*pairs, *pairs[:50]], "s string, m int"), "s", "m", 5)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_similar_products(spark, table):
    data = f"{DATA_ROOT}/{table}"
    same_rows(reviews.similar_products(spark, data), data, reviews.SIMILAR_PRODUCTS_CHECK)
