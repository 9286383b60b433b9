import itertools
import math

import pytest
from conftest import DATA_ROOT
from oracle import same_rows

from tessera.operators import baskets as bk
from tessera.plans import orders as od

DIRS = [f"{DATA_ROOT}/sf0.01", f"{DATA_ROOT}/odd"]

CASES = [
    (od.build_baskets, od.BUILD_BASKETS_CHECK),
    (od.named_baskets, od.NAMED_BASKETS_CHECK),
    (od.products_never_ordered, od.PRODUCTS_NEVER_ORDERED_CHECK),
    (od.product_line_shares, od.PRODUCT_LINE_SHARES_CHECK),
    (od.order_size_stats, od.ORDER_SIZE_STATS_CHECK),
    (od.reorder_rate_by_product, od.REORDER_RATE_BY_PRODUCT_CHECK),
]


@pytest.mark.parametrize("data_dir", DIRS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data_dir):
    same_rows(job(spark, data_dir), data_dir, sql)


def _brute_force(baskets, min_support):
    """All frequent itemsets by direct enumeration, for small inputs."""
    need = math.ceil(min_support * len(baskets))
    counts = {}
    level = {frozenset([i]) for b in baskets for i in b}
    size = 1
    while level:
        freq = {}
        for s in level:
            n = sum(1 for b in baskets if s <= b)
            if n >= need:
                freq[s] = n
        counts.update(freq)
        size += 1
        items = sorted({i for s in freq for i in s})
        level = {frozenset(c) for s in freq for c in (s | {i} for i in items) if len(c) == size}
        level = {c for c in level if all(frozenset(x) in freq for x in itertools.combinations(c, size - 1))}
    return counts


@pytest.fixture(scope="module")
def small_dir():
    return f"{DATA_ROOT}/odd"


def test_only_items_of_larger_sets_reach_the_trees(spark):
    triples, pairs, others = [[1, 2, 3, 10 + i] for i in range(9)], [[4, 5]] * 5, [[i, i + 1] for i in range(30, 60)]
    held = triples + pairs + others + [[]]
    table = spark.createDataFrame(list(enumerate(held)), "order_id bigint, items array<int>")
    singles = bk.frequent_singles(table, 4)
    left = bk.connected_baskets(table, bk.frequent_pairs(table, singles, 4)).collect()
    assert [sorted(r["items"]) for r in left] == [[1, 2, 3]] * 9
    got = {frozenset(r["items"]): r.freq for r in bk.mine_itemsets(table, len(held), 3.5 / len(held), 0.1).collect()}
    assert got == _brute_force([frozenset(b) for b in held], 3.5 / len(held))


def test_rules_that_add_no_suggestion_are_left_out(spark):
    rules = [([1], 3), ([1, 2], 3), ([1, 2], 4), ([2], 5), ([6, 7], 5)]
    table = spark.createDataFrame(rules, "antecedent array<int>, consequent int")
    left = sorted((r.antecedent, r.consequent) for r in bk.needed_rules(table).collect())
    assert left == [([1], 3), ([1, 2], 4), ([2], 5), ([6, 7], 5)]


def test_itemsets_rules_and_suggestions_match_brute_force(spark, small_dir):
    baskets = {r.order_id: frozenset(r.items) for r in od.build_baskets(spark, small_dir).collect()}
    expected = _brute_force(list(baskets.values()), od.MIN_SUPPORT)
    got = {frozenset(r.items): r for r in od.frequent_itemsets(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for s, r in got.items():
        assert r.freq == expected[s] and r.size == len(s) and list(r.items) == sorted(s)
        assert math.isclose(r.support, expected[s] / len(baskets))
    rules = od.basket_association_rules(spark, small_dir).collect()
    n = len(baskets)
    want = set()
    for s, f in expected.items():
        if len(s) < 2:
            continue
        for c in s:
            x = s - {c}
            conf = f / expected[x]
            if conf >= od.MIN_CONFIDENCE:
                want.add((tuple(sorted(x)), c))
    assert {(tuple(r.antecedent), r.consequent) for r in rules} == want
    for r in rules:
        s = frozenset(r.antecedent) | {r.consequent}
        assert math.isclose(r.confidence, expected[s] / expected[frozenset(r.antecedent)])
        assert math.isclose(r.lift, r.confidence / (expected[frozenset([r.consequent])] / n))
    sugg = {r.order_id: r.suggestions for r in od.basket_suggestions(spark, small_dir).collect()}
    assert set(sugg) == set(baskets)
    for oid, items in baskets.items():
        exp = sorted({r.consequent for r in rules if set(r.antecedent) <= items} - items)
        assert list(sugg[oid]) == exp


def test_csv_export_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "csv")
    rows = {r.order_id: r for r in od.basket_csv_export(spark, small_dir, out).collect()}
    sugg = {r.order_id: r.suggestions for r in od.basket_suggestions(spark, small_dir).collect()}
    assert set(rows) == set(sugg)
    for oid, s in sugg.items():
        assert rows[oid].suggestions == "[" + ", ".join(str(x) for x in s) + "]"
    with pytest.raises(Exception):
        od.basket_csv_export(spark, small_dir, out)
