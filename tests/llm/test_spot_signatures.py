"""Groups of similar fingerprints against all pairs compared. All sets and texts here are made up."""

import hashlib
import random

import pytest

from tessera.llm import spot_signatures

SETS = "set bigint, signs array<int>"


def groups_by_brute_force(sets, least):
    root = {key: key for key in sets}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {key: top(key) for key in keys}


def some_sets(pick):
    """Unrelated sets, chains of sets that differ a little from the one before, and a large group of near copies."""
    made = [{pick.randint(1, 60) for _ in range(pick.randint(1, 12))} for _ in range(150)]
    for _ in range(12):
        last = {pick.randint(1, 4000) for _ in range(pick.randint(4, 80))}
        for _ in range(12):
            made.append(last)
            last = set(pick.sample(sorted(last), len(last) - max(1, len(last) // 9))) | {pick.randint(1, 4000)}
    base = [pick.randint(5000, 9000) for _ in range(40)]
    made += [{*pick.sample(base, len(base) - pick.randint(1, 6)), *(pick.randint(1, 9000) for _ in range(pick.randint(0, 3)))} for _ in range(200)]
    return {i: s for i, s in enumerate({frozenset(s): s for s in made}.values())}


@pytest.mark.parametrize("least, few", [(0.8, 4), (0.8, 0), (0.5, 0)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, least, few):
    monkeypatch.setattr(spot_signatures, "FEW", few)
    sets = some_sets(random.Random(int(10 * least)))
    table = spark.createDataFrame([(key, sorted(signs)) for key, signs in sets.items()], SETS)
    found = {r.node: r.component for r in spot_signatures.linked_sets(table, least).collect()}
    assert {key: found.get(key, key) for key in sets} == groups_by_brute_force(sets, least)


def test_copies_with_many_words_of_their_own_never_meet(spark):
    sets = [(key, [*range(40), *range(100 * key, 100 * key + 10)]) for key in range(1, 61)]
    near = [(key, [*range(9000, 9040), 100 * key]) for key in range(101, 104)]
    places = spot_signatures.meeting_places(spark.createDataFrame(sets + near, SETS), 0.8)
    meet = places.alias("a").join(places.alias("b"), "place").where("a.side = -b.side").selectExpr("least(a.set, b.set) AS one", "greatest(a.set, b.set) AS other")
    assert sorted(map(tuple, meet.where("one < other").distinct().collect())) == [(101, 102), (101, 103), (102, 103)]


def test_rounds_look_sets_up_without_shuffling_them(spark, monkeypatch):
    compare, plans = spot_signatures.alike_pairs, []

    def alike_pairs(pairs, sets, least):
        plan = sets.groupBy("set").count()._jdf.queryExecution().executedPlan().toString()
        plans.append(plan.partition("InMemoryRelation")[0])
        return compare(pairs, sets, least)

    monkeypatch.setattr(spot_signatures, "alike_pairs", alike_pairs)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    text = " ".join(f"the word{i} other{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text + " the river stone"), (3, text), (3, text), (4, None), (None, "alone")], "doc_id bigint, text string")
    found = spot_signatures.near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (2, 1), (3, 1), (3, 1), (4, 4), (None, None)]
    assert plans and not any("Exchange" in plan for plan in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_fingerprints_of_documents_and_their_edited_copies(spark):
    pick = random.Random(4)
    words = [f"{a}{b}" for a in "river stone lamp winter garden".split() for b in "abcdefghij"]
    long = " the ".join(" ".join(pick.choices(words, k=3)) for _ in range(80))
    texts = {1: long, 2: None, 3: long + " the end of it", 4: "", 5: "Grüße 漢字!", 7: long, 8: " the ".join(pick.choices(words, k=90))}
    table = spark.createDataFrame([*texts.items(), (1, long), (None, "no id")], "doc_id bigint, text string")
    rows = spot_signatures.edited_fingerprints(table).collect()
    found, order = {r.doc_id: r for r in rows}, [None, *texts]
    texts[None] = "no id"
    assert len(rows) == len(texts) + 1 and {i: r.component_id for i, r in found.items()} == {1: 1, 3: 1, 7: 1, 2: 2, 4: 2, 5: 5, 8: 8, None: None}
    for i, of in enumerate(order):
        text, after = texts[of] or "", texts[order[(i + 1) % len(order)]] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        row = found[of]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        prints = [{p[i : i + 8] for i in range(0, len(p), 8)} for p in (row.fingerprint, row.edited_fingerprint, found[order[(i + 1) % len(order)]].fingerprint)]
        for other, near in zip(prints[1:], (row.near_edited, row.near_next)):
            assert near == (len(prints[0] & other) / len(prints[0] | other) if prints[0] | other else 1)
