"""Hard negatives against a plain version over all pairs."""

import math

import numpy as np
import pytest

from tessera.llm import hard_negatives as hn

FORM = "vec_id bigint, embedding array<float>, label int, id string, score bigint"  # clashes with inner names


def plain(rows, anchor):
    known = {}
    for i, vector, label in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = min(known.get(i, (str(label), vector)), (str(label), vector))
    whole = {i: [math.floor(256 * x) for x in v] for i, (_, v) in known.items()}
    out = set()
    for a in filter(anchor, known):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a], whole[b])), b) for b in known if b != a)
        positives = [(s, b) for s, b in ranked if known[b][0] == known[a][0]][: hn.POSITIVES]
        for p, b in positives:
            window = [(s, c) for s, c in ranked if known[c][0] != known[a][0] and -30 * p <= -100 * s <= -90 * p]
            out |= {(a, b, place, c, -p, -s) for place, (s, c) in enumerate(window[: hn.NEGATIVES], 1)}
    return out


@pytest.mark.parametrize("block_rows", [50, 16_384])
def test_negatives_equal_a_plain_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    pick = np.random.default_rng(1)
    vectors = np.round(pick.normal(size=(600, 6)), 1).astype(np.float32)  # coarse, so that scores tie
    rows = [(i, v.tolist(), int(pick.integers(3))) for i, v in enumerate(vectors)]
    rows += [rows[0], (7, [0.5] * 6, 0), (900, None, 1), (901, [float("nan")] * 6, 1), (902, [1.0, None], 1), (903, [1.0] * 6, None)]
    rows += [(None, [1.0] * 6, 1), (910, [2.0, 1.0], 1), (920, [], 1), (930, [0.0] * 6, 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], FORM)
    found = [tuple(r) for r in hn.hard_negatives(table, "vec_id % 10 = 0").collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, lambda i: i % 10 == 0)


def test_very_large_components_are_exact():
    a = np.array([[2**40, 1, 3]])
    assert hn.products(a, np.array([[2**20, 1, 1]]))[0, 0] == 2**60 + 4


def test_tables_without_rows_or_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "x", 1), (2, [1.0], 1, "x", 1)], FORM)
    assert hn.hard_negatives(table, "vec_id = 5").count() == hn.hard_negatives(table.where("false"), "true").count() == 0
