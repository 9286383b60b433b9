"""The secret scan against a plain version. All credentials here are made up for these tests."""

import random
import re

from tessera.llm import secret_scan

FORM = "doc_id bigint, text string, lang string, source string, kind int, start int"  # clashes with the names of findings
KEY = "Zk3vQ9xLm2Rt7Yb5Wc8Nd4Hf"
PLAIN = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    (re.compile("[0-9a-f]+"), 0, 24),
]


def plain_spans(text):
    found = [(m.start(), kind, m.end()) for kind, (form, group, least) in enumerate(PLAIN) for m in form.finditer(text or "") if len(m[group]) >= least]
    return [(start, secret_scan.BASE[kind].name, end) for start, kind, end in sorted(found)]


def scan(spark, rows):
    found = secret_scan.find_secrets(spark.createDataFrame([(*r, None, None)[:6] for r in rows], FORM)).collect()
    return {r.doc_id: [(f.start, secret_scan.KINDS[f.kind].name, f.end) for f in r.findings] for r in found}, found


def test_spans_equal_a_plain_scan(spark):
    pick = random.Random(4)
    bits = ["token", "secret", "Api_Key", "password", "=", ": ", " = '", '"', "ab12", "été 漢 ", "AKIA", "Z9" * 8, "0f" * 12, "deadbeef", " ", "\n", "-", "x" * 7]
    texts = ["".join(pick.choices(bits, k=pick.randrange(40))) for _ in range(400)] + [None, "", "secret=token: abcdefgh", "token = abcdef " * 20_000]
    found, _ = scan(spark, [(i, t, "en", "one") for i, t in enumerate(texts)])
    for i, text in enumerate(texts):
        assert [f for f in found[i] if f[1] != "opaque"] == plain_spans(text)


def test_values_of_many_owners_are_told_apart(spark):
    rows = [(i, f"use {KEY} and password=hunter2hunter2", "en", f"owner{i}") for i in range(4)]
    rows += [(10 + i, f"my {KEY[::-1]} key, token = mine{KEY}", "en", "me") for i in range(3)]
    found, full = scan(spark, rows)
    assert all([f[1] for f in found[i]] == ["assign"] for i in range(4))
    assert all([f[1] for f in found[10 + i]] == ["opaque", "assign"] for i in range(3))
    findings = {r.doc_id: r.findings for r in full}
    assert (findings[0][0].owners, findings[0][0].repositories) == (4, 4)
    assert (findings[10][0].owners, findings[10][0].repositories) == (1, 3)


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, "token=abcdef", None, None), (1, "token=abcdef", None, None), (None, "token=abcdef", None, "a"), (2, None, None, None)]
    _, found = scan(spark, rows)
    assert sorted((r.doc_id or 0, len(r.findings)) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 0)]
    assert secret_scan.find_secrets(spark.createDataFrame([], FORM)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = secret_scan.find_secrets(spark.createDataFrame([(1, "token=abcdef", "en", "a", 0, 0)], FORM))._jdf.queryExecution().toString()
    assert "Python" not in plan and "MapIn" not in plan
