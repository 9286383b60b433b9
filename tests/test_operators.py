"""Library operators on small rows built here (including NULLs, repeats and odd names)."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.operators import quality as q
from tessera.operators import relational as rel
from tessera.operators import stats as st
from tessera.sources import files


def test_subtract_all_keeps_surviving_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(1,), (None,)], "v int")
    assert sorted(r.v for r in rel.subtract_all(left, right).collect()) == [2, 2]


def test_union_tagged_and_exclude_values(spark):
    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([(2, None)], "k int, s string")
    u = rel.union_tagged({"a": a, "b": b})
    assert sorted((r.k, r.source) for r in u.collect()) == [(1, "a"), (2, "b")]
    kept = rel.exclude_values(u, "s", ["x"])
    assert [r.k for r in kept.collect()] == [2]
    assert rel.exclude_values(u, "s", ["x"], keep_null=False).count() == 0


def test_cast_columns_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("12", "a b"), ("NA", "c")], "`my col` string, other string")
    out = rel.cast_columns(df, {"my col": "int"}, strip_names=True)
    assert out.columns == ["mycol", "other"]
    assert [r.mycol for r in out.collect()] == [12, None]


def test_zero_filled_long_includes_absent_pairs(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "r string, c int")
    got = {(x.r, x.c): x.n for x in rel.zero_filled_long(df, "r", "c", "n").collect()}
    assert got == {("a", 1): 2, ("a", 2): 0, ("b", 1): 0, ("b", 2): 1}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("g", v) for v in [1, 2, 2, 10]] + [("h", 5)], "g string, v int")
    got = {r.g: r for r in st.exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75)).collect()}
    assert (got["g"].q_0_25, got["g"].q_0_5, got["g"].q_0_75) == (1.75, 2.0, 4.0)
    assert got["h"].q_0_5 == 5.0 and got["h"].n == 1


def test_histogram_constant_values_in_first_bin(spark):
    df = spark.createDataFrame([(3,), (3,), (None,)], "x int")
    rows = sorted(st.equal_width_histogram(df, "x", 4).collect())
    assert [r.flights for r in rows] == [2, 0, 0, 0]


def test_describe_and_correlation_on_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    d = {r.column_name: r for r in st.describe_columns(df, ["a", "b"]).collect()}
    assert d["a"].mean == 2.0 and d["a"].sd == 1.0 and d["b"].sd == 0.0
    c = {(r.col_a, r.col_b): r.corr for r in st.correlation_long(df, ["a", "b"]).collect()}
    assert c[("a", "a")] == 1.0 and c[("a", "b")] is None and c[("b", "b")] is None


def test_missing_profile_counts_nan_only_for_floats(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, None), (1.0, "NaN")], "x double, s string")
    p = {r.column_name: r for r in q.missing_profile(df).collect()}
    assert (p["x"].nulls, p["x"].nans, p["x"].empties) == (1, 1, 0)
    assert (p["s"].nulls, p["s"].nans, p["s"].empties) == (1, 0, 1)
    kept = q.complete_rows(df, ["x", "s"]).collect()
    assert kept == []


def test_oversample_repeats_minority_only(spark):
    df = spark.createDataFrame([(i, 0) for i in range(7)] + [(10, 1), (11, 1)], "id int, y int")
    out = q.oversample_minority(df, "y")
    counts = {r.y: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts == {0: 7, 1: 6}


def test_rank_auc_matches_pairwise_count(spark):
    rows = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (1, 0.4)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = ev.rank_auc(df).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(got.auc, want)


def test_multiclass_metrics_weighted(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 2)], "label int, prediction int")
    m = ev.multiclass_metrics(df).first()
    assert math.isclose(m.accuracy, 0.5)
    # precision: class1 1/1, class2 1/3, class3 0 (never predicted); support 2,1,1
    assert math.isclose(m.weighted_precision, (2 * 1 + 1 / 3 + 0) / 4)


def test_csv_round_trip_with_arrays(spark, tmp_path):
    df = spark.createDataFrame([(1, [3, 1]), (2, [])], "id int, items array<int>")
    path = str(tmp_path / "out")
    files.sink_csv(df, path)
    back = files.scan_csv(spark, path, schema="id int, items string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "[1, 3]"), (2, "[]")]
    with pytest.raises(Exception):
        files.sink_csv(df, path)


def test_text_and_json_round_trip(spark, tmp_path):
    lines = spark.createDataFrame([Row(value="a,b"), Row(value="")])
    files.sink_text(lines, str(tmp_path / "t"), files=1)
    assert sorted(r.value for r in files.scan_text(spark, str(tmp_path / "t")).collect()) == ["", "a,b"]
    js = spark.createDataFrame([(1, "x")], "id bigint, s string")
    js.write.json(str(tmp_path / "j"))
    assert files.scan_json(spark, str(tmp_path / "j"), "id bigint, s string").first().s == "x"
    files.sink_parquet(js.withColumn("p", F.lit(1)), str(tmp_path / "p"), partition_by=["p"])
    assert files.scan_parquet(spark, str(tmp_path / "p")).count() == 1
