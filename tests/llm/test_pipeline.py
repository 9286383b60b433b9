"""The corpus pipeline from end to end on small made-up documents, with missing and repeated ids."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from test_corpus_operators import some_text

FORM = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"  # size clashes with an inner name


def made_up(spark, folder):
    rows = [(i, some_text(i, 50), "en", f"s{i % 3}", None, None) for i in range(240)]
    rows += [(i, "you grotbag lamp. " + some_text(1000 + i, 40), "en", "s1", None, None) for i in range(240, 300)]
    rows += [(None, some_text(2000 + i, 50), "en", None, None, None) for i in range(40)]  # no id
    rows += [(7, some_text(3000 + i, 50), "en", "s0", None, None) for i in range(10)]  # an id that repeats
    rows += [rows[3]] * 5 + [(900 + i, rows[5][1], "en", "s2", None, None) for i in range(20)] + [(950, None, None, None, None, None)]
    spark.createDataFrame(random.Random(1).sample(rows, len(rows)), FORM).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 240)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_rows_order_and_columns(spark, tmp_path):
    made_up(spark, tmp_path)
    docs, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts[name] = docs.count()
        assert name == "segmentation" or docs.columns == before.columns
    kept = spark.read.parquet(f"{tmp_path}/near_duplicates")
    texts = Counter(r.text for r in kept.collect())
    assert max(texts.values()) == 1 and not any("grotbag" in t for t in texts if t)
    assert kept.where("doc_id IS NULL").count() == 40 and kept.where("doc_id = 7").count() == 11
    mixed = spark.read.parquet(f"{tmp_path}/mixing")
    assert max(Counter(r.text for r in mixed.collect()).values()) <= 2  # no source is used more than twice
    # In the last table, sorting by place gives back the order in which the mixing stage wrote its rows.
    order = [r.doc_id for r in docs.where("sample = 0").orderBy("training_order").collect()]
    files = sorted((tmp_path / "mixing").glob("part-*.parquet"))
    assert order == [r.doc_id for f in files for r in spark.read.parquet(str(f)).collect()] and len(set(order)) > 100
    # A document that is used twice is segmented in new ways: the same seed would give just two.
    ways = docs.where("doc_id IS NOT NULL AND doc_id <> 7").groupBy("doc_id").agg(F.count("*").alias("n"), F.collect_set("ids").alias("ways"))
    assert ways.where("n = 4 AND size(ways) > 2").count() > 0.8 * ways.where("n = 4").count() > 20


def test_an_empty_table_passes_through(spark, tmp_path):
    spark.createDataFrame([], FORM).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
