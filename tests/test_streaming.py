import os

import pyspark.sql.functions as F
from conftest import DATA_ROOT
from oracle import same_rows

from tessera.plans import messages as ms
from tessera.streaming import hashtags as ht
from tessera.streaming import keywords as kw
from tessera.streaming import mood

DATA = f"{DATA_ROOT}/sf0.01"


def _batch_top(spark, data_dir):
    msgs = ht.with_tags(ms.unique_messages(spark, data_dir)).withColumn("sign", F.lit(1))
    return ht.rank_windows(ht.windowed_tag_counts(msgs))


def _split_copy(spark, data_dir, folder, parts=2):
    """Write the message table as several files, to feed several micro-batches."""
    lines = ms.messages(spark, data_dir)
    edges = lines.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *edges, None]
    for i in range(parts):
        part = lines
        if bounds[i] is not None:
            part = part.where(F.col("seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("seq") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        f = [p for p in os.listdir(f"{folder}/tmp{i}") if p.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{f}", f"{folder}/messages-{i}.parquet")


def test_trending_stream_equals_batch(spark, tmp_path):
    got = ht.trending_hashtags_stream(spark, DATA, str(tmp_path / "run"))
    want = _batch_top(spark, DATA)
    assert sorted(got.collect()) == sorted(want.collect())
    view = spark.sql(f"SELECT * FROM global_temp.{ht.VIEW}")
    assert view.count() == want.count()


def test_trending_stream_restarts_without_double_counting(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    _split_copy(spark, DATA, str(src), parts=3)
    out = str(tmp_path / "run")
    # First run sees two of the three files, the restart sees the third.
    third = src / "messages-2.parquet"
    held = tmp_path / "held.parquet"
    third.rename(held)
    ht.trending_hashtags_stream(spark, str(src), out)
    held.rename(third)
    got = ht.trending_hashtags_stream(spark, str(src), out)
    want = _batch_top(spark, DATA)
    assert sorted(got.collect()) == sorted(want.collect())
    again = ht.trending_hashtags_stream(spark, str(src), out)
    assert sorted(again.collect()) == sorted(want.collect())


def test_keyword_stream_equals_batch_and_restarts(spark, tmp_path):
    out = str(tmp_path / "kw")
    got = kw.keyword_tracking_stream(spark, DATA, out)
    msgs = ms.unique_messages(spark, DATA)
    want = msgs.where(kw.mentions_any(F.col("text"), ms.TRACKED_TERMS)).select("id", "created_at", "screen_name", "text")
    assert sorted(got.collect()) == sorted(want.collect())
    assert want.count() > 0
    again = kw.keyword_tracking_stream(spark, DATA, out)
    assert again.count() == want.count()


def test_streams_take_a_folder_table_and_files_out_of_time_order(spark, tmp_path):
    parts = tmp_path / "parts"
    parts.mkdir()
    _split_copy(spark, DATA, str(parts), parts=3)
    src = tmp_path / "src"
    (src / "messages.parquet").mkdir(parents=True)
    (src / "lexicon.parquet").symlink_to(f"{DATA}/lexicon.parquet")
    out = str(tmp_path / "run")
    for part in (2, 0, 1):  # the latest messages come first
        (parts / f"messages-{part}.parquet").rename(src / "messages.parquet" / f"part-{part}.parquet")
        top = ht.trending_hashtags_stream(spark, str(src), f"{out}/tags")
        tracked = kw.keyword_tracking_stream(spark, str(src), f"{out}/keywords")
        trend = mood.message_mood_stream(spark, str(src), f"{out}/mood")
    same_rows(trend, DATA, ms.MESSAGE_MOOD_CHECK)
    assert sorted(top.collect()) == sorted(_batch_top(spark, DATA).collect())
    msgs = ms.unique_messages(spark, DATA)
    want = msgs.where(kw.mentions_any(F.col("text"), ms.TRACKED_TERMS)).select("id", "created_at", "screen_name", "text")
    assert sorted(tracked.collect()) == sorted(want.collect())


def test_ranking_since_a_time_equals_the_same_windows_of_the_whole(spark, tmp_path):
    whole = ht.trending_hashtags_stream(spark, DATA, str(tmp_path / "run")).collect()
    starts = sorted({r.window_start for r in whole})
    since = starts[len(starts) // 2]
    recent = ht.ranking(spark, str(tmp_path / "run"), since).collect()
    assert sorted(recent) == sorted(r for r in whole if r.window_start >= since)


def test_mood_stream_reads_other_formats_and_publishes_its_trend(spark, tmp_path):
    ms.messages(spark, DATA).repartition(3).write.json(str(tmp_path / "messages.json"))
    (tmp_path / "lexicon.parquet").symlink_to(f"{DATA}/lexicon.parquet")
    run = dict(out_dir=str(tmp_path / "run"), source_format="json", files_per_batch=1)
    same_rows(mood.message_mood_stream(spark, str(tmp_path), **run), DATA, ms.MESSAGE_MOOD_CHECK)
    same_rows(mood.message_mood_stream(spark, str(tmp_path), **run), DATA, ms.MESSAGE_MOOD_CHECK)
    same_rows(spark.table(f"global_temp.{mood.VIEW}"), DATA, ms.MESSAGE_MOOD_CHECK)


def test_messages_kept_before_are_told_from_new_ones(spark, tmp_path):
    kept = kw.keyword_tracking_stream(spark, DATA, str(tmp_path / "run")).select("id")
    again = kept.union(spark.createDataFrame([(-5,)], "id bigint"))
    assert kw.without_written(again, str(tmp_path / "none")).count() == kept.count() + 1 > 1
    assert kw.without_written(again, str(tmp_path / "run" / "table")).collect() == [(-5,)]
