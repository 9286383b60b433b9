"""Trending hashtags: a top 10 per 20-second window sliding every 10 seconds, kept up to date.

The stream counts each message in the windows of its first delivery and saves what every batch changes
(see ``streaming.counts``). The ranking adds these counts up and is published as
``global_temp.trending_hashtags``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.messages import hashtags, parse_messages
from tessera.session import run_folder
from tessera.streaming.counts import by_message, keep_counts, saved_counts
from tessera.streaming.source import AVAILABLE, message_stream

WINDOW = "20 seconds"
SLIDE = "10 seconds"
TOP = 10
VIEW = "trending_hashtags"
COUNTS = "window_start timestamp, window_end timestamp, tag string, occurrences bigint"


def windowed_tag_counts(msgs: DataFrame) -> DataFrame:
    """(window_start, window_end, tag, occurrences) of (received_at, tags, sign); each message falls in two sliding windows."""
    w = F.window("received_at", WINDOW, SLIDE)
    return (
        msgs.select(w.alias("w"), "sign", F.explode("tags").alias("tag"))
        .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag")
        .agg(F.sum("sign").alias("occurrences"))
    )


def rank_windows(counts: DataFrame, top: int = TOP) -> DataFrame:
    """Tags of each window ranked by occurrences descending then tag ascending, first ``top``."""
    w = Window.partitionBy("window_start").orderBy(F.col("occurrences").desc(), F.col("tag").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "tag", "occurrences"
    )


def with_tags(msgs: DataFrame) -> DataFrame:
    """The messages that have hashtags, with these as ``tags``."""
    return msgs.withColumn("tags", hashtags(F.col("text"))).where(F.size("tags") > 0)


def ranking(spark: SparkSession, out: str, since: dt.datetime | None = None) -> DataFrame:
    """The current top 10 of every window, or of those that start at ``since`` or later."""
    counts = saved_counts(spark, out, COUNTS)
    if since is not None:
        counts = counts.where(F.col("window_start") >= F.lit(since))
    total = counts.groupBy("window_start", "window_end", "tag").agg(F.sum("occurrences").alias("occurrences"))
    return rank_windows(total.where("occurrences > 0"))


def trending_hashtags_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None, trigger: dict = AVAILABLE
) -> DataFrame:
    """Take in the message files that are new since the last run and return the current top 10.

    ``out_dir`` holds the counts and the stream's checkpoint; reusing it continues the stream.
    """
    out = out_dir or run_folder(spark, "trending_hashtags")
    msgs = with_tags(parse_messages(message_stream(spark, data_dir, files_per_batch)))
    keep_counts(by_message(msgs, ["received_at", "tags"]), windowed_tag_counts, out, trigger)
    top = ranking(spark, out)
    top.createOrReplaceGlobalTempView(VIEW)
    return top
