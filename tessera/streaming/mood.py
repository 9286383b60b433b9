"""Sentiment of the message stream per language, in windows of ten minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.messages import parse_messages, word_scores
from tessera.session import run_folder
from tessera.sources.tables import load
from tessera.streaming.counts import by_message, keep_counts, saved_counts
from tessera.streaming.source import AVAILABLE, message_stream

WINDOW = "10 minutes"
VIEW = "message_mood"
COUNTS = "window_start timestamp, lang string, messages bigint, scored bigint, polarity double"


def mood_counts(changed: DataFrame) -> DataFrame:
    """Messages, scored messages and their summed polarity per window and language."""
    mine = F.transform(F.filter("hits", lambda h: h["seq"] == F.col("seq")), lambda h: h["polarity"])
    scored = changed.withColumn("mine", mine).withColumn("n", F.size("mine"))
    mean = F.aggregate("mine", F.lit(0.0), lambda a, b: a + b) / F.col("n")
    return scored.groupBy(F.window("received_at", WINDOW).start.alias("window_start"), "lang").agg(
        F.sum("sign").alias("messages"),
        F.sum(F.when(F.col("n") > 0, F.col("sign")).otherwise(0)).alias("scored"),
        F.sum(F.when(F.col("n") > 0, F.col("sign") * mean).otherwise(0.0)).alias("polarity"),
    )


def trend(spark: SparkSession, out: str) -> DataFrame:
    """The current trend: one row per window and language with at least one message."""
    total = saved_counts(spark, out, COUNTS).groupBy("window_start", "lang").agg(*[F.sum(c).alias(c) for c in ("messages", "scored", "polarity")])
    mean = F.when(F.col("scored") > 0, F.col("polarity") / F.col("scored"))
    return total.where("messages > 0").select("window_start", "lang", "messages", "scored", mean.alias("mean_polarity"))


def message_mood_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source_format: str = "parquet",
    trigger: dict = AVAILABLE, files_per_batch: int | None = None,
) -> DataFrame:
    """Take in the message files that are new since the last run and return the trend of sentiment.

    ``source_format`` is that of the message files, ``trigger`` Spark's choice of when batches run. ``out_dir``
    holds the counts and the stream's checkpoint; reusing it continues the stream. The trend is published as
    ``global_temp.message_mood``. Messages without a word of the lexicon count but have no polarity.
    """
    out = out_dir or run_folder(spark, "message_mood")
    lines = parse_messages(message_stream(spark, data_dir, files_per_batch, source_format))
    words = word_scores(lines.select("id", "seq", "received_at", "lang", "text"), load(spark, data_dir, "lexicon"))
    hit = F.when(F.col("polarity").isNotNull(), F.struct("seq", "polarity"))
    keep_counts(by_message(words, ["received_at", "lang"], F.collect_list(hit).alias("hits")), mood_counts, out, trigger)
    current = trend(spark, out)
    current.createOrReplaceGlobalTempView(VIEW)
    return current
