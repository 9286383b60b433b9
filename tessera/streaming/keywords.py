"""Keyword tracking on the live message stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.messages import TRACKED_TERMS, parse_messages
from tessera.session import path_exists, run_folder
from tessera.streaming.source import message_stream

# How long the running stream remembers an id after it processed its message. Message times play no part
# in this, so files may come in any order and old messages are never dropped as late. Ids kept before that
# are found in the output table.
REMEMBER_IDS = "7 days"


def mentions_any(text: Column, terms: tuple[str, ...]) -> Column:
    """Case-folded substring match against any tracked term."""
    folded = F.lower(text)
    cond = F.lit(False)
    for t in terms:
        cond = cond | folded.contains(t.lower())
    return cond


def tracked_messages(stream: DataFrame, terms: tuple[str, ...] = TRACKED_TERMS) -> DataFrame:
    """Parsed messages mentioning a tracked term, each id once; malformed lines never pass.

    Copies of a message carry the same payload, so keeping any one copy gives
    the same row. Spark forgets an id some days after it was processed.
    """
    kept = parse_messages(stream).where(mentions_any(F.col("text"), terms))
    return (
        kept.withColumn("processed_at", F.current_timestamp())
        .withWatermark("processed_at", REMEMBER_IDS)
        .dropDuplicatesWithinWatermark(["id"])
        .select("id", "created_at", "screen_name", "text")
    )


def without_written(tracked: DataFrame, table: str) -> DataFrame:
    """The messages whose id the output table doesn't hold yet, as far as there is one."""
    spark = tracked.sparkSession
    if not path_exists(spark, f"{table}/_spark_metadata"):
        return tracked
    return tracked.join(spark.read.parquet(table).select("id"), "id", "left_anti")


def keyword_tracking_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, terms: tuple[str, ...] = TRACKED_TERMS
) -> DataFrame:
    """Run the tracking stream over the files present (``availableNow``) into a Parquet table.

    The file sink and the checkpoint together make the output exactly-once: a
    restart with the same ``out_dir`` resumes where it stopped, neither losing
    nor repeating rows. A message delivered again long after it was kept is
    recognised by its id in the table. Returns the table as written.
    """
    out = out_dir or run_folder(spark, "keyword_tracking")
    query = (
        without_written(tracked_messages(message_stream(spark, data_dir), terms), f"{out}/table")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .option("path", f"{out}/table")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/table")
