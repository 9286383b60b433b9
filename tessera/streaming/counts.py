"""Counts over a message stream that stay right when messages come late, again or in any order.

Every message counts once, as first delivered (with the smallest seq). The stream keeps the deliveries of
each message in Spark's state store. When an earlier delivery turns up, what the later one counted is taken
back. Each batch adds the changes of its counts to a table; a reader adds these up and never touches messages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import mark_saved, saved_folders


def by_message(deliveries: DataFrame, columns: list[str], *more: Column) -> DataFrame:
    """The deliveries of each message seen so far, with ``columns`` of each and ``more`` aggregates.

    No message is too late to count, so ids are kept for good; only what counting needs is kept with them.
    """
    delivery = F.struct("seq", "batch_at", *columns)
    return deliveries.withColumn("batch_at", F.current_timestamp()).groupBy("id").agg(F.collect_set(delivery).alias("deliveries"), *more)


def changes(messages: DataFrame) -> DataFrame:
    """What a batch changes: ``sign`` 1 for a first delivery that is new, -1 for one that no longer is the first.

    ``messages`` are those of ``by_message`` that the batch touched. The delivery's columns and further
    columns of ``messages`` are kept.
    """
    deliveries = F.col("deliveries")
    newest = F.array_max(F.transform(deliveries, lambda d: d["batch_at"]))
    steps = messages.withColumn("newest", newest).withColumn("first", F.array_min(deliveries))
    steps = steps.withColumn("former", F.array_min(F.filter(deliveries, lambda d: d["batch_at"] < F.col("newest"))))
    steps = steps.where(~F.col("first").eqNullSafe(F.col("former")))
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("first").alias("d")), F.struct(F.lit(-1).alias("sign"), F.col("former").alias("d")))
    rest = [c for c in messages.columns if c != "deliveries"]
    return steps.select(*rest, F.explode(both).alias("c")).where("c.d IS NOT NULL").select(*rest, "c.sign", "c.d.*")


def keep_counts(messages: DataFrame, count: Callable[[DataFrame], DataFrame], out: str, trigger: dict) -> None:
    """Run the stream of ``by_message`` and save what ``count`` makes of each batch's changes.

    A batch that is repeated after a failure is saved once: whoever finds it complete leaves it.
    """

    def take_in(touched: DataFrame, batch: int) -> None:
        spark, name = touched.sparkSession, f"{batch:012d}-"
        if not any(f.rsplit("/", 1)[1].startswith(name) for f in saved_folders(spark, f"{out}/counts")):
            folder = f"{out}/counts/{name}{uuid.uuid4().hex}"
            count(changes(touched)).write.parquet(folder)
            mark_saved(spark, folder)

    writer = messages.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint").trigger(**trigger)
    writer.foreachBatch(take_in).start().awaitTermination()


def saved_counts(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The changes of all batches so far, to be added up."""
    folders = saved_folders(spark, f"{out}/counts")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
