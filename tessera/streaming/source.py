"""The message table read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import SCHEMAS

AVAILABLE = {"availableNow": True}  # take in what is there, then stop


def message_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, source_format: str = "parquet") -> DataFrame:
    """Raw message lines as a streaming DataFrame over the tables ``messages*`` of ``data_dir``.

    A table may be one file or a folder of files, in any format of Spark's file sources, which is also the
    ending of its name. A run takes all files that are new to it at once unless ``files_per_batch`` limits
    them; the schema is declared, so nothing is inferred.
    """
    reader = spark.readStream.schema(SCHEMAS["messages"]).format(source_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(f"{data_dir.rstrip('/')}/messages*.{source_format}")
