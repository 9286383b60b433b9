"""From raw documents to training samples: filter, deduplicate, mix and encode.

``run`` applies the stages in turn. Each writes its result to the shared checkpoint folder, so a stage
that fails can be repeated from the one before. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import languages, mixing, segmentations, simhash, toxicity
from tessera.llm.common import read, save


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, by a model fitted on the labels table."""
    model = toxicity.fit_sentences(docs, read(spark, sf_dir, "labels"))
    return toxicity.score_documents(docs, model).where(f"toxicity < {toxicity.THRESHOLD}").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is close to one of the languages that the documents name."""
    found = languages.predict_languages(docs, languages.fit_languages(docs))
    return found.where("lang_accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-identical ones, told apart by a hash of all their columns."""
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    first = simhash.near_duplicates(keyed, "_key").where("_key = component_id").select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, repeated or left out as their sources' targets ask."""
    return mixing.curriculum(docs)


def encode_samples(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document, as piece ids, with its place in training.

    ``docs`` is a table as the mixing stage left it: its order is that of its files and of the rows in them.
    The place also seeds the samples, so a document that is used twice is segmented in new ways.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("bigint")
    placed = docs.select("*", (F.shiftleft(file, 40) + F.col("_metadata.row_index")).alias("training_order"))
    return segmentations.sample_segmentations(placed, segmentations.model_file(), key_col="training_order")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("segmentation", encode_samples),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
