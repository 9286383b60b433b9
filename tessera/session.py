"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables, models and checkpoints.

    This is the session's checkpoint folder, however it was set. A cluster must have
    one; a local run without one gets a fresh folder, used until its session ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tessera-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of one job, unique so that runs never collide."""
    return f"{work_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", None) or os.environ.get("TZ", "UTC")


def model_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one saved version of a model; versions sort by creation time."""
    return f"{work_root(spark)}/tessera/models/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def data_name(name: str, data_dir: str) -> str:
    """A model's name for one input folder, so that models of other data are never taken for it."""
    return f"{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _files(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, files = _files(spark, path)
    return bool(files.exists(place))


def mark_saved(spark: SparkSession, folder: str) -> None:
    """Note that a model version was written to its end."""
    place, files = _files(spark, f"{folder}/_SAVED")
    files.create(place, True).close()


def saved_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` that were written to their end, in order of name."""
    base, files = _files(spark, path)
    if not files.exists(base):
        return []
    folders = sorted(s.getPath().toString() for s in files.listStatus(base) if s.isDirectory())
    return [f for f in folders if files.exists(_files(spark, f"{f}/_SAVED")[0])]


def latest_model_folder(spark: SparkSession, name: str) -> str | None:
    """The most recently saved complete version of a model, or None when there is none."""
    return (saved_folders(spark, f"{work_root(spark)}/tessera/models/{name}") or [None])[-1]


class SavedTables:
    """Intermediate tables that a job saves in the shared folder, and releases once they have served.

    Saved tables survive lost executors, and a step that reads one doesn't repeat what came before.
    Only folders that this object made can be released.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.made = spark, run_folder(spark, job), {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.made)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(saved)] = saved, path
        return saved

    def release(self, *tables: DataFrame) -> None:
        """Delete saved tables that nothing will read again."""
        for table in tables:
            place, files = _files(self.spark, self.made[id(table)][1])
            files.delete(place, True)
