"""Cutting lineage: tables and checkpoints in the folder all executors share.

That folder is the one the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without the setting gets a fresh temporary folder.

``materialize`` stores a small table as a checkpoint. ``Workspace`` stores the
intermediate tables of one job as Parquet, so later reads prune columns and
know the table's size, and lets the job delete them when it is done.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The configured folder itself: the same in every session of a cluster."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="gridframes-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df``; the result reads the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Workspace:
    """Parquet tables that one run of a job writes for itself."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/gridframes-work/{job}-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.folder}/{len(self.paths)}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[len(self.paths)] = path
        out._workspace_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned and nothing reads any more."""
        self._delete(t._workspace_path for t in tables if t._workspace_path in self.paths.values())

    def drop_all(self) -> None:
        """Delete every table that ``keep`` wrote."""
        self._delete(self.paths.values())

    def _delete(self, paths: Iterable[str]) -> None:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in paths:
            at = jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(conf).delete(at, True)
