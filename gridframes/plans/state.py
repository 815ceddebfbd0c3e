"""Tables that grow batch by batch: the micro-batches of a stream, or loads of a job.

Every batch writes to a folder of its own. A batch that runs again after a
failure replaces that folder and reads only what earlier batches wrote, so
nothing is lost or doubled, and no write has to look through the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTable:
    """Rows appended batch by batch, with the declared ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def batches(self) -> list[int]:
        """Numbers of the batches that have been written completely."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return []
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{n}/_SUCCESS")))

    def write(self, rows: DataFrame, batch_id: int, *partition_by: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_by).parquet(f"{self.path}/batch_id={batch_id}"))

    def read(self, before: int | None = None, after: int = -1) -> DataFrame:
        """Rows of the batches between ``after`` and ``before``, with their ``batch_id``."""
        chosen = [n for n in self.batches() if n > after and (before is None or n < before)]
        schema = f"{self.schema}, batch_id int"
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.path)
                .parquet(*[f"{self.path}/batch_id={n}" for n in chosen]))


class KeyedTable:
    """One current row per key; a batch writes the rows it changes.

    Every ``FULL_EVERY`` batches all current rows are written together, and
    reading starts from there, so its cost does not grow with the stream's age.
    """

    FULL_EVERY = 50

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.key = list(key)
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.full = BatchTable(spark, f"{path}/full", schema)

    def current(self, before: int | None = None) -> DataFrame:
        base = max((n for n in self.full.batches() if before is None or n < before), default=-1)
        rows = self.changes.read(before, after=base)
        if base >= 0:
            rows = rows.unionByName(self.full.read(before=base + 1, after=base - 1))
        values = [c for c in rows.columns if c not in self.key and c != "batch_id"]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        return newest.select(*self.key, *[F.col(f"v.{c}").alias(c) for c in values])

    def put(self, changed: DataFrame, batch_id: int) -> None:
        self.changes.write(changed, batch_id)
        if batch_id % self.FULL_EVERY == self.FULL_EVERY - 1:
            self.full.write(self.current(batch_id + 1), batch_id)

    def merge(self, deltas: DataFrame, batch_id: int, **merged) -> None:
        """Combine ``deltas`` with the current rows of their keys by the aggregates ``merged``."""
        both = self.current(batch_id).withColumn("_new", F.lit(False)).unionByName(
            deltas.withColumn("_new", F.lit(True)))
        rows = both.groupBy(*self.key).agg(F.max("_new").alias("_new"), *[c.alias(n) for n, c in merged.items()])
        self.put(rows.where("_new").drop("_new"), batch_id)
