"""Batch jobs that write tables: measurements, rejects, configurations.

Writes are idempotent. Measurements are partitioned by UTC day of ``ts``
and written with dynamic partition overwrite, so a rerun replaces exactly
the days it writes. Keyed tables that grow over time (the configuration
catalogue, merged measurement tables) are merged by key: only rows whose
key is absent are appended, so reloading the same frames adds nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.operators.configs import channel_names, pmu_configs
from gridframes.plans.analytics import utc_date
from gridframes.plans.materialize import shared_folder
from gridframes.plans.pipeline import Decoded

MEASUREMENT_KEY = ["source_id", "pos", "pmu_pos"]
CATALOG_KEY = ["source_id", "config_pos", "pmu_pos"]


def table_folder(spark: SparkSession, name: str, source: str) -> str:
    """A folder for a job's tables, distinct per input location.

    It lies in the configured shared folder itself, and the location is fully
    qualified, so that a later session finds the same tables."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(full.encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/gridframes-tables/{name}-{tag}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_by_day(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write rows partitioned by UTC day of ``ts``; rewritten days are replaced."""
    (df.withColumn("day", utc_date(F.col("ts")))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("day").format(fmt).save(path))


def read_by_day(df: DataFrame, path: str) -> DataFrame:
    """What ``write_by_day`` wrote of ``df``; the declared schema also covers a table without rows."""
    schema = df.withColumn("day", utc_date(F.col("ts"))).schema
    return df.sparkSession.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def merge_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                   partition_by: str | None = None) -> None:
    """Append the rows whose key is not yet in the table at ``path``.

    With ``partition_by``, only the partitions the new rows fall in are read
    to find existing keys (the rows' partition values are few: days).
    """
    loaded, rows = rows, rows.dropDuplicates(key)
    if exists(spark, path):
        # The declared schema also reads a table to which no row has been written yet.
        present = spark.read.schema(rows.schema).parquet(path)
        if partition_by:
            # Read off the rows as loaded: their days need no shuffle of whole rows.
            values = [r[0] for r in loaded.select(partition_by).distinct().collect()]
            known = [v for v in values if v is not None]
            wanted = F.col(partition_by).isin(known) if known else F.lit(False)
            if len(known) < len(values):
                wanted = wanted | F.col(partition_by).isNull()
            present = present.where(wanted)
        rows = rows.join(present.select(*key).distinct(), key, "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_decoded(decoded: Decoded, folder: str) -> DataFrame:
    """Write rejects, configuration tables and measurements; return the
    measurements read back from their table."""
    write_table(decoded.rejects, f"{folder}/rejects")
    write_table(decoded.configs.drop("pmus"), f"{folder}/configs")
    write_table(pmu_configs(decoded.configs), f"{folder}/pmu_configs")
    write_table(channel_names(decoded.configs), f"{folder}/channels")
    write_by_day(decoded.measurements, f"{folder}/measurements")
    return read_by_day(decoded.measurements, f"{folder}/measurements")


def frames_from_configs(configs: DataFrame) -> DataFrame:
    """Configuration frames as raw frame rows, for replaying them."""
    return configs.select("source_id", "pos", "frame",
                          F.lit(None).cast("timestamp").alias("received_at"))


def replay_rows(rejects: DataFrame) -> DataFrame:
    """Data frames that had no configuration, or none that fits, as raw rows."""
    return rejects.where(F.col("reason").isin("no_config", "layout_mismatch")).select(
        "source_id", "pos", "frame", F.lit(None).cast("timestamp").alias("received_at"))

