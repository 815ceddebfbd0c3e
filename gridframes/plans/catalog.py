"""The configuration catalogue and its history, kept up to date load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.operators.configs import channel_names, decode_configs, pmu_configs
from gridframes.operators.frames import annotate
from gridframes.plans import analytics as A
from gridframes.plans import jobs as J
from gridframes.plans.pipeline import config2_rows
from gridframes.plans.state import KeyedTable
from gridframes.sources.captures import dedup_frames

CONFIGS = (
    "source_id string, pos long, framesize int, idcode int, soc long, fraction int, time_quality int, time_base int, "
    "num_pmu int, data_rate int, frame binary, pmus array<struct<pmu_pos:int,block_offset:int,station:string,pmu_id:int,"
    "format:int,phnmr:int,annmr:int,dgnmr:int,fnom_word:int,fnom_hz:int,cfgcnt:int,data_size:int,data_offset:int>>, "
    "data_frame_size int")


class ConfigCatalog:
    """Valid Config-2 frames by (source_id, pos), from loads in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = KeyedTable(spark, f"{folder}/config_frames", f"{CONFIGS}, valid boolean", ["source_id", "pos"])

    def load(self, batch: DataFrame, loaded: DataFrame) -> None:
        """Take in the frame rows of ``batch``; ``loaded`` holds all rows taken in so far, these included.

        Copies of one frame may differ, and the smallest counts. So each key of the batch
        that has a Config-2 copy anywhere is judged again on all its copies.
        """
        keys = batch.select("source_id", "pos").distinct()
        touched = config2_rows(loaded).select("source_id", "pos").distinct().join(keys, ["source_id", "pos"], "left_semi")
        copies = dedup_frames(loaded.join(touched, ["source_id", "pos"], "left_semi"))
        valid = decode_configs(annotate(copies)).withColumn("valid", F.lit(True))
        rows = touched.join(valid, ["source_id", "pos"], "left").withColumn("valid", F.coalesce("valid", F.lit(False)))
        self.table.put(rows, max(self.table.changes.batches(), default=-1) + 1)

    def publish(self) -> DataFrame:
        """Write the tables of configurations, their PMUs and their channels; return the PMUs."""
        configs = self.table.current().where("valid").drop("valid")
        J.write_table(configs.drop("pmus"), f"{self.folder}/configs")
        J.write_table(channel_names(configs), f"{self.folder}/channels")
        pmus = pmu_configs(configs)
        J.write_table(pmus, f"{self.folder}/pmu_configs")
        return self.spark.read.schema(pmus.schema).parquet(f"{self.folder}/pmu_configs")


class ConfigHistory:
    """Versions of each PMU's configuration; a merge writes only those that changed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/history",
                                "source_id string, pmu_id int, valid_from_pos long, valid_to_pos long, is_current boolean, "
                                "configs long, station string, format int, phnmr int, annmr int, dgnmr int, fnom_hz int, "
                                "cfgcnt int, holds boolean", ["source_id", "pmu_id", "valid_from_pos"])

    def merge(self, pmus: DataFrame) -> None:
        """Close versions that ended, insert new ones, and withdraw those that a late configuration did away with."""
        new = A.pmu_config_history(pmus).withColumn("holds", F.lit(True))
        old = self.table.current().where("holds")
        gone = old.join(new.select(*self.table.key), self.table.key, "left_anti").withColumn("holds", F.lit(False))
        changed = new.exceptAll(old.select(*new.columns)).unionByName(gone)
        self.table.put(changed, max(self.table.changes.batches(), default=-1) + 1)

    def versions(self) -> DataFrame:
        return self.table.current().where("holds").drop("holds")
