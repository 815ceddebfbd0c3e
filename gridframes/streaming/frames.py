"""Structured Streaming over frame rows: validate, bind and decode as frames arrive.

``FrameStreamJob`` reads ``pmu_frames`` as a stream (one-second trigger,
checkpointed). Every micro-batch keeps the frames it brings for the first time,
checks them, binds each to the latest configuration behind it that arrived no
later than the frame itself, and decodes them. A frame is judged once, when it
arrives; its copies in later batches change nothing but delivery counts.

Measurements, rejects, configurations and the keys seen are written per batch
(``state``). Monitors get each batch's frames and keep tables of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.operators import units as U
from gridframes.operators.binding import bind_by_arrival
from gridframes.operators.configs import decode_configs, pmu_configs
from gridframes.operators.frames import annotate
from gridframes.plans import analytics as A
from gridframes.plans.catalog import CONFIGS
from gridframes.plans.materialize import Workspace
from gridframes.plans.pipeline import Decoded, config2_rows, final_reason
from gridframes.sources.captures import read_table, with_arrival
from gridframes.plans.state import BatchTable

TRIGGER = "1 second"

#: Days after which a frame delivered again may count as new.
REMEMBER_DAYS = 30

MEASUREMENTS = (
    "source_id string, pos long, config_pos long, framesize int, idcode int, soc long, fraction int, time_quality int, "
    "ts timestamp, pmu_pos int, pmu_id int, format int, stat int, freq double, dfreq double, "
    "phasors array<struct<a:double,b:double>>, analogs array<double>, digitals array<int>, day date")
REJECTS = "source_id string, pos long, reason string, frame binary"
SEEN = "source_id string, pos long, received_at timestamp, copies long, valid boolean, data boolean, day date"


@dataclass
class Step:
    """What one micro-batch brought.

    ``decoded`` holds the new frames, ``measured`` the measurements of all batches, ``configs`` the new valid
    configurations, ``known_configs`` the earlier ones. ``again`` has one row per frame
    delivered before: its copies and arrival now and, prefixed ``old_``, until now.
    """

    batch_id: int
    decoded: Decoded
    known_configs: DataFrame
    configs: DataFrame
    again: DataFrame
    measured: BatchTable

    @cached_property
    def measurements(self) -> DataFrame:
        """The batch's measurements as written, so that monitors need not decode its frames again."""
        return self.measured.read(before=self.batch_id + 1, after=self.batch_id - 1).drop("day", "batch_id")

    @cached_property
    def readings(self) -> DataFrame:
        """Measurements with ``freq_hz`` and ``fnom_hz``."""
        pmus = pmu_configs(self.known_configs.unionByName(self.configs)).select(
            "source_id", "config_pos", "pmu_pos", "fnom_hz")
        return self.measurements.join(pmus, ["source_id", "config_pos", "pmu_pos"]).withColumn(
            "freq_hz", U.frequency_hz(F.col("format"), F.col("freq"), F.col("fnom_hz")))


class Monitor(Protocol):
    """Keeps a table of its own up to date with the stream."""

    def update(self, step: Step) -> None: ...


class FrameStreamJob:
    """Validate and decode a stream of frame rows into tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, monitors: Sequence[Monitor] = ()):
        self.folder, self.monitors = folder, monitors
        self.measurements = BatchTable(spark, f"{folder}/measurements", MEASUREMENTS)
        self.rejects = BatchTable(spark, f"{folder}/rejects", REJECTS)
        self.configs = BatchTable(spark, f"{folder}/configs", f"{CONFIGS}, received_at timestamp")
        self.seen = BatchTable(spark, f"{folder}/seen", SEEN)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        work = Workspace(batch.sparkSession, "frame-stream")
        arrivals = work.keep(batch.groupBy("source_id", "pos").agg(
            F.min("frame").alias("frame"), F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("copies"), F.min("arrived").alias("arrived")))
        # Only days from which copies may still come are read.
        first_day = F.lit(arrivals.agg(F.min(A.utc_date(F.col("received_at")))).first()[0])
        recent = F.col("day").isNull() | first_day.isNull() | (F.col("day") >= F.date_sub(first_day, REMEMBER_DAYS))
        known = work.keep(self.seen.read(before=batch_id).where(recent)
                          .join(arrivals.select("source_id", "pos"), ["source_id", "pos"], "left_semi")
                          .groupBy("source_id", "pos").agg(
            F.min("received_at").alias("old_received_at"), F.sum("copies").alias("old_copies"),
            F.max("valid").alias("valid"), F.max("data").alias("data")))
        new = arrivals.join(known, ["source_id", "pos"], "left_anti")
        again = arrivals.join(known, ["source_id", "pos"])

        configs = decode_configs(annotate(config2_rows(new))).join(
            new.select("source_id", "pos", "received_at", "arrived"), ["source_id", "pos"])
        arrived_configs = work.keep(configs)
        earlier = self.configs.read(before=batch_id).drop("batch_id")
        frames = annotate(new)
        checked = (F.col("frame_type") == "Data") & F.col("reason").isNull()
        # Readings are decoded from the frame, so its words need not be written with it.
        frames = work.keep(final_reason(bind_by_arrival(frames, earlier, arrived_configs, checked)).drop("w"))
        configs = arrived_configs.drop("arrived")
        decoded = Decoded(frames=frames, configs=configs)

        self.measurements.write(decoded.measurements.withColumn("day", A.utc_date(F.col("ts"))), batch_id, "day")
        self.rejects.write(decoded.rejects, batch_id)
        self.configs.write(configs, batch_id)
        step = Step(batch_id, decoded, earlier, configs, again, self.measurements)
        for monitor in self.monitors:
            monitor.update(step)
        valid = F.col("reason").isNull()
        seen = frames.select("source_id", "pos", "received_at", "copies", valid.alias("valid"),
                             (valid & (F.col("frame_type") == "Data")).alias("data"))
        seen = seen.unionByName(again.select("source_id", "pos", "received_at", "copies", "valid", "data"))
        self.seen.write(seen.withColumn("day", A.utc_date(F.col("received_at"))), batch_id, "day")
        work.drop(arrivals, known, arrived_configs, frames)

    def run(self, spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> None:
        stream = with_arrival(read_table(spark, base, "pmu_frames", streaming=True,
                                         max_files_per_trigger=max_files_per_trigger))
        run_to_end(stream, self.process, f"{self.folder}/checkpoint")


def run_to_end(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process`` on the micro-batches of all input that is there, then stop."""
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(processingTime=TRIGGER).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
