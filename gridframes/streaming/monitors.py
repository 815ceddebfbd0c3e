"""Tables that follow the frame stream: windows, health, alarms, configurations.

Each monitor merges what a micro-batch brought into a small keyed table, so its
work depends on the batch and on open state, not on how long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframes.operators.frames import MIN_FRAME
from gridframes.operators.measurements import decode_status, unlocked_time
from gridframes.plans import analytics as A
from gridframes.streaming.frames import Step
from gridframes.plans.materialize import Workspace
from gridframes.plans.state import BatchTable, KeyedTable


def arrived_after(ts: Column, received_at: Column) -> Column:
    """``ts`` unless the device's clock runs ahead of the frame's arrival by over an hour."""
    return F.when(F.unix_micros(ts) <= F.unix_micros(received_at) + A.HOUR, ts)


@dataclass
class Windows:
    """What a windowed monitor counts.

    ``rows`` gives the rows to count: the keys, ``at`` (the time that places them) and
    one column for each aggregate in ``merge``; merging merged rows again must give the
    same. ``finish`` turns closed rows (keys, ``window_start``, aggregates) into the report.
    """

    keys: str
    values: str
    merge: dict[str, Callable[[str], Column]]
    micros: int
    delay_micros: int
    rows: Callable[[Step], DataFrame]
    clock: Callable[[DataFrame], Column]
    finish: Callable[[DataFrame], DataFrame]


class WindowMonitor:
    """Windows closed once, when the watermark passes their end.

    The watermark is the newest time seen so far less the delay; rows of windows it has
    passed are late and left out. Clocks ahead of their arrival don't move it. Open
    windows are kept whole from batch to batch. ``report`` adds those still open, with
    what they hold so far, without closing them: a stream that goes on later still
    reports every window once.
    """

    def __init__(self, spark: SparkSession, folder: str, windows: Windows):
        self.windows = windows
        schema = f"{windows.keys}, window_start timestamp, {windows.values}"
        self.open = BatchTable(spark, f"{folder}/open", schema)
        self.closed = BatchTable(spark, f"{folder}/closed", schema)
        self.marks = BatchTable(spark, f"{folder}/watermarks", "mark long")

    def update(self, step: Step) -> None:
        w, n = self.windows, step.batch_id
        rows = w.rows(step).where("at is not null")
        past = self.marks.read(before=n).agg(F.max("mark")).first()[0]
        newest = step.decoded.valid_data.agg(F.max(F.unix_micros(w.clock(step.decoded.valid_data)))).first()[0]
        marks = [m for m in (past, newest and newest - w.delay_micros) if m is not None]
        mark = max(marks, default=None)

        ends = F.unix_micros("window_start") + w.micros
        fresh = rows.withColumn("window_start", A.floor_time(F.col("at"), w.micros)).drop("at")
        if past is not None:
            fresh = fresh.where(ends > past)
        earlier = self.open.read(before=n, after=n - 2).drop("batch_id")
        keys = [c for c in earlier.columns if c not in w.merge]
        work = Workspace(step.decoded.frames.sparkSession, "windows")
        merged = work.keep(earlier.unionByName(fresh).groupBy(*keys).agg(*[f(c).alias(c) for c, f in w.merge.items()]))
        over = F.lit(False) if mark is None else ends <= mark
        self.closed.write(merged.where(over), n)
        self.open.write(merged.where(~over), n)
        work.drop(merged)
        self.marks.write(step.decoded.frames.sparkSession.createDataFrame([(mark,)], "mark long"), n)

    def report(self) -> DataFrame:
        last = max(self.open.batches(), default=0)
        return self.windows.finish(self.closed.read().unionByName(self.open.read(after=last - 1)).drop("batch_id"))


def _data_times(step: Step) -> DataFrame:
    """Times of valid data frames with readings; a frame without any PMU is of the smallest size."""
    return A.valid_data_times(step.decoded.valid_data.where(F.col("cfg.data_frame_size") > MIN_FRAME))


def _device_clock(frames: DataFrame) -> Column:
    from gridframes.operators.binding import event_time
    return arrived_after(event_time(F.col("soc"), F.col("fraction"), F.col("cfg.time_base")), F.col("received_at"))


def frame_count_windows(delay_s: int = 600) -> Windows:
    """Data frames per source and second of event time."""
    end = F.timestamp_micros(F.unix_micros("window_start") + A.SECOND)
    return Windows(
        "source_id string", "n long", {"n": F.sum}, A.SECOND, delay_s * A.SECOND,
        lambda step: _data_times(step).select("source_id", F.col("ts").alias("at"), F.lit(1).cast("long").alias("n")),
        _device_clock, lambda rows: rows.select("source_id", "window_start", end.alias("window_end"), "n"))


def latency_windows(delay_s: int = 600, late_after: float = 2.0) -> Windows:
    """Delivery delay per source and minute of arrival."""
    delay = A.seconds_between(F.col("received_at"), F.col("ts"))
    return Windows(
        "source_id string", "frames long, max_latency_s double, late_frames long",
        {"frames": F.sum, "max_latency_s": F.max, "late_frames": F.sum}, A.MINUTE, delay_s * A.SECOND,
        lambda step: A.valid_data_times(step.decoded.frames).select(
            "source_id", F.col("received_at").alias("at"), F.lit(1).cast("long").alias("frames"),
            delay.alias("max_latency_s"), (delay > late_after).cast("long").alias("late_frames")),
        lambda frames: F.col("received_at"),
        lambda rows: rows.withColumnRenamed("window_start", "minute"))


def fleet_windows(delay_s: int = 30) -> Windows:
    """Frequency per nominal system and second; open seconds are kept per PMU."""
    def finish(rows: DataFrame) -> DataFrame:
        return rows.groupBy("fnom_hz", F.col("window_start").alias("second")).agg(
            F.sum("n").alias("readings"), F.countDistinct("source_id").alias("sources"), F.count(F.lit(1)).alias("pmus"),
            (F.sum("total") / F.sum("n")).alias("mean_hz"), F.min("low").alias("min_hz"), F.max("high").alias("max_hz"))

    hz = F.col("freq_hz")
    return Windows(
        "fnom_hz int, source_id string, pmu_id int", "n long, total double, low double, high double",
        {"n": F.sum, "total": F.sum, "low": F.min, "high": F.max}, A.SECOND, delay_s * A.SECOND,
        lambda step: step.readings.where(A.finite(hz)).select(
            "fnom_hz", "source_id", "pmu_id", F.col("ts").alias("at"), F.lit(1).cast("long").alias("n"),
            hz.alias("total"), hz.alias("low"), hz.alias("high")),
        _device_clock, finish)


class FrequencyAlarms:
    """Readings outside a band around nominal, each reported in the batch that brings it."""

    def __init__(self, spark: SparkSession, folder: str, band_hz: float = 0.1):
        self.band_hz = band_hz
        self.table = BatchTable(spark, f"{folder}/alarms", "source_id string, pos long, pmu_pos int, pmu_id int, "
                                "ts timestamp, freq_hz double, deviation double")

    def update(self, step: Step) -> None:
        deviation = F.col("freq_hz") - F.col("fnom_hz")
        alarms = step.readings.where(A.finite(F.col("freq_hz")) & (F.abs(deviation) > self.band_hz))
        self.table.write(alarms.select("source_id", "pos", "pmu_pos", "pmu_id", "ts", "freq_hz",
                                       deviation.alias("deviation")), step.batch_id)

    def report(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class CurrentConfigs:
    """The configuration furthest along each device's stream, and how many it has sent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/current_configs", "source_id string, idcode int, "
                                "config struct<config_pos:long,num_pmu:int,data_rate:int,time_base:int>, updates long",
                                ["source_id", "idcode"])

    def update(self, step: Step) -> None:
        config = F.struct(F.col("pos").alias("config_pos"), "num_pmu", "data_rate", "time_base")
        new = step.configs.select("source_id", "idcode", config.alias("config"), F.lit(1).cast("long").alias("updates"))
        self.table.merge(new, step.batch_id, config=F.max_by("config", "config.config_pos"), updates=F.sum("updates"))

    def report(self) -> DataFrame:
        return self.table.current().select("source_id", "idcode", "config.*", "updates")


HEALTH = ["frames", "valid_frames", "rejected_frames", "data_frames", "redelivered_rows"]


class SourceHealth:
    """Frames received, valid, rejected and delivered again per source and hour of arrival."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/health", "source_id string, hour timestamp, "
                                + ", ".join(f"{c} long" for c in HEALTH), ["source_id", "hour"])

    def update(self, step: Step) -> None:
        # A frame counts in the hour of its first arrival: it leaves the hour it had and enters the one it has now.
        now = F.least("received_at", "old_received_at")
        moves = F.explode(F.array(
            F.struct(F.lit(-1).alias("sign"), F.col("old_received_at").alias("at"), F.col("old_copies").alias("total")),
            F.struct(F.lit(1).alias("sign"), now.alias("at"), (F.col("old_copies") + F.col("copies")).alias("total"))))
        moved = step.again.select("source_id", "valid", "data", moves.alias("m"))
        count = lambda flag: F.sum(F.when(flag, F.col("m.sign")).otherwise(0).cast("long"))
        moved = moved.groupBy("source_id", A.floor_time(F.col("m.at"), A.HOUR).alias("hour")).agg(
            count(F.lit(True)).alias("frames"), count(F.col("valid")).alias("valid_frames"),
            count(~F.col("valid")).alias("rejected_frames"), count(F.col("data")).alias("data_frames"),
            F.sum(F.col("m.sign") * (F.col("m.total") - 1)).alias("redelivered_rows"))
        new = A.source_health_hourly(step.decoded.frames)
        self.table.merge(new.unionByName(moved), step.batch_id, **{c: F.sum(c) for c in HEALTH})

    def report(self) -> DataFrame:
        return self.table.current().where("frames > 0")


READING = "struct<ts:timestamp,pos:long,pmu_pos:int,sync_lost:boolean,unlocked_time:int>"


class SyncLoss:
    """Readings at which a PMU starts to report that it lost time synchronization.

    Kept per PMU and hour: the first and the last reading, and the starts in between.
    A batch works out again the hours in which it has readings, so a late reading
    corrects them. Whether an hour begins with a start follows from the hour before.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/sync_hours", "source_id string, pmu_id int, hour long, "
                                f"first {READING}, last {READING}, starts array<{READING}>", ["source_id", "pmu_id", "hour"])

    def update(self, step: Step) -> None:
        def readings(measurements: DataFrame) -> DataFrame:
            rows = decode_status(measurements.where("ts is not null").withColumn("unlocked_time", unlocked_time(F.col("stat"))),
                                 "unlocked_time", "pmu_id", "ts")
            return rows.select("source_id", "pmu_id", F.floor(F.unix_micros("ts") / A.HOUR).alias("hour"),
                               F.struct("ts", "pos", "pmu_pos", "sync_lost", "unlocked_time").alias("r"))

        new = readings(step.measurements)
        touched = new.select("source_id", "pmu_id", "hour").distinct()
        days = [r[0] for r in new.select(A.utc_date(F.col("r.ts"))).distinct().collect()]
        past = readings(step.measured.read(before=step.batch_id).where(F.col("day").isin(days)))
        rows = new.unionByName(past.join(touched, ["source_id", "pmu_id", "hour"], "left_semi"))
        order = Window.partitionBy("source_id", "pmu_id", "hour").orderBy("r")
        start = F.col("r.sync_lost") & ~F.lag("r.sync_lost").over(order)
        hours = rows.withColumn("start", start).groupBy("source_id", "pmu_id", "hour").agg(
            F.min("r").alias("first"), F.max("r").alias("last"), F.collect_list(F.when(F.col("start"), F.col("r"))).alias("starts"))
        self.table.put(hours, step.batch_id)

    def report(self) -> DataFrame:
        before = F.lag("last.sync_lost").over(Window.partitionBy("source_id", "pmu_id").orderBy("hour"))
        first = F.when(F.col("first.sync_lost") & ~F.coalesce(before, F.lit(False)), F.array("first")).otherwise(F.array())
        starts = self.table.current().withColumn("at_start", first)
        return starts.select("source_id", "pmu_id", F.explode(F.concat("at_start", "starts")).alias("r")).select(
            "source_id", "pmu_id", "r.ts", "r.pos", "r.unlocked_time")
