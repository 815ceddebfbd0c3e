"""Grid disturbances: when the frequency of many devices leaves its band together.

Episodes of single PMUs are merged into system-wide events; readings are then
matched to events by minute, so that no reading is compared with events far away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframes.plans.analytics import MINUTE, SECOND, excursion_episodes, finite, seconds_between
from gridframes.plans.materialize import materialize
from gridframes.plans.sequences import time_bucket, with_earlier_max, with_running_count

#: Episodes at most so many seconds apart belong to one disturbance.
APART_S = 10


def merge_spans(spans: DataFrame, keys: list[str], apart_s: float, order: list[str]) -> DataFrame:
    """Number the groups of spans [start_ts, end_ts] that overlap or lie close, as ``group``.

    A span begins a group if it starts later than the latest end so far. That end is
    carried from one slice of time to the next, so a key's spans are spread over tasks.
    """
    bucket = time_bucket(F.col("start_ts"))
    order = ["start_ts", "end_ts", *order]
    seen = with_earlier_max(spans, keys, order, "end_ts", bucket, "_latest")
    apart = F.unix_micros("start_ts") - F.unix_micros("_latest") > apart_s * SECOND
    begins = seen.withColumn("_begins", F.col("_latest").isNull() | apart)
    return with_running_count(begins, keys, order, "_begins", bucket, "group").drop("_begins", "_latest")


def disturbance_catalog(eu: DataFrame, band: float = 0.1) -> DataFrame:
    """One row per disturbance: its span, extent, depth and the PMU that left the band first."""
    return catalog_of(excursion_episodes(eu, band))


def catalog_of(episodes: DataFrame) -> DataFrame:
    grouped = merge_spans(materialize(episodes), ["fnom_hz"], APART_S, ["source_id", "pmu_id"])
    deepest = lambda c: F.max_by(c, F.struct(F.abs(c), F.col(c)))
    # Per PMU and per source first, so that distinct counts need no sets.
    per_pmu = grouped.groupBy("fnom_hz", "group", "source_id", "pmu_id").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.count(F.lit(1)).alias("episodes"),
        deepest("worst_deviation").alias("worst_deviation"))
    per_source = per_pmu.groupBy("fnom_hz", "group", "source_id").agg(
        F.min(F.struct("start_ts", "source_id", "pmu_id")).alias("first"), F.max("end_ts").alias("end_ts"),
        F.sum("episodes").alias("episodes"), F.count(F.lit(1)).alias("pmus"),
        deepest("worst_deviation").alias("worst_deviation"))
    return per_source.groupBy("fnom_hz", "group").agg(
        F.min("first").alias("first"), F.max("end_ts").alias("end_ts"), F.sum("episodes").alias("episodes"),
        F.sum("pmus").alias("pmus"), F.count(F.lit(1)).alias("sources"),
        deepest("worst_deviation").alias("worst_deviation")).select(
        "fnom_hz", F.col("first.start_ts").alias("start_ts"), "end_ts", "episodes", "pmus", "sources", "worst_deviation",
        F.col("first.source_id").alias("first_source"), F.col("first.pmu_id").alias("first_pmu"))


def readings_near(readings: DataFrame, disturbances: DataFrame, since: Column, until: Column) -> DataFrame:
    """Readings with each disturbance of their system whose span [since, until] holds them.

    Adds ``start_ts`` and ``offset_s``. Both sides meet on the minute; the disturbances
    are the small side.
    """
    minute = lambda micros: F.floor(micros / MINUTE)
    spans = disturbances.select("fnom_hz", "start_ts", since.alias("_since"), until.alias("_until"))
    spans = spans.withColumn("_minute", F.explode(F.sequence(minute(F.col("_since")), minute(F.col("_until")))))
    at = F.unix_micros("ts")
    matched = readings.where("ts is not null").withColumn("_minute", minute(at)).join(spans, ["fnom_hz", "_minute"])
    return matched.where(at.between(F.col("_since"), F.col("_until"))).withColumn(
        "offset_s", seconds_between(F.col("ts"), F.col("start_ts"))).drop("_minute", "_since", "_until")


def disturbance_records(eu: DataFrame, disturbances: DataFrame, margin_s: int = 5) -> DataFrame:
    """Readings of every PMU from ``margin_s`` seconds before each disturbance to as long after it."""
    near = readings_near(eu.select("fnom_hz", "source_id", "pos", "pmu_pos", "pmu_id", "ts", "freq_hz", "rocof"), disturbances,
                         F.unix_micros("start_ts") - margin_s * SECOND, F.unix_micros("end_ts") + margin_s * SECOND)
    return near.select("fnom_hz", "start_ts", "source_id", "pos", "pmu_pos", "pmu_id", "ts", "offset_s", "freq_hz", "rocof")


def frequency_response(eu: DataFrame, disturbances: DataFrame) -> DataFrame:
    """Each PMU's frequency before a disturbance (16 to 2 s), at its extreme (within 20 s)
    and after the first recovery (20 to 52 s)."""
    readings = eu.where(finite(F.col("freq_hz"))).select("fnom_hz", "source_id", "pos", "pmu_pos", "pmu_id", "ts", "freq_hz")
    start = F.unix_micros("start_ts")
    near = readings_near(readings, disturbances, start - 16 * SECOND, start + 52 * SECOND)
    s = F.col("offset_s")
    furthest = F.struct(-F.abs(F.col("freq_hz") - F.col("fnom_hz")), "ts", "pos", "pmu_pos", "freq_hz", "offset_s")
    return near.groupBy("fnom_hz", "start_ts", "source_id", "pmu_id").agg(
        F.avg(F.when(s <= -2, F.col("freq_hz"))).alias("before_hz"),
        F.min(F.when(s.between(0, 20), furthest)).alias("_extreme"),
        F.avg(F.when(s >= 20, F.col("freq_hz"))).alias("after_hz")).select(
        "fnom_hz", "start_ts", "source_id", "pmu_id", "before_hz", F.col("_extreme.freq_hz").alias("extreme_hz"),
        F.col("_extreme.offset_s").alias("extreme_after_s"), "after_hz")
