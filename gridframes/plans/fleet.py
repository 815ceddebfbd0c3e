"""Reports that compare devices: availability, power flows, coherence, separations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframes.functions import binary as B
from gridframes.operators.measurements import decode_status
from gridframes.plans.analytics import MINUTE, SECOND, finite, floor_time, utc_date, zone_of
from gridframes.plans.materialize import materialize
from gridframes.plans.sequences import time_bucket, with_previous, with_running_count

PMU = ["source_id", "pmu_id"]

#: Frequencies closer than this (Hz) count as equal.
SAME_HZ = 1e-9


def rates(configs: DataFrame) -> DataFrame:
    """Reporting rate of every configuration."""
    return configs.select("source_id", F.col("pos").alias("config_pos"), "data_rate")


def pmu_availability_daily(measurements: DataFrame, configs: DataFrame) -> DataFrame:
    """Readings received, usable and expected per PMU and day, silent days included."""
    status = decode_status(measurements.where("ts is not null").join(rates(configs), ["source_id", "config_pos"]),
                           "pmu_id", "ts", "data_rate")
    usable = (F.col("error_code") == 0) & ~F.col("sync_lost")
    instants = status.groupBy(*PMU, "ts").agg(F.max(usable).alias("usable"), F.max(F.struct("pos", "data_rate")).alias("last"))
    days = instants.groupBy(*PMU, utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if("usable").alias("usable"),
        F.max_by("last.data_rate", F.struct("ts", "last.pos")).alias("data_rate"))
    # A reported day stands for itself and for the silent days up to the next one.
    following = F.lead("day").over(Window.partitionBy(*PMU).orderBy("day"))
    days = days.withColumn("until", F.coalesce(F.date_sub(following, 1), "day"))
    filled = days.withColumn("at", F.explode(F.sequence("day", "until")))
    own, rate = F.col("at") == F.col("day"), F.col("data_rate")
    expected = F.when(rate > 0, 86400.0 * rate).when(rate < 0, 86400.0 / -rate)
    return filled.select(*PMU, F.col("at").alias("day"), F.when(own, F.col("received")).otherwise(0).alias("received"),
                         F.when(own, F.col("usable")).otherwise(0).alias("usable"), expected.alias("expected")).withColumn(
        "availability", F.col("usable") / F.col("expected"))


def power_flow_minute(eu: DataFrame) -> DataFrame:
    """Active and reactive power per current channel and minute.

    The k-th current of a PMU goes with its k-th voltage, or with the last one.
    """
    polar = B.bit(F.col("format"), 0)

    def channel(phasor: Column, i: Column) -> Column:
        a, b = phasor["a"], phasor["b"]
        return F.struct((i + 1).alias("channel_pos"), F.get("ph_unit", i).alias("unit"), F.get("ph_name", i).alias("name"),
                        F.when(polar, a * F.cos(b)).otherwise(a).alias("re"), F.when(polar, a * F.sin(b)).otherwise(b).alias("im"))

    rows = eu.where("ts is not null").select(*PMU, "pmu_pos", "config_pos", "ts", F.transform("eu_phasors", channel).alias("c"))
    rows = rows.withColumn("v", F.filter("c", lambda c: c["unit"] == "V")).withColumn("i", F.filter("c", lambda c: c["unit"] == "I"))
    rows = rows.where(F.size("v") > 0).select(*PMU, "pmu_pos", "config_pos", "ts", "v", F.posexplode("i").alias("k", "i"))
    v, i = F.get("v", F.least("k", F.size("v") - 1)), F.col("i")
    rows = rows.withColumn("v", v)
    v = F.col("v")
    power = rows.withColumn("p", v["re"] * i["re"] + v["im"] * i["im"]).withColumn("q", v["im"] * i["re"] - v["re"] * i["im"])
    return (power.where(finite(F.col("p")) & finite(F.col("q")))
            .groupBy(*PMU, F.col("i.channel_pos").alias("channel_pos"), floor_time(F.col("ts"), MINUTE).alias("minute")).agg(
        F.max_by("i.name", F.struct("config_pos", "pmu_pos")).alias("name"), F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_w"), F.min("p").alias("min_w"), F.max("p").alias("max_w"), F.avg("q").alias("mean_var")))


def coherent_groups_by_reference(eu: DataFrame, least: float = 0.9, least_minutes: int = 10) -> DataFrame:
    """Correlation of each PMU's minute series with the median series of its zone."""
    readings = eu.where(finite(F.col("freq_hz")) & F.col("ts").isNotNull())
    series = materialize(readings.groupBy(*PMU, floor_time(F.col("ts"), MINUTE).alias("minute")).agg(
        F.avg(F.col("freq_hz") - F.col("fnom_hz")).alias("x")).withColumn("zone", zone_of(F.col("source_id"))))
    zones = series.groupBy("zone", "minute").agg(F.median("x").alias("y"), F.count(F.lit(1)).alias("pmus"))
    shared = F.col("pmus") > 1
    x, y = F.when(shared, F.col("x")), F.when(shared, F.col("y"))
    varies = lambda c: F.max(c) - F.min(c) >= SAME_HZ
    found = series.join(zones, ["zone", "minute"]).groupBy(*PMU, "zone").agg(
        F.count_if(shared).alias("minutes"), F.corr(x, y).alias("r"), (varies(x) & varies(y)).alias("varies"))
    correlation = F.when((F.col("minutes") >= least_minutes) & F.col("varies"), F.col("r"))
    return found.select(*PMU, "zone", "minutes", correlation.alias("correlation"),
                        F.coalesce(correlation >= least, F.lit(False)).alias("coherent"))


def grid_separations(eu: DataFrame, limit: float = 0.05) -> DataFrame:
    """Runs of seconds in which the zones of one system differ by more than ``limit`` Hz."""
    readings = eu.where(finite(F.col("freq_hz")) & F.col("ts").isNotNull())
    second = F.floor(F.unix_micros("ts") / SECOND).alias("s")
    pmus = readings.groupBy("fnom_hz", *PMU, second).agg(F.avg("freq_hz").alias("x"))
    zones = pmus.groupBy("fnom_hz", "s", zone_of(F.col("source_id")).alias("zone")).agg(F.median("x").alias("x"))
    seconds = zones.groupBy("fnom_hz", "s").agg(
        F.max("x").alias("high"), F.min("x").alias("low"), F.collect_list(F.struct("zone", "x")).alias("zones"))
    name = lambda near: F.array_min(F.filter("zones", near)["zone"])
    spread = F.col("high") - F.col("low")
    # One row per second and system from here on.
    apart = materialize(seconds.where(spread - limit >= SAME_HZ).select(
        "fnom_hz", "s", spread.alias("spread"), name(lambda z: z["x"] > F.col("high") - SAME_HZ).alias("high_zone"),
        name(lambda z: z["x"] < F.col("low") + SAME_HZ).alias("low_zone")))
    hour = F.floor(F.col("s") / 3600)
    begins = with_previous(apart, ["fnom_hz"], ["s"], ["s"], hour).withColumn(
        "begins", ~F.coalesce(F.col("prev_s") == F.col("s") - 1, F.lit(False)))
    runs = with_running_count(begins, ["fnom_hz"], ["s"], "begins", hour, "run")
    widest = runs.groupBy("fnom_hz", "run").agg(
        F.min("s").alias("start"), F.max("s").alias("end"), F.count(F.lit(1)).alias("seconds"), F.max("spread").alias("max_spread"))
    at = runs.join(widest, ["fnom_hz", "run"]).where(F.col("spread") > F.col("max_spread") - SAME_HZ)
    return at.groupBy("fnom_hz", "start", "end", "seconds", "max_spread").agg(
        F.min(F.struct("s", "high_zone", "low_zone")).alias("z")).select(
        "fnom_hz", F.timestamp_seconds("start").alias("start_second"), F.timestamp_seconds("end").alias("end_second"),
        "seconds", "max_spread", "z.high_zone", "z.low_zone")


def common_rate_series(eu: DataFrame, configs: DataFrame, step_micros: int = 100_000) -> DataFrame:
    """Frequency of every PMU on one grid of instants, on straight lines between its readings.

    Gaps of more than one and a half reporting intervals stay empty.
    """
    readings = eu.where(finite(F.col("freq_hz")) & F.col("ts").isNotNull()).join(rates(configs), ["source_id", "config_pos"])
    series = materialize(readings.groupBy(*PMU, "ts").agg(
        F.avg("freq_hz").alias("hz"), F.max_by("data_rate", F.struct("pos", "pmu_pos")).alias("rate"))
        .withColumn("at", F.unix_micros("ts")))
    before = with_previous(series, PMU, ["at"], ["at", "hz"], time_bucket(F.col("ts")))
    rate, at, step = F.col("rate"), F.col("at"), F.lit(step_micros)
    interval = F.when(rate > 0, 1.0 / rate).when(rate < 0, -rate.cast("double"))
    joined = F.coalesce((at - F.col("prev_at")) / 1e6 <= 1.5 * interval, F.lit(False))
    on_grid = at - F.pmod(at, step)
    # Instants after the reading before, up to and with this one; only this one after a gap.
    first = F.when(joined, F.col("prev_at") - F.pmod("prev_at", step) + step).otherwise(
        F.when(on_grid == at, at))
    instants = F.when(first <= on_grid, F.sequence(first, on_grid, step))
    rows = before.withColumn("g", F.explode(instants))
    share = (F.col("g") - F.col("prev_at")) / (at - F.col("prev_at"))
    own = F.col("g") == at
    value = F.when(own, F.col("hz")).otherwise(F.col("prev_hz") + (F.col("hz") - F.col("prev_hz")) * share)
    return rows.select(*PMU, F.timestamp_micros("g").alias("ts"), value.alias("freq_hz"), own.alias("measured"))
