"""Fleet analytics over decoded frames, configurations and measurements.

Each function takes DataFrames produced by the pipeline (``Decoded``) and
returns one result DataFrame. Aggregations are plain ``groupBy`` (partial
aggregation before the shuffle); ordered-series logic uses the two-level
helpers in ``sequences`` so one busy device never serializes into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframes.plans.materialize import materialize
from gridframes.plans.sequences import runs, time_bucket, with_previous

MINUTE, SECOND, HOUR, DAY = 60_000_000, 1_000_000, 3_600_000_000, 86_400_000_000

# Byte-offset slice used to order a source's frames in two levels (64 MiB).
POS_BUCKET = 1 << 26


def floor_time(ts: Column, micros: int) -> Column:
    """UTC floor of a timestamp to a whole unit, independent of session zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


# ---------------------------------------------------------------- frame level

def frame_counts(measurements: DataFrame, every_seconds: int = 1) -> DataFrame:
    micros = every_seconds * SECOND
    first = measurements.where((F.col("pmu_pos") == 1) & F.col("ts").isNotNull())
    start = floor_time(F.col("ts"), micros)
    return first.groupBy("source_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n")).select(
        "source_id", "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + micros).alias("window_end"), "n")


def valid_data_times(frames: DataFrame) -> DataFrame:
    """Valid data frames with event time, bound config and arrival time."""
    from gridframes.operators.binding import event_time
    valid = frames.where((F.col("frame_type") == "Data") & F.col("reason").isNull())
    return valid.select(
        "source_id", "pos", "idcode", "received_at", F.col("cfg.config_pos").alias("config_pos"),
        F.col("cfg.data_rate").alias("data_rate"),
        event_time(F.col("soc"), F.col("fraction"), F.col("cfg.time_base")).alias("ts"))


def frame_latency(frames: DataFrame, late_after: float = 2.0) -> DataFrame:
    df = valid_data_times(frames).where(F.col("received_at").isNotNull())
    lat = seconds_between(F.col("received_at"), F.col("ts"))
    return df.withColumn("latency", lat).groupBy(
        "source_id", floor_time(F.col("received_at"), HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum((F.col("latency") > late_after).cast("long")).alias("late_frames"),
        F.max("latency").alias("max_latency_s"),
        F.min("latency").alias("min_latency_s"))


def source_health_hourly(frames: DataFrame) -> DataFrame:
    valid = F.col("reason").isNull()
    return frames.groupBy(
        "source_id", floor_time(F.col("received_at"), HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(valid.cast("long")).alias("valid_frames"),
        F.sum((~valid).cast("long")).alias("rejected_frames"),
        F.sum((valid & (F.col("frame_type") == "Data")).cast("long")).alias("data_frames"),
        F.sum(F.col("copies") - 1).alias("redelivered_rows"))


def reject_reason_counts(frames: DataFrame) -> DataFrame:
    return frames.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("frames"),
        F.countDistinct("source_id").alias("sources"),
        F.sum(F.length("frame").cast("long")).alias("bytes"))


def worst_sources(frames: DataFrame, k: int = 20, min_frames: int = 10) -> DataFrame:
    per_reason = frames.where(F.col("reason").isNotNull()).groupBy("source_id", "reason").agg(
        F.count(F.lit(1)).alias("n"))
    top = per_reason.groupBy("source_id").agg(
        F.min_by("reason", F.struct(-F.col("n"), F.col("reason"))).alias("top_reason"))
    totals = frames.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("rejected"))
    ranked = totals.where(F.col("frames") >= min_frames).withColumn(
        "reject_share", F.col("rejected") / F.col("frames"))
    best = ranked.orderBy(F.desc("reject_share"), F.desc("rejected"), "source_id").limit(k)
    w = Window.orderBy(F.desc("reject_share"), F.desc("rejected"), "source_id")
    return best.join(top, "source_id", "left").select(
        F.row_number().over(w).alias("rank"), "source_id", "frames", "rejected",
        "reject_share", "top_reason")


def frame_gaps(frames: DataFrame) -> DataFrame:
    df = valid_data_times(frames).where(F.col("data_rate") != 0)
    interval = F.when(F.col("data_rate") > 0, 1.0 / F.col("data_rate")).otherwise(
        -F.col("data_rate").cast("double"))
    df = df.withColumn("interval", interval)
    prev = with_previous(df, ["source_id", "config_pos"], ["ts", "pos"], ["ts"],
                         time_bucket(F.col("ts")))
    gap = seconds_between(F.col("ts"), F.col("prev_ts"))
    found = prev.where(F.col("prev_ts").isNotNull() & (gap > 1.5 * F.col("interval")))
    missing = F.floor(gap / F.col("interval") + 0.5) - 1
    return found.select("source_id", "config_pos", F.col("prev_ts").alias("gap_start"),
                        F.col("ts").alias("gap_end"), missing.cast("long").alias("missing"))


def clock_anomalies(frames: DataFrame) -> DataFrame:
    df = valid_data_times(frames)
    prev = with_previous(df, ["source_id"], ["pos"], ["ts"],
                         F.floor(F.col("pos") / POS_BUCKET))
    ahead = F.unix_micros("ts") > F.unix_micros("received_at") + 60 * SECOND
    behind = F.unix_micros("ts") < F.unix_micros("received_at") - DAY
    return prev.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.coalesce(F.col("ts") < F.col("prev_ts"), F.lit(False)).cast("long")).alias("backwards"),
        F.sum(F.coalesce(ahead, F.lit(False)).cast("long")).alias("ahead"),
        F.sum(F.coalesce(behind, F.lit(False)).cast("long")).alias("behind"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))


def source_sessions(frames: DataFrame, configs: DataFrame) -> DataFrame:
    bound = valid_data_times(frames).groupBy("source_id", "config_pos").agg(
        F.count(F.lit(1)).alias("data_frames"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    cfg = configs.select("source_id", F.col("pos").alias("config_pos"), "idcode", "data_rate")
    out = cfg.join(bound, ["source_id", "config_pos"], "left")
    span = seconds_between(F.col("last_ts"), F.col("first_ts"))
    rate = F.col("data_rate")
    return out.select(
        "source_id", "config_pos", "idcode",
        F.coalesce(F.col("data_frames"), F.lit(0)).alias("data_frames"), "first_ts", "last_ts",
        F.when(rate > 0, rate.cast("double")).when(rate < 0, -1.0 / rate).alias("configured_rate"),
        F.when(span > 0, (F.col("data_frames") - 1) / span).alias("observed_rate"))


def sample_frames_per_source(frames: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Exactly ceil(fraction * n) distinct valid data frames per source.

    Each frame gets a seeded pseudo-random key from its own identity; a
    frame is kept when its rank by that key within its source is small
    enough. The rank is two-level (per source and key bucket, then bucket
    counts carried over), so a busy source is ranked in parallel.
    """
    valid = frames.where((F.col("frame_type") == "Data") & F.col("reason").isNull()).select(
        "source_id", "pos", "frame")
    keyed = valid.withColumn("_key", F.xxhash64(F.lit(seed), "source_id", "pos"))
    n = keyed.groupBy("source_id").agg(F.count(F.lit(1)).alias("_n"))
    keyed = keyed.withColumn("_bucket", F.pmod(F.col("_key"), F.lit(1 << 62)).bitwiseAND(255))
    counts = keyed.groupBy("source_id", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("source_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = counts.select("source_id", "_bucket",
                          F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_base"))
    w = Window.partitionBy("source_id", "_bucket").orderBy("_key", "pos")
    ranked = keyed.withColumn("_local", F.row_number().over(w)).join(
        bases, ["source_id", "_bucket"]).join(n, "source_id")
    keep = F.col("_base") + F.col("_local") <= F.ceil(F.col("_n") * F.lit(fraction))
    return ranked.where(keep).select("source_id", "pos", "frame")


# ------------------------------------------------------ configuration level

CHANGE_FIELDS = ["station", "format", "phnmr", "annmr", "dgnmr", "fnom_hz", "cfgcnt"]


def config_changes(pmu_configs: DataFrame) -> DataFrame:
    w = Window.partitionBy("source_id", "pmu_id").orderBy("config_pos")
    df = pmu_configs.select("*", F.lag(F.struct(
        "config_pos", *CHANGE_FIELDS)).over(w).alias("prev"))
    differs = F.lit(False)
    for c in CHANGE_FIELDS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"prev.{c}"))
    layout = F.lit(False)
    for c in ["format", "phnmr", "annmr", "dgnmr"]:
        layout = layout | ~F.col(c).eqNullSafe(F.col(f"prev.{c}"))
    return df.where(F.col("prev").isNotNull() & differs).select(
        "source_id", "pmu_id", "config_pos", F.col("prev.config_pos").alias("prev_config_pos"),
        F.col("prev.cfgcnt").alias("prev_cfgcnt"), "cfgcnt", layout.alias("layout_changed"),
        (~F.col("cfgcnt").eqNullSafe(F.col("prev.cfgcnt"))).alias("counter_advanced"))


def pmu_config_history(pmu_configs: DataFrame) -> DataFrame:
    w = Window.partitionBy("source_id", "pmu_id").orderBy("config_pos")
    df = pmu_configs.select("*", F.lag(F.struct(*CHANGE_FIELDS)).over(w).alias("prev"))
    new_version = F.col("prev").isNull() | ~(F.struct(*CHANGE_FIELDS).eqNullSafe(F.col("prev")))
    df = df.withColumn("_new", new_version.cast("int"))
    df = df.withColumn("_version", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = df.groupBy("source_id", "pmu_id", "_version").agg(
        F.min("config_pos").alias("valid_from_pos"), F.count(F.lit(1)).alias("configs"),
        *[F.min_by(c, "config_pos").alias(c) for c in CHANGE_FIELDS])
    wv = Window.partitionBy("source_id", "pmu_id").orderBy("valid_from_pos")
    return versions.select(
        "source_id", "pmu_id", "valid_from_pos",
        F.lead("valid_from_pos").over(wv).alias("valid_to_pos"),
        F.lead("valid_from_pos").over(wv).isNull().alias("is_current"),
        "configs", *CHANGE_FIELDS)


# --------------------------------------------------------- reading level

def frequency_minute_stats(eu: DataFrame) -> DataFrame:
    df = eu.where(finite(F.col("freq_hz")) & F.col("ts").isNotNull())
    return df.groupBy("source_id", "pmu_id", floor_time(F.col("ts"), MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min("freq_hz").alias("min_hz"),
        F.max("freq_hz").alias("max_hz"), F.avg("freq_hz").alias("mean_hz"))


def excursion_episodes(eu: DataFrame, band: float = 0.1) -> DataFrame:
    """Runs of readings outside the band, each with the nominal frequency of its first reading."""
    df = eu.where(finite(F.col("freq_hz")) & F.col("ts").isNotNull()).select(
        "source_id", "pmu_id", "pos", "ts", "fnom_hz", (F.col("freq_hz") - F.col("fnom_hz")).alias("deviation"))
    # The run detection reads the series several times: decode it once.
    df = materialize(df.withColumn("outside", F.abs("deviation") > band))
    labelled = runs(df, ["source_id", "pmu_id"], ["ts", "pos"], "outside", time_bucket(F.col("ts")))
    episodes = labelled.where(F.col("run_id").isNotNull())
    return episodes.groupBy("source_id", "pmu_id", "run_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("deviation", F.struct(-F.abs("deviation"), F.col("ts"), F.col("pos")))
        .alias("worst_deviation"),
        F.min_by("fnom_hz", F.struct("ts", "pos")).alias("fnom_hz"),
    ).drop("run_id")


def frequency_excursions(eu: DataFrame, band: float = 0.1) -> DataFrame:
    return excursion_episodes(eu, band).drop("fnom_hz")


def rocof_events(eu: DataFrame, limit: float = 0.25) -> DataFrame:
    return eu.where(finite(F.col("rocof")) & (F.abs("rocof") > limit)).select(
        "source_id", "pos", "pmu_pos", "pmu_id", "ts", "rocof", "freq_hz")


def top_rocof_readings(eu: DataFrame, k: int = 100) -> DataFrame:
    order = [F.desc(F.abs("rocof")), "source_id", "pos", "pmu_pos"]
    best = eu.where(finite(F.col("rocof"))).select(
        "source_id", "pos", "pmu_pos", "ts", "rocof").orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "source_id", "pos", "pmu_pos", "ts", "rocof")


def fleet_frequency_second(eu: DataFrame) -> DataFrame:
    df = eu.where(finite(F.col("freq_hz")) & F.col("ts").isNotNull())
    # Per PMU first: distinct counts over all readings would multiply the rows.
    per_pmu = df.groupBy("fnom_hz", floor_time(F.col("ts"), SECOND).alias("second"), "source_id", "pmu_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("freq_hz").alias("total"),
        F.min("freq_hz").alias("low"), F.max("freq_hz").alias("high"))
    per_source = per_pmu.groupBy("fnom_hz", "second", "source_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.count("pmu_id").alias("pmus"))
    return per_source.groupBy("fnom_hz", "second").agg(
        F.sum("n").alias("readings"), F.count("source_id").alias("sources"), F.sum("pmus").alias("pmus"),
        (F.sum("total") / F.sum("n")).alias("mean_hz"), F.min("low").alias("min_hz"), F.max("high").alias("max_hz"))


def phasor_magnitude_minute(coords: DataFrame) -> DataFrame:
    df = coords.where(finite(F.col("magnitude")) & F.col("ts").isNotNull())
    return df.groupBy("source_id", "pmu_id", "channel_pos",
                      floor_time(F.col("ts"), MINUTE).alias("minute")).agg(
        F.max_by("unit_type", "config_pos").alias("unit_type"),
        F.max_by("name", "config_pos").alias("name"),
        F.count(F.lit(1)).alias("n"), F.min("magnitude").alias("min_mag"),
        F.max("magnitude").alias("max_mag"), F.avg("magnitude").alias("mean_mag"))


def phase_angle_difference(coords: DataFrame) -> DataFrame:
    first_v = coords.where((F.col("channel_pos") == 1) & (F.col("unit_type") == "V"))
    ref = first_v.where(F.col("pmu_pos") == 1).select(
        "source_id", "pos", F.col("angle").alias("ref_angle"))
    others = first_v.where(F.col("pmu_pos") != 1)
    d = F.col("angle") - F.col("ref_angle")
    two_pi = 2 * 3.141592653589793
    wrapped = d - two_pi * F.ceil((d - 3.141592653589793) / two_pi)
    return others.join(ref, ["source_id", "pos"]).select(
        "source_id", "pos", "pmu_pos", "ts",
        F.when(F.isnan("angle") | F.isnan("ref_angle"), F.lit(float("nan"))).otherwise(wrapped)
        .alias("diff"))


def aligned_snapshots(eu: DataFrame) -> DataFrame:
    df = eu.where(F.col("ts").isNotNull())
    item = F.struct("source_id", "pmu_id", "pos", "freq_hz")
    grouped = df.groupBy("ts").agg(
        F.count(F.lit(1)).alias("pmus"), F.countDistinct("source_id").alias("sources"),
        F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select("ts", "pmus", "sources", F.transform("_items", lambda r: F.struct(
        r["source_id"].alias("source_id"), r["pmu_id"].alias("pmu_id"),
        r["freq_hz"].alias("freq_hz"))).alias("readings"))


def channel_readings_long(eu: DataFrame) -> DataFrame:
    """One row per phasor, analog and digital reading, named as configured; one pass over ``eu``."""
    def channels(kind, values, name, unit, value_a, value_b):
        rows = F.transform(values, lambda v, i: F.struct(
            F.lit(kind).alias("kind"), (i + 1).alias("channel_pos"), name(i).alias("name"),
            unit(i).cast("string").alias("unit_type"), value_a(v).cast("double").alias("value_a"),
            value_b(v).cast("double").alias("value_b")))
        return F.coalesce(rows, F.array())

    def nothing(_):
        return F.lit(None)

    def own(value):
        return value

    readings = F.concat(
        channels("phasor", "eu_phasors", lambda i: F.element_at("ph_name", i + 1),
                 lambda i: F.element_at("ph_unit", i + 1), lambda v: v["a"], lambda v: v["b"]),
        channels("analog", "eu_analogs", lambda i: F.element_at("an_name", i + 1),
                 lambda i: F.element_at("an_unit", i + 1), own, nothing),
        channels("digital", "digitals", lambda i: F.element_at("dg_name", i * 16 + 1), nothing, own, nothing))
    return eu.select("source_id", "pos", "pmu_pos", "pmu_id", "ts", F.inline(readings))


def changed_digitals(measurements: DataFrame) -> DataFrame:
    """Readings whose digital words differ from those of the PMU's reading before.

    Between them nothing changes, so ``digital_state_changes`` needs no other readings."""
    rows = measurements.where(F.col("ts").isNotNull() & (F.size("digitals") > 0)).select(
        "source_id", "pmu_id", "pos", "pmu_pos", "config_pos", "ts", "digitals")
    prev = with_previous(rows, ["source_id", "pmu_id"], ["ts", "pos", "pmu_pos"], ["digitals"], time_bucket(F.col("ts")))
    return prev.where(~F.col("digitals").eqNullSafe(F.col("prev_digitals"))).drop("prev_digitals")


def digital_state_changes(bits: DataFrame) -> DataFrame:
    keys = ["source_id", "pmu_id", "word_pos", "bit"]
    df = bits.where(F.col("ts").isNotNull())
    prev = with_previous(df, keys, ["ts", "pos", "pmu_pos"], ["state"], time_bucket(F.col("ts")))
    return prev.where(F.col("prev_state").isNotNull() & (F.col("prev_state") != F.col("state"))).select(
        *keys, "pos", "ts", "name", "prev_state", "state", "abnormal")


def stat_flag_summary(status: DataFrame) -> DataFrame:
    def count_if(c: Column) -> Column:
        return F.sum(c.cast("long"))

    code = F.col("error_code")
    return status.groupBy("source_id", "pmu_id").agg(
        F.count(F.lit(1)).alias("readings"),
        count_if(code.isin(1, 3)).alias("error_readings"),
        count_if(code == 2).alias("test_mode_readings"),
        count_if(F.col("sync_lost")).alias("sync_lost_readings"),
        count_if(F.col("trigger")).alias("trigger_readings"),
        count_if(F.col("config_pending")).alias("config_pending_readings"),
        count_if(F.col("data_modified")).alias("modified_readings"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def sync_loss_intervals(status: DataFrame) -> DataFrame:
    df = status.where(F.col("ts").isNotNull())
    labelled = runs(df, ["source_id", "pmu_id"], ["ts", "pos"], "sync_lost", time_bucket(F.col("ts")))
    return labelled.where(F.col("run_id").isNotNull()).groupBy(
        "source_id", "pmu_id", "run_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.max("unlocked_time").alias("max_unlocked_time")).drop("run_id")


# ------------------------------------------------------------ approximate

def approx_frequency_quantiles(eu: DataFrame, accuracy: int = 10_000) -> DataFrame:
    df = eu.where(finite(F.col("freq_hz")) & F.col("ts").isNotNull())
    q = F.percentile_approx("freq_hz", [0.01, 0.5, 0.99], accuracy)
    return df.groupBy("source_id", "pmu_id", floor_time(F.col("ts"), HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source_id", "pmu_id", "hour", "n", F.col("q")[0].alias("p01"),
        F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


def approx_latency_quantiles(frames: DataFrame, accuracy: int = 10_000) -> DataFrame:
    df = valid_data_times(frames).where(F.col("received_at").isNotNull() & F.col("ts").isNotNull())
    lat = seconds_between(F.col("received_at"), F.col("ts"))
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return df.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source_id", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
        F.col("q")[2].alias("p99_s"))


def zone_of(source_id: Column) -> Column:
    return F.when(F.instr(source_id, "-") > 0,
                  F.substring_index(source_id, "-", 1)).otherwise(source_id)


def approx_distinct_pmus(measurements: DataFrame) -> DataFrame:
    """Distinct reporting PMUs per zone and UTC day.

    Counted exactly in two aggregations (distinct PMU-days, then a count per
    zone and day), which needs no more memory per task than a sketch-based
    estimate would and stays exact for small counts.
    """
    df = measurements.where(F.col("ts").isNotNull() & F.col("pmu_id").isNotNull())
    pmu_days = df.select(zone_of(F.col("source_id")).alias("zone"),
                         utc_date(F.col("ts")).alias("day"), "source_id", "pmu_id").distinct()
    return pmu_days.groupBy("zone", "day").agg(F.count(F.lit(1)).alias("pmus"))


def approx_heavy_sources(frames: DataFrame, share: float = 0.01) -> DataFrame:
    """Sources sending at least ``share`` of all frames.

    Counts are exact: a hash aggregation per source with map-side partial
    counts, so each task holds one small counter per source it has seen and
    spills beyond memory. The threshold comes from one scalar count.
    """
    total = frames.count()
    counts = frames.groupBy("source_id").agg(F.count(F.lit(1)).alias("est_frames"))
    return counts.where(F.col("est_frames") >= F.lit(share * total))
