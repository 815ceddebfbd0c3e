"""Named batch queries: each takes (spark, base folder) and returns a DataFrame.

The base folder holds the capture tables (``pmu_frames.parquet`` and the
others, see ``sources.captures``). These are the library's entry points for
scheduled jobs and reports; each builds its plan from the capture tables, so
its work grows with them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.operators import configs as C
from gridframes.operators import frames as FR
from gridframes.operators import measurements as M
from gridframes.operators import units as U
from gridframes.operators.binding import bind_config as binding_report
from gridframes.plans import analytics as A
from gridframes.plans import disturbances as D
from gridframes.plans import exports as X
from gridframes.plans import fleet as G
from gridframes.plans import jobs as J
from gridframes.plans import ledger as L
from gridframes.plans import replay as R
from gridframes.plans.catalog import ConfigCatalog, ConfigHistory
from gridframes.plans.materialize import materialize
from gridframes.plans.pipeline import Decoded, decode_frames
from gridframes.sources import captures as S


# ------------------------------------------------------------------ helpers

def _frames(spark: SparkSession, base: str) -> DataFrame:
    return S.read_table(spark, base, "pmu_frames")


def _decoded(spark: SparkSession, base: str) -> Decoded:
    return decode_frames(_frames(spark, base))


def _eu(decoded: Decoded) -> DataFrame:
    """Measurements in engineering units, with their channel arrays."""
    joined = U.with_channels(decoded.measurements, U.channel_table(decoded.configs))
    return U.engineering_units(joined)


def _annotated(spark: SparkSession, base: str) -> DataFrame:
    return FR.annotate(S.dedup_frames(_frames(spark, base)))


# ------------------------------------------------------------ frame checks

def dedup_frames(spark: SparkSession, base: str) -> DataFrame:
    return S.dedup_frames(_frames(spark, base))


def classify_frames(spark: SparkSession, base: str) -> DataFrame:
    return FR.classify_frames(S.dedup_frames(_frames(spark, base)))


def check_crc(spark: SparkSession, base: str) -> DataFrame:
    return FR.check_crc(S.dedup_frames(_frames(spark, base)))


def decode_headers(spark: SparkSession, base: str) -> DataFrame:
    return FR.decode_headers(S.dedup_frames(_frames(spark, base)))


def quarantine_frames(spark: SparkSession, base: str) -> DataFrame:
    """Write valid frames and rejects to tables of their own; return the verdict on every frame."""
    folder = J.table_folder(spark, "quarantine_frames", base)
    checked = _decoded(spark, base).frames.select("source_id", "pos", "frame_type", "reason", "frame")
    J.write_table(checked.withColumn("valid", F.col("reason").isNull()), f"{folder}/frames", "valid")
    return spark.read.schema(checked.schema).parquet(f"{folder}/frames").select(
        "source_id", "pos", "frame_type", "reason")


def command_frames(spark: SparkSession, base: str) -> DataFrame:
    return FR.command_frames(_annotated(spark, base))


def header_messages(spark: SparkSession, base: str) -> DataFrame:
    return FR.header_messages(_annotated(spark, base))


# ---------------------------------------------------------- configurations

def decode_configs(spark: SparkSession, base: str) -> DataFrame:
    return _decoded(spark, base).configs.select(*C.CONFIG_COLUMNS)


def pmu_configs(spark: SparkSession, base: str) -> DataFrame:
    return C.pmu_configs(_decoded(spark, base).configs)


def pmu_formats(spark: SparkSession, base: str) -> DataFrame:
    return C.pmu_formats(_decoded(spark, base).configs)


def nominal_frequency(spark: SparkSession, base: str) -> DataFrame:
    return C.nominal_frequency(_decoded(spark, base).configs)


def channel_names(spark: SparkSession, base: str) -> DataFrame:
    return C.channel_names(_decoded(spark, base).configs)


def phasor_units(spark: SparkSession, base: str) -> DataFrame:
    return C.phasor_units(_decoded(spark, base).configs)


def analog_units(spark: SparkSession, base: str) -> DataFrame:
    return C.analog_units(_decoded(spark, base).configs)


def digital_units(spark: SparkSession, base: str) -> DataFrame:
    return C.digital_units(_decoded(spark, base).configs)


def config_report(spark: SparkSession, base: str) -> DataFrame:
    return C.config_report(_decoded(spark, base).configs)


def config_changes(spark: SparkSession, base: str) -> DataFrame:
    return A.config_changes(C.pmu_configs(_decoded(spark, base).configs))


def pmu_config_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions of each PMU's configuration, merged into a history table after each of two loads."""
    folder = J.table_folder(spark, "pmu_config_history", base)
    catalog, history = ConfigCatalog(spark, folder), ConfigHistory(spark, folder)
    early, later = _split_by_arrival(_frames(spark, base))
    catalog.load(early, early)
    history.merge(catalog.publish())
    catalog.load(later, early.unionByName(later))
    history.merge(catalog.publish())
    return history.versions()


# ----------------------------------------------------------------- binding

def bind_config(spark: SparkSession, base: str) -> DataFrame:
    d = _decoded(spark, base)
    checked = d.frames.where(
        (F.col("frame_type") == "Data")
        & (F.col("reason").isNull() | F.col("reason").isin("no_config", "layout_mismatch")))
    return binding_report(checked)


def event_time(spark: SparkSession, base: str) -> DataFrame:
    from gridframes.operators.binding import event_time as to_ts
    v = _decoded(spark, base).valid_data
    return v.select("source_id", "pos", F.col("cfg.config_pos").alias("config_pos"),
                    F.col("cfg.time_base").alias("time_base"),
                    to_ts(F.col("soc"), F.col("fraction"), F.col("cfg.time_base")).alias("ts"))


# ------------------------------------------------------------ measurements

def decode_measurements(spark: SparkSession, base: str) -> DataFrame:
    return _decoded(spark, base).measurements


def decode_status(spark: SparkSession, base: str) -> DataFrame:
    return M.decode_status(_decoded(spark, base).measurements)


def status_details(spark: SparkSession, base: str) -> DataFrame:
    return M.status_details(_decoded(spark, base).measurements)


def phasor_values(spark: SparkSession, base: str) -> DataFrame:
    return M.phasor_values(_decoded(spark, base).measurements)


def frequency_values(spark: SparkSession, base: str) -> DataFrame:
    return M.frequency_values(_decoded(spark, base).measurements)


def analog_values(spark: SparkSession, base: str) -> DataFrame:
    return M.analog_values(_decoded(spark, base).measurements)


def digital_words(spark: SparkSession, base: str) -> DataFrame:
    return M.digital_words(_decoded(spark, base).measurements)


def decode_fixed_layout(spark: SparkSession, base: str) -> DataFrame:
    return M.decode_fixed_layout(_annotated(spark, base)).drop("framesize", "time_quality")


def receiver_frequency_feed(spark: SparkSession, base: str) -> DataFrame:
    return M.receiver_frequency_feed(_annotated(spark, base))


def record_fields(spark: SparkSession, base: str) -> DataFrame:
    return M.record_fields(_decoded(spark, base).measurements)


def frequency_series(spark: SparkSession, base: str) -> DataFrame:
    return M.frequency_series(_decoded(spark, base).measurements)


def frame_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.frame_counts(_decoded(spark, base).measurements)


# ---------------------------------------------------------- unit conversion

def engineering_units(spark: SparkSession, base: str) -> DataFrame:
    return _eu(_decoded(spark, base)).select(*U.eu_columns())


def phasor_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return U.phasor_coordinates(_eu(_decoded(spark, base))).select(
        "source_id", "pos", "pmu_pos", "channel_pos", "ts", "re", "im", "magnitude", "angle")


def digital_channels(spark: SparkSession, base: str) -> DataFrame:
    d = _decoded(spark, base)
    joined = U.with_channels(d.measurements, U.channel_table(d.configs))
    return U.digital_channels(joined).drop("pmu_id")


# --------------------------------------------------------------- analytics

def frame_latency(spark: SparkSession, base: str) -> DataFrame:
    return A.frame_latency(_decoded(spark, base).frames)


def source_health_hourly(spark: SparkSession, base: str) -> DataFrame:
    return A.source_health_hourly(_decoded(spark, base).frames)


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.reject_reason_counts(_decoded(spark, base).frames)


def worst_sources(spark: SparkSession, base: str) -> DataFrame:
    return A.worst_sources(_decoded(spark, base).frames)


def frame_gaps(spark: SparkSession, base: str) -> DataFrame:
    return A.frame_gaps(_decoded(spark, base).frames)


def clock_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return A.clock_anomalies(_decoded(spark, base).frames)


def source_sessions(spark: SparkSession, base: str) -> DataFrame:
    d = _decoded(spark, base)
    return A.source_sessions(d.frames, d.configs)


def frequency_minute_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.frequency_minute_stats(_eu(_decoded(spark, base)))


def frequency_excursions(spark: SparkSession, base: str) -> DataFrame:
    return A.frequency_excursions(_eu(_decoded(spark, base)))


def rocof_events(spark: SparkSession, base: str) -> DataFrame:
    return A.rocof_events(_eu(_decoded(spark, base)))


def top_rocof_readings(spark: SparkSession, base: str) -> DataFrame:
    return A.top_rocof_readings(_eu(_decoded(spark, base)))


def fleet_frequency_second(spark: SparkSession, base: str) -> DataFrame:
    return A.fleet_frequency_second(_eu(_decoded(spark, base)))


def phasor_magnitude_minute(spark: SparkSession, base: str) -> DataFrame:
    return A.phasor_magnitude_minute(U.phasor_coordinates(_eu(_decoded(spark, base))))


def phase_angle_difference(spark: SparkSession, base: str) -> DataFrame:
    return A.phase_angle_difference(U.phasor_coordinates(_eu(_decoded(spark, base))))


def aligned_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return A.aligned_snapshots(_eu(_decoded(spark, base)))


def channel_readings_long(spark: SparkSession, base: str) -> DataFrame:
    return A.channel_readings_long(_eu(_decoded(spark, base)))


def digital_state_changes(spark: SparkSession, base: str) -> DataFrame:
    d = _decoded(spark, base)
    changed = materialize(A.changed_digitals(d.measurements))
    return A.digital_state_changes(U.digital_channels(U.with_channels(changed, U.channel_table(d.configs))))


def disturbance_catalog(spark: SparkSession, base: str) -> DataFrame:
    return D.disturbance_catalog(_eu(_decoded(spark, base)))


def _with_disturbances(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    eu = _eu(_decoded(spark, base))
    return eu, materialize(D.disturbance_catalog(eu))


def disturbance_records(spark: SparkSession, base: str) -> DataFrame:
    return D.disturbance_records(*_with_disturbances(spark, base))


def frequency_response(spark: SparkSession, base: str) -> DataFrame:
    return D.frequency_response(*_with_disturbances(spark, base))


def pmu_availability_daily(spark: SparkSession, base: str) -> DataFrame:
    d = _decoded(spark, base)
    return G.pmu_availability_daily(d.measurements, d.configs)


def power_flow_minute(spark: SparkSession, base: str) -> DataFrame:
    return G.power_flow_minute(_eu(_decoded(spark, base)))


def coherent_groups_by_reference(spark: SparkSession, base: str) -> DataFrame:
    return G.coherent_groups_by_reference(_eu(_decoded(spark, base)))


def grid_separations(spark: SparkSession, base: str) -> DataFrame:
    return G.grid_separations(_eu(_decoded(spark, base)))


def common_rate_series(spark: SparkSession, base: str) -> DataFrame:
    d = _decoded(spark, base)
    return G.common_rate_series(_eu(d), d.configs)


def _status_with_ids(d: Decoded) -> DataFrame:
    m = d.measurements.withColumn("unlocked_time", M.unlocked_time(F.col("stat")))
    return M.decode_status(m, "unlocked_time", "pmu_id", "ts")


def stat_flag_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.stat_flag_summary(_status_with_ids(_decoded(spark, base)))


def sync_loss_intervals(spark: SparkSession, base: str) -> DataFrame:
    return A.sync_loss_intervals(_status_with_ids(_decoded(spark, base)))


def approx_frequency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_frequency_quantiles(_eu(_decoded(spark, base)))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_latency_quantiles(_decoded(spark, base).frames)


def approx_distinct_pmus(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_distinct_pmus(_decoded(spark, base).measurements)


def approx_heavy_sources(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_heavy_sources(S.dedup_frames(_frames(spark, base)))


def sample_frames_per_source(spark: SparkSession, base: str) -> DataFrame:
    return A.sample_frames_per_source(_decoded(spark, base).frames)


# ----------------------------------------------------------- writing jobs

def capture_to_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Decode pmu_frames and write rejects, configurations and measurements.

    Returns the measurements table as written (partitioned by UTC day)."""
    folder = J.table_folder(spark, "capture_to_measurements", base)
    return J.write_decoded(_decoded(spark, base), folder).drop("day")


def write_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Decoded measurements written by UTC day and read back."""
    folder = J.table_folder(spark, "write_measurements", base)
    m = _decoded(spark, base).measurements.select(
        "source_id", "pos", "pmu_pos", "ts", "freq", "dfreq", "phasors", "analogs", "digitals")
    J.write_by_day(m, f"{folder}/measurements")
    return J.read_by_day(m, f"{folder}/measurements")


def record_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """The original receiver's records, written as CSV files and read back."""
    path = f"{J.table_folder(spark, 'record_csv_export', base)}/records"
    X.write_csv(X.records(_decoded(spark, base).measurements), path)
    return X.read_csv(spark, path)


def replay_files(spark: SparkSession, base: str) -> DataFrame:
    """Each configuration with its data frames as binary files, written and read back."""
    decoded = _decoded(spark, base)
    data = decoded.valid_data.select("source_id", "pos", F.col("cfg.config_pos").alias("config_pos"), "frame")
    return R.write_replay_files(R.replay_contents(materialize(data), decoded.configs), J.table_folder(spark, "replay_files", base))


# Arrival time that splits pmu_frames into an initial load and a later batch.
LATER_BATCH_FROM = datetime(2026, 3, 5, tzinfo=timezone.utc)


def _split_by_arrival(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    early = F.col("received_at") < F.lit(LATER_BATCH_FROM)
    return raw.where(early), raw.where(~F.coalesce(early, F.lit(False)))


def config_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The PMU configuration catalogue, merged by (source_id, config_pos,
    pmu_pos) from pmu_frames delivered in two arrival batches (the later one
    first, then the earlier one)."""
    catalog = ConfigCatalog(spark, J.table_folder(spark, "config_catalog", base))
    early, later = _split_by_arrival(_frames(spark, base))
    catalog.load(later, later)
    catalog.load(early, early.unionByName(later))
    return catalog.publish()


def measurement_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Initial load, then a later batch merged by (source_id, pos, pmu_pos).

    The later batch is decoded together with the initial load's
    configuration frames and its frames quarantined for want of a
    configuration, so late configurations bind earlier data."""
    folder = J.table_folder(spark, "measurement_upsert", base)
    early, later = _split_by_arrival(_frames(spark, base))
    first = decode_frames(early)
    J.write_table(first.rejects, f"{folder}/rejects")
    J.write_table(first.configs.drop("pmus"), f"{folder}/configs")
    J.write_by_day(first.measurements, f"{folder}/measurements")
    rejects = spark.read.parquet(f"{folder}/rejects")
    configs = spark.read.parquet(f"{folder}/configs")
    for _ in range(2):
        replay = later.unionByName(J.frames_from_configs(configs)).unionByName(
            J.replay_rows(rejects))
        rows = decode_frames(replay).measurements.withColumn("day", A.utc_date(F.col("ts")))
        J.merge_new_keys(spark, rows, f"{folder}/measurements", J.MEASUREMENT_KEY, "day")
    return J.read_by_day(first.measurements, f"{folder}/measurements").select(
        "source_id", "pos", "config_pos", "ts", "pmu_pos", "pmu_id", "stat", "freq", "dfreq",
        "phasors", "analogs", "digitals")


# ------------------------------------------------------- byte-stream inputs

def read_captures(spark: SparkSession, base: str) -> DataFrame:
    return S.read_captures(spark, base)


def _decode_stream_frames(cut: DataFrame) -> tuple[Decoded, DataFrame]:
    frames = cut.where(F.col("reason").isNull()).select("source_id", "pos", "frame")
    skipped = cut.where(F.col("reason").isNotNull())
    return decode_frames(frames, deduplicate=False), skipped


# ------------------------------------------------------------------ models

def frequency_ar_model(spark: SparkSession, base: str) -> DataFrame:
    from gridframes.plans import models
    return models.frequency_ar_model(_eu(_decoded(spark, base)))


def oscillation_modes(spark: SparkSession, base: str) -> DataFrame:
    from gridframes.plans import models
    return models.oscillation_modes(_eu(_decoded(spark, base)))


def frequency_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    from gridframes.plans import models
    return models.frequency_anomaly_scores(_eu(_decoded(spark, base)))


def pmu_frequency_clusters(spark: SparkSession, base: str) -> DataFrame:
    from gridframes.plans import models
    return models.pmu_frequency_clusters(_eu(_decoded(spark, base)))
