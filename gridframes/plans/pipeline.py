"""The validation and decoding pipeline over frames, in two passes.

1. **Configurations.** Keys with a Config-2 copy are picked out of the raw
   rows by their sync word before any shuffle; all copies of those keys are
   taken with a broadcast semi-join, de-duplicated, validated and decoded
   (``decode_configs``). The result is small; it is materialized, so the
   binder can measure it and decide whether to broadcast it.
2. **Frames.** All rows are de-duplicated on (source_id, pos) (the one
   shuffle of the fact data), checked (sync, size, checksum, type), bound to
   their configuration and given their first reject reason. Valid data frames
   are decoded where they lie, one row per PMU.

The reject reasons, first match wins: bad_sync, truncated, bad_size,
bad_crc, unknown_type, bad_config, no_config, layout_mismatch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframes.operators.binding import bind, prepare_binding
from gridframes.operators.configs import block_offsets, config_is_valid, decode_configs
from gridframes.operators.frames import annotate
from gridframes.operators.measurements import decode_measurements
from gridframes.plans.materialize import materialize
from gridframes.sources.captures import dedup_frames

# Sync words of Config-2 frames: 0xAA, then type 3 with any version.
CONFIG2_FIRST = bytes.fromhex("AA30")
CONFIG2_LAST = bytes.fromhex("AA3F")


def config2_rows(raw: DataFrame) -> DataFrame:
    """Rows whose sync word says Config-2: a cheap filter before any shuffle."""
    head = F.substring("frame", 1, 2)
    return raw.where(head.between(F.lit(CONFIG2_FIRST), F.lit(CONFIG2_LAST)))


# Largest key set broadcast by the configuration pre-pass, in rows.
KEYS_BROADCAST_MAX_ROWS = 2_000_000


def valid_configs(raw: DataFrame) -> DataFrame:
    """Valid Config-2 frames of raw (not yet de-duplicated) frame rows.

    Copies of one (source_id, pos) may differ, and de-duplication keeps the
    smallest bytes, which need not be the Config-2 copy. So the keys that
    have a Config-2 copy are found first (a small table, materialized and
    broadcast when its size allows), then every copy of those keys is taken
    with a semi-join and de-duplicated exactly as the main pass does.
    """
    keys = materialize(config2_rows(raw).select("source_id", "pos").distinct())
    if keys.count() <= KEYS_BROADCAST_MAX_ROWS:
        keys = F.broadcast(keys)
    copies = raw.join(keys, ["source_id", "pos"], "left_semi")
    return decode_configs(annotate(dedup_frames(copies)))


def final_reason(frames: DataFrame) -> DataFrame:
    """Add the configuration-dependent reasons to annotated, bound frames."""
    w, n = F.col("w"), F.col("framesize")
    checked = F.col("reason").isNull()
    config2 = checked & (F.col("frame_type") == "Config-2")
    data = checked & (F.col("frame_type") == "Data")
    bad_config = config2 & ~config_is_valid(w, n, block_offsets(w, n))
    reason = (
        F.when(~checked, F.col("reason"))
        .when(bad_config, F.lit("bad_config"))
        .when(data & F.col("cfg").isNull(), F.lit("no_config"))
        .when(data & (n != F.col("cfg.data_frame_size")), F.lit("layout_mismatch"))
    )
    return frames.withColumn("reason", reason)


@dataclass
class Decoded:
    """Everything the batch jobs derive from one set of frame rows.

    ``frames``: de-duplicated frames with header fields, type, checksum,
    bound ``cfg`` and final ``reason``. ``configs``: valid configurations,
    materialized. ``measurements``: one row per valid data frame and PMU.
    """

    frames: DataFrame
    configs: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.frames.where(F.col("reason").isNull())

    @property
    def rejects(self) -> DataFrame:
        return self.frames.where(F.col("reason").isNotNull()).select(
            "source_id", "pos", "reason", "frame")

    @property
    def valid_data(self) -> DataFrame:
        return self.valid.where(F.col("frame_type") == "Data")

    @property
    def measurements(self) -> DataFrame:
        return decode_measurements(self.valid_data)


def decode_frames(raw: DataFrame, deduplicate: bool = True) -> Decoded:
    """Run both passes over frame rows ``(source_id, pos, frame[, received_at])``.

    With ``deduplicate`` False the rows must already be unique per
    (source_id, pos), as frames cut from byte streams are.
    """
    configs = materialize(valid_configs(raw) if deduplicate
                          else decode_configs(annotate(config2_rows(raw))))
    return bind_frames(dedup_frames(raw) if deduplicate else raw, configs)


def bind_frames(frames: DataFrame, configs: DataFrame) -> Decoded:
    """Check frames that are unique per (source_id, pos) and bind them to ``configs``."""
    if "copies" not in frames.columns:
        frames = frames.withColumn("copies", F.lit(1).cast("long"))
    if "received_at" not in frames.columns:
        frames = frames.withColumn("received_at", F.lit(None).cast("timestamp"))
    frames = annotate(frames)
    data_checked = (F.col("frame_type") == "Data") & F.col("reason").isNull()
    frames = bind(frames, *prepare_binding(configs), applies=data_checked)
    return Decoded(frames=final_reason(frames), configs=configs)
