"""Bind each data frame to the configuration that governs it.

A data frame at byte offset ``pos`` is governed by the latest valid Config-2
frame of the same (source_id, IDCODE) at a smaller offset. Binding uses byte
order, never device time, because device clocks may be wrong.

This is an as-of join. It is planned as two equi-joins so that no data row is
ever compared with more than one candidate:

* every configuration except the last of its key governs a finite span
  ``(config_pos, next_pos)``; spans are cut into fixed byte buckets and joined
  on (source_id, idcode, bucket), which also spreads one very busy source
  over many join keys;
* the last configuration of a key governs everything after it, joined on
  (source_id, idcode) alone (one row per key).

Both sides are built from configurations only, which are materialized first;
the sides are broadcast only when their measured row count is under a bound;
otherwise the joins shuffle on their keys and adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframes.functions import binary as B

# ``arrival_steps`` runs in Python workers; executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Byte-range bucket of the span join (64 MiB of a source's stream).
SPAN_BUCKET_BYTES = 1 << 26

# Largest table broadcast by the binder, in rows (a row is a few hundred bytes).
BROADCAST_MAX_ROWS = 500_000

BOUND_FIELDS = ["config_pos", "time_base", "data_rate", "data_frame_size", "pmus"]


def binding_table(configs: DataFrame, *extra: str) -> DataFrame:
    """Valid configurations with the offset of the next one of the same key."""
    w = Window.partitionBy("source_id", "idcode").orderBy("pos")
    slim_pmus = F.transform("pmus", lambda b: F.struct(
        b["pmu_pos"], b["pmu_id"], b["format"], b["phnmr"], b["annmr"], b["dgnmr"],
        b["fnom_hz"], b["data_offset"], b["data_size"]))
    return configs.select(
        "source_id", "idcode", F.col("pos").alias("config_pos"),
        F.lead("pos").over(w).alias("next_pos"),
        "time_base", "data_rate", "data_frame_size", slim_pmus.alias("pmus"), *extra,
    )


def prepare_binding(configs: DataFrame, *extra: str, bucket_bytes: int = SPAN_BUCKET_BYTES,
                    max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """Build the (tail, spans) join sides from the materialized configurations.

    The table has one row per valid configuration; its measured size bounds
    both sides (spans add a row per extra 64 MiB a configuration governs,
    counted from the same table), so both are broadcast or both shuffle.
    ``extra`` names further columns that the bound configuration carries.
    """
    # ``configs`` is already materialized and small; the window over it is
    # cheap to evaluate for each join side.
    table = binding_table(configs, *extra)
    span_rows = F.when(F.col("next_pos").isNull(), 0).otherwise(
        B.floordiv(F.col("next_pos") - 1, bucket_bytes)
        - B.floordiv(F.col("config_pos"), bucket_bytes) + 1)
    size = table.agg(F.count(F.lit(1)).alias("n"), F.sum(span_rows).alias("spans")).first()
    small = (size["n"] or 0) + (size["spans"] or 0) <= max_broadcast_rows
    tail = table.where(F.col("next_pos").isNull()).select(
        F.col("source_id").alias("t_source_id"), F.col("idcode").alias("t_idcode"),
        _bound_struct("t", extra))
    spans = table.where(F.col("next_pos").isNotNull()).select(
        F.col("source_id").alias("s_source_id"), F.col("idcode").alias("s_idcode"),
        F.col("next_pos").alias("s_next_pos"),
        F.explode(F.sequence(B.floordiv(F.col("config_pos"), bucket_bytes),
                             B.floordiv(F.col("next_pos") - 1, bucket_bytes))).alias("s_bucket"),
        _bound_struct("s", extra))
    if small:
        return F.broadcast(tail), F.broadcast(spans)
    return tail, spans


def _bound_struct(prefix: str, extra: tuple[str, ...] = ()) -> Column:
    return F.struct(*[F.col(c) for c in [*BOUND_FIELDS, *extra]]).alias(f"{prefix}_cfg")


def bind(frames: DataFrame, tail: DataFrame, spans: DataFrame,
         bucket_bytes: int = SPAN_BUCKET_BYTES, applies: Column | None = None) -> DataFrame:
    """Add ``cfg`` (struct of the governing configuration, or null) to frames.

    ``applies`` limits which rows look for a configuration (data frames that
    passed the frame checks); other rows get a null ``cfg``.
    """
    applies = F.lit(True) if applies is None else applies
    df = frames.withColumn("_applies", applies).withColumn(
        "_bucket", B.floordiv(F.col("pos"), bucket_bytes))
    df = df.join(
        tail,
        (F.col("_applies") & (F.col("source_id") == F.col("t_source_id"))
         & (F.col("idcode") == F.col("t_idcode"))
         & (F.col("t_cfg.config_pos") < F.col("pos"))),
        "left",
    )
    df = df.join(
        spans,
        (F.col("_applies") & (F.col("source_id") == F.col("s_source_id"))
         & (F.col("idcode") == F.col("s_idcode")) & (F.col("_bucket") == F.col("s_bucket"))
         & (F.col("s_cfg.config_pos") < F.col("pos")) & (F.col("pos") < F.col("s_next_pos"))),
        "left",
    )
    return df.withColumn("cfg", F.coalesce("s_cfg", "t_cfg")).drop(
        "_applies", "_bucket", "t_source_id", "t_idcode", "t_cfg",
        "s_source_id", "s_idcode", "s_next_pos", "s_bucket", "s_cfg")


STEPS_SCHEMA = "source_id string, pos long, steps array<struct<config_pos:long,arrived:string>>"


#: Groups of devices whose configurations are gone through together; a group of its own costs each device milliseconds.
DEVICE_GROUPS = 64


def arrival_steps(configs: pd.DataFrame) -> pd.DataFrame:
    """For each configuration of some devices, those that may govern frames behind it.

    A frame just behind a configuration that had not arrived yet belongs to the
    nearest one before it that had. Going back, only configurations that arrived
    earlier than all passed so far can be that one; ``steps`` lists them by offset.
    """
    configs = configs.sort_values(["source_id", "idcode", "pos"])
    open_steps: list[tuple[int, str]] = []
    steps, device = [], None
    for source, idcode, pos, arrived in zip(*(configs[c] for c in ("source_id", "idcode", "pos", "arrived"))):
        if (source, idcode) != device:
            open_steps, device = [], (source, idcode)
        while open_steps and open_steps[-1][1] > arrived:
            open_steps.pop()
        open_steps.append((pos, arrived))
        steps.append([{"config_pos": p, "arrived": a} for p, a in open_steps])
    return pd.DataFrame({"source_id": configs["source_id"], "pos": configs["pos"], "steps": steps})


def bind_by_arrival(frames: DataFrame, known: DataFrame, new: DataFrame, applies: Column) -> DataFrame:
    """Add ``cfg``: the latest earlier configuration among those read before the frame.

    ``known`` configurations came before all of ``frames``. Those of ``new`` and the
    frames have ``arrived``, text that sorts in order of arrival. ``new`` holds what one
    micro-batch brought, so a device has few rows in it.
    """
    group = F.pmod(F.hash("source_id", "idcode"), F.lit(DEVICE_GROUPS))
    steps = new.select("source_id", "idcode", "pos", "arrived").groupBy(group).applyInPandas(arrival_steps, STEPS_SCHEMA)
    old = bind(frames, *prepare_binding(known), applies=applies).withColumnRenamed("cfg", "_known")
    both = bind(old, *prepare_binding(new.join(steps, ["source_id", "pos"]), "steps"), applies=applies)
    arrived = F.filter("cfg.steps", lambda step: step["arrived"] <= F.col("arrived"))
    chosen = both.withColumn("_at", F.get(arrived, F.size(arrived) - 1)["config_pos"]).drop("cfg")
    layouts = binding_table(new).select(
        F.col("source_id").alias("n_source_id"), F.col("config_pos").alias("n_pos"), _bound_struct("n"))
    joined = chosen.join(layouts, (F.col("source_id") == F.col("n_source_id")) & (F.col("_at") == F.col("n_pos")), "left")
    newer = F.col("_at") > F.coalesce("_known.config_pos", F.lit(-1))
    return joined.withColumn("cfg", F.when(newer, F.col("n_cfg")).otherwise(F.col("_known"))).drop(
        "_known", "_at", "n_source_id", "n_pos", "n_cfg")


def bind_config(bound: DataFrame) -> DataFrame:
    """Binding report: config_pos and whether the frame size fits the layout."""
    return bound.select(
        "source_id", "pos", "idcode", F.col("cfg.config_pos").alias("config_pos"),
        F.when(F.col("cfg").isNotNull(),
               F.col("framesize") == F.col("cfg.data_frame_size")).alias("layout_ok"))


def event_time(soc: Column, fraction: Column, time_base: Column) -> Column:
    """UTC instant: SOC seconds plus floor(fraction * 1e6 / time_base) microseconds."""
    micros = soc * 1_000_000 + B.floordiv(fraction.cast("long") * 1_000_000, time_base)
    return F.timestamp_micros(micros)
