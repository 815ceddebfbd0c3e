"""Scaling to engineering units, phasor coordinates and digital bit channels.

Integer-format readings need per-channel scale factors from the governing
configuration. Those come from ``pmu_channels``: one row per configured PMU
with its channel names, unit kinds, scales and digital masks as arrays. It is
derived from configurations only, so it is small; it is materialized and
joined by (source_id, config_pos, pmu_pos), broadcast when its row count is
under the bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframes.functions import binary as B
from gridframes.operators.configs import (
    _CHNAM, _range, _units_start, analog_kind, pmu_blocks,
)
from gridframes.plans.materialize import materialize

BROADCAST_MAX_ROWS = 500_000


def pmu_channels(configs: DataFrame) -> DataFrame:
    """Per configured PMU: fnom_hz, format and channel arrays.

    ph_name, ph_unit, ph_scale (phasors); an_name, an_unit, an_scale
    (analogs); dg_name (16 per word, bit 0 first), dg_normal, dg_valid.
    """
    blocks = pmu_blocks(configs).withColumn("w", B.words(F.col("frame")))
    frame, w, o = F.col("frame"), F.col("w"), F.col("block_offset")
    p, a, d = F.col("phnmr"), F.col("annmr"), F.col("dgnmr")
    units = _units_start(o, p, a, d)

    def name(k):
        return B.latin1_text(frame, o + _CHNAM + 16 * k, 16)

    phasor_int = ~B.bit(F.col("format"), 1)
    return blocks.select(
        "source_id", "config_pos", "pmu_pos", "pmu_id", "format", "fnom_hz",
        F.transform(_range(p), lambda k: name(k)).alias("ph_name"),
        F.transform(_range(p), lambda k: F.when(B.w8_high(w, units + 4 * k) == 0, "V")
                    .otherwise("I")).alias("ph_unit"),
        F.transform(_range(p), lambda k: F.when(phasor_int, B.w24_low(w, units + 4 * k))
                    .otherwise(0)).alias("ph_scale"),
        F.transform(_range(a), lambda k: name(p + k)).alias("an_name"),
        F.transform(_range(a), lambda k: analog_kind(B.w8_high(w, units + 4 * (p + k))))
        .alias("an_unit"),
        F.transform(_range(a), lambda k: B.ws24_low(w, units + 4 * (p + k))).alias("an_scale"),
        F.transform(_range(16 * d), lambda k: name(p + a + k)).alias("dg_name"),
        F.transform(_range(d), lambda k: B.w16(w, units + 4 * (p + a + k))).alias("dg_normal"),
        F.transform(_range(d), lambda k: B.w16(w, units + 4 * (p + a + k) + 2)).alias("dg_valid"),
    )


def channel_table(configs: DataFrame) -> DataFrame:
    """Materialized ``pmu_channels``, broadcast when small enough."""
    table = materialize(pmu_channels(configs))
    return F.broadcast(table) if table.count() <= BROADCAST_MAX_ROWS else table


def with_channels(measurements: DataFrame, channels: DataFrame) -> DataFrame:
    """Attach the PMU's channel arrays of its bound configuration."""
    ch = channels.drop("pmu_id", "format")
    return measurements.join(ch, ["source_id", "config_pos", "pmu_pos"], "left")


def frequency_hz(fmt: Column, freq: Column, fnom_hz: Column) -> Column:
    """Frequency as sent if it is a float; integers count millihertz from nominal."""
    return F.when(B.bit(fmt, 3), freq).otherwise(fnom_hz + freq / 1000)


def engineering_units(joined: DataFrame) -> DataFrame:
    """Integer readings scaled to volts, amperes, hertz and user units.

    Float formats pass through. Integer phasors: rectangular parts, or the
    polar magnitude, times scale times 1e-5; the polar angle times 1e-4 rad.
    Integer frequency: fnom + raw / 1000 Hz; ROCOF raw / 100 Hz/s. Integer
    analogs: times the channel's signed scale.
    """
    fmt = F.col("format")
    polar, phasor_float = B.bit(fmt, 0), B.bit(fmt, 1)
    analog_float, freq_float = B.bit(fmt, 2), B.bit(fmt, 3)

    def scaled_phasor(ph, i):
        scale = F.element_at("ph_scale", i + 1).cast("double")
        a = ph["a"] * scale * 1e-5
        b = F.when(polar, ph["b"] * 1e-4).otherwise(ph["b"] * scale * 1e-5)
        return F.when(phasor_float, ph).otherwise(F.struct(a.alias("a"), b.alias("b")))

    return joined.select(
        "*",
        frequency_hz(fmt, F.col("freq"), F.col("fnom_hz")).alias("freq_hz"),
        F.when(freq_float, F.col("dfreq")).otherwise(F.col("dfreq") / 100).alias("rocof"),
        F.transform("phasors", scaled_phasor).alias("eu_phasors"),
        F.transform("analogs", lambda v, i: F.when(analog_float, v).otherwise(
            v * F.element_at("an_scale", i + 1))).alias("eu_analogs"),
    )


def eu_columns() -> list:
    """Output columns of the engineering-units view."""
    return ["source_id", "pos", "pmu_pos", "ts", "freq_hz", "rocof",
            F.col("eu_phasors").alias("phasors"), F.col("eu_analogs").alias("analogs")]


def phasor_coordinates(eu: DataFrame) -> DataFrame:
    """Each phasor in both rectangular and polar form, whichever was sent."""
    rows = eu.select("source_id", "pos", "pmu_pos", "ts", "format", "ph_unit", "ph_name",
                     "config_pos", "pmu_id", F.posexplode("eu_phasors").alias("i", "p"))
    a, b = F.col("p.a"), F.col("p.b")
    polar = B.bit(F.col("format"), 0)
    nan = F.isnan(a) | F.isnan(b)
    re = F.when(polar, a * F.cos(b)).otherwise(a)
    im = F.when(polar, a * F.sin(b)).otherwise(b)
    mag = F.when(polar, a).otherwise(F.sqrt(a * a + b * b))
    ang = F.when(polar, b).otherwise(F.atan2(b, a))
    nan_lit = F.lit(math.nan)
    return rows.select(
        "source_id", "pos", "pmu_pos", (F.col("i") + 1).alias("channel_pos"), "ts",
        F.when(nan, nan_lit).otherwise(re).alias("re"),
        F.when(nan, nan_lit).otherwise(im).alias("im"),
        F.when(nan, nan_lit).otherwise(mag).alias("magnitude"),
        F.when(nan, nan_lit).otherwise(ang).alias("angle"),
        F.element_at("ph_unit", F.col("i") + 1).alias("unit_type"),
        F.element_at("ph_name", F.col("i") + 1).alias("name"),
        "config_pos", "pmu_id",
    )


def digital_channels(joined: DataFrame) -> DataFrame:
    """Each digital word as sixteen named bits with state, normal and valid."""
    words = joined.select(
        "source_id", "pos", "pmu_pos", "pmu_id", "ts", "dg_name", "dg_normal", "dg_valid",
        F.posexplode("digitals").alias("wi", "word"))
    bits = words.select("*", F.explode(_range(F.lit(16))).alias("bit"))
    shift = F.pow(F.lit(2), F.col("bit")).cast("int")

    def bit_of(v: Column) -> Column:
        return v.bitwiseAND(shift) != 0

    normal = bit_of(F.element_at("dg_normal", F.col("wi") + 1))
    state = bit_of(F.col("word"))
    return bits.select(
        "source_id", "pos", "pmu_pos", (F.col("wi") + 1).alias("word_pos"), "bit", "ts",
        F.element_at("dg_name", F.col("wi") * 16 + F.col("bit") + 1).alias("name"),
        state.alias("state"), normal.alias("normal"),
        bit_of(F.element_at("dg_valid", F.col("wi") + 1)).alias("valid"),
        (state != normal).alias("abnormal"), "pmu_id",
    )
