"""Config-2 frames: decoding, per-PMU blocks, channels and a text report.

A Config-2 frame carries the layout of the data frames that follow it: per
PMU, the number format and the counts of phasors (P), analogs (A) and
digital words (D). Blocks have variable size (30 + 20P + 20A + 260D bytes),
so their offsets are found with one ``aggregate`` walk per frame; everything
else is ``transform`` / ``inline`` over the resulting array, in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframes.functions import binary as B

# Block-relative byte offsets inside a Config-2 PMU block.
_STATION, _IDCODE, _FORMAT, _PHNMR, _ANNMR, _DGNMR, _CHNAM = 0, 16, 18, 20, 22, 24, 26

# Analog unit kinds by the top byte of ANUNIT; other values are 'Other'.
ANALOG_KINDS = {0: "PoW", 1: "RMS", 2: "Peak"}

PMU_FIELDS = [
    "pmu_pos", "block_offset", "station", "pmu_id", "format", "phnmr", "annmr",
    "dgnmr", "fnom_word", "fnom_hz", "cfgcnt", "data_offset", "data_size",
]


#: Bytes of a Config-2 frame without any PMU; shorter frames lack fields that are always there.
SMALLEST_CONFIG = 24


def _range(n: Column) -> Column:
    """[0, n) as an array; empty for n <= 0 (unlike ``sequence``)."""
    return F.transform(F.array_repeat(F.lit(0), n), lambda x, i: i)


def block_offsets(w: Column, framesize: Column) -> Column:
    """Offsets of the PMU blocks plus the end of the last one, or null.

    Walks NUM_PMU blocks from byte 20. A block whose counts cannot be read
    inside the frame poisons the walk with -1. Null when NUM_PMU blocks of the
    minimum size (30 bytes) cannot fit, which also bounds the walk's length.
    """
    long_enough = framesize >= SMALLEST_CONFIG
    num_pmu = F.when(long_enough, B.w16(w, 18)).otherwise(0)

    def step(acc, _):
        last = F.element_at(acc, -1)
        readable = (last >= 0) & (last + _CHNAM <= framesize - 4)
        size = (30 + 20 * B.w16(w, last + _PHNMR) + 20 * B.w16(w, last + _ANNMR)
                + 260 * B.w16(w, last + _DGNMR))
        return F.concat(acc, F.array(F.when(readable, last + size).otherwise(F.lit(-1))))

    walk = F.aggregate(F.array_repeat(F.lit(0), num_pmu), F.array(F.lit(20)), step)
    return F.when(long_enough & (24 + 30 * num_pmu <= framesize), walk)


def config_is_valid(w: Column, framesize: Column, offsets: Column) -> Column:
    """TIME_BASE non-zero and the blocks fill the frame exactly."""
    return F.when(framesize >= SMALLEST_CONFIG, (B.w24_low(w, 14) != 0) & F.coalesce(
        F.element_at(offsets, -1) == framesize - 4, F.lit(False))).otherwise(False)


def data_block_size(fmt: Column, p: Column, a: Column, d: Column) -> Column:
    """Bytes of one PMU's block in a data frame, from FORMAT and counts."""
    phasor = F.when(B.bit(fmt, 1), 8).otherwise(4)
    freq = F.when(B.bit(fmt, 3), 8).otherwise(4)
    analog = F.when(B.bit(fmt, 2), 4).otherwise(2)
    return 2 + p * phasor + freq + a * analog + 2 * d


def _pmu_blocks(frame: Column, w: Column, offsets: Column) -> Column:
    """Array of per-PMU structs, data-block offsets included."""
    n = F.size(offsets) - 1

    def block(_, i):
        o = F.element_at(offsets, i + 1)
        end = F.element_at(offsets, i + 2)
        fmt = B.w16(w, o + _FORMAT)
        p, a, d = B.w16(w, o + _PHNMR), B.w16(w, o + _ANNMR), B.w16(w, o + _DGNMR)
        fnom = B.w16(w, end - 4)
        return F.struct(
            (i + 1).alias("pmu_pos"),
            o.alias("block_offset"),
            B.latin1_text(frame, o + _STATION, 16).alias("station"),
            B.w16(w, o + _IDCODE).alias("pmu_id"),
            fmt.alias("format"),
            p.alias("phnmr"), a.alias("annmr"), d.alias("dgnmr"),
            fnom.alias("fnom_word"),
            F.when(B.bit(fnom, 0), 50).otherwise(60).alias("fnom_hz"),
            B.w16(w, end - 2).alias("cfgcnt"),
            data_block_size(fmt, p, a, d).alias("data_size"),
        )

    return F.transform(_range(n), block)


def _with_data_offsets(blocks: Column) -> Column:
    """Add ``data_offset``: 14 plus the data-block sizes of earlier PMUs."""
    starts = F.aggregate(
        blocks, F.array(F.lit(14)),
        lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["data_size"])))
    return F.transform(blocks, lambda b, i: b.withField("data_offset", F.element_at(starts, i + 1)))


def decode_configs(annotated: DataFrame) -> DataFrame:
    """One row per valid Config-2 frame, with its PMU blocks in ``pmus``.

    Input is annotated frames (see ``frames.annotate``); output keeps only
    Config-2 frames that pass every check, bad_config included. Columns:
    source_id, pos, framesize, idcode, soc, fraction, time_quality, time_base,
    num_pmu, data_rate, pmus, data_frame_size, frame.
    """
    cfg = annotated.where((F.col("frame_type") == "Config-2") & F.col("reason").isNull())
    cfg = cfg.withColumn("offsets", block_offsets(F.col("w"), F.col("framesize")))
    cfg = cfg.where(config_is_valid(F.col("w"), F.col("framesize"), F.col("offsets")))
    w = F.col("w")
    cfg = cfg.select(
        "source_id", "pos", "framesize", "idcode", "soc", "fraction", "time_quality",
        B.w24_low(w, 14).alias("time_base"),
        B.w16(w, 18).alias("num_pmu"),
        B.wi16(w, F.col("framesize") - 4).alias("data_rate"),
        _pmu_blocks(F.col("frame"), w, F.col("offsets")).alias("blocks"),
        "frame",
    )
    # Each step reads the previous step's column, so no array expression is
    # inlined twice into the next one.
    cfg = cfg.withColumn("pmus", _with_data_offsets(F.col("blocks"))).drop("blocks")
    return cfg.withColumn(
        "data_frame_size",
        F.aggregate("pmus", F.lit(16), lambda acc, b: acc + b["data_size"]),
    )


CONFIG_COLUMNS = ["source_id", "pos", "framesize", "idcode", "soc", "fraction",
                  "time_quality", "time_base", "num_pmu", "data_rate"]


def pmu_blocks(configs: DataFrame) -> DataFrame:
    """One row per PMU block, keeping the config frame for channel-level reads."""
    return configs.select(
        "source_id", F.col("pos").alias("config_pos"), "frame", F.inline("pmus"))


def pmu_configs(configs: DataFrame) -> DataFrame:
    return pmu_blocks(configs).select(
        "source_id", "config_pos", "pmu_pos", "station", "pmu_id", "format", "phnmr",
        "annmr", "dgnmr", "fnom_hz", "cfgcnt", "data_offset")


def pmu_formats(configs: DataFrame) -> DataFrame:
    fmt = F.col("format")
    return pmu_blocks(configs).select(
        "source_id", "config_pos", "pmu_pos", "format",
        B.bit(fmt, 3).alias("freq_float"), B.bit(fmt, 2).alias("analog_float"),
        B.bit(fmt, 1).alias("phasor_float"), B.bit(fmt, 0).alias("polar"))


def fnom_label(hz: Column) -> Column:
    return F.concat(hz.cast("string"), F.lit(" Hz."))


def nominal_frequency(configs: DataFrame) -> DataFrame:
    return pmu_blocks(configs).select(
        "source_id", "config_pos", "pmu_pos", "fnom_word", "fnom_hz",
        fnom_label(F.col("fnom_hz")).alias("fnom_label"))


def _names_start(o: Column) -> Column:
    return o + _CHNAM


def _units_start(o: Column, p: Column, a: Column, d: Column) -> Column:
    return o + _CHNAM + 16 * (p + a + 16 * d)


def channel_names(configs: DataFrame) -> DataFrame:
    """Every 16-byte channel name: P phasors, A analogs, then 16 per digital word."""
    blocks = pmu_blocks(configs)
    p, a, d = F.col("phnmr"), F.col("annmr"), F.col("dgnmr")
    exploded = blocks.select(
        "source_id", "config_pos", "pmu_pos", "frame", "block_offset", "phnmr", "annmr",
        F.explode(_range(p + a + 16 * d)).alias("k"))
    k = F.col("k")
    kind = F.when(k < p, "phasor").when(k < p + a, "analog").otherwise("digital")
    channel_pos = F.when(k < p, k + 1).when(k < p + a, k - p + 1).otherwise(k - p - a + 1)
    digital = kind == "digital"
    return exploded.select(
        "source_id", "config_pos", "pmu_pos",
        kind.alias("kind"),
        channel_pos.alias("channel_pos"),
        F.when(digital, F.floor((channel_pos - 1) / 16) + 1).cast("int").alias("word_pos"),
        F.when(digital, (channel_pos - 1) % 16).cast("int").alias("bit"),
        B.latin1_text(F.col("frame"), _names_start(F.col("block_offset")) + 16 * k, 16).alias("name"),
    )


def _unit_rows(configs: DataFrame, count: Column, skip: Column) -> DataFrame:
    """One row per 4-byte unit word, ``skip`` words after the unit area starts."""
    blocks = pmu_blocks(configs)
    start = _units_start(F.col("block_offset"), F.col("phnmr"), F.col("annmr"), F.col("dgnmr"))
    rows = blocks.select(
        "source_id", "config_pos", "pmu_pos", "format", B.words(F.col("frame")).alias("w"),
        (start + 4 * skip).alias("area"), F.explode(_range(count)).alias("k"))
    return rows.withColumn("at", F.col("area") + 4 * F.col("k"))


def phasor_units(configs: DataFrame) -> DataFrame:
    rows = _unit_rows(configs, F.col("phnmr"), F.lit(0))
    w, at = F.col("w"), F.col("at")
    return rows.select(
        "source_id", "config_pos", "pmu_pos", (F.col("k") + 1).alias("channel_pos"),
        F.when(B.w8_high(w, at) == 0, "V").otherwise("I").alias("unit_type"),
        F.when(B.bit(F.col("format"), 1), 0).otherwise(B.w24_low(w, at)).alias("scale"),
        B.w32(w, at).alias("raw"),
    )


def analog_kind(top: Column) -> Column:
    """Analog unit kind from the top byte of its ANUNIT word."""
    kind = F.lit("Other")
    for code, name in sorted(ANALOG_KINDS.items(), reverse=True):
        kind = F.when(top == code, name).otherwise(kind)
    return kind


def analog_units(configs: DataFrame) -> DataFrame:
    rows = _unit_rows(configs, F.col("annmr"), F.col("phnmr"))
    w, at = F.col("w"), F.col("at")
    return rows.select(
        "source_id", "config_pos", "pmu_pos", (F.col("k") + 1).alias("channel_pos"),
        analog_kind(B.w8_high(w, at)).alias("unit_type"), B.ws24_low(w, at).alias("scale"))


def digital_units(configs: DataFrame) -> DataFrame:
    rows = _unit_rows(configs, F.col("dgnmr"), F.col("phnmr") + F.col("annmr"))
    w, at = F.col("w"), F.col("at")
    return rows.select(
        "source_id", "config_pos", "pmu_pos", (F.col("k") + 1).alias("word_pos"),
        B.w16(w, at).alias("normal"), B.w16(w, at + 2).alias("valid"))


def _line(key, value) -> Column:
    key = F.lit(key) if isinstance(key, str) else key
    return F.struct(key.alias("key"), value.cast("string").alias("value"))


def config_report(configs: DataFrame) -> DataFrame:
    """Every configuration as ordered (key, value) text lines, in wire order."""
    frame = F.col("frame")
    w = B.words(frame)

    def pmu_lines(b):
        prefix = F.concat(b["pmu_pos"].cast("string"), F.lit("-"))
        o = b["block_offset"]
        p, a, d = b["phnmr"], b["annmr"], b["dgnmr"]
        names = F.transform(_range(p + a + 16 * d),
                            lambda k: B.latin1_text(frame, o + _CHNAM + 16 * k, 16))
        units = _units_start(o, p, a, d)
        phunit = F.transform(_range(p), lambda k: F.struct(
            F.when(B.w8_high(w, units + 4 * k) == 0, "V").otherwise("I").alias("type"),
            B.w8_high(w, units + 4 * k).alias("code"),
            B.w24_low(w, units + 4 * k).alias("scale")))
        anunit = F.transform(_range(a), lambda k: F.struct(
            B.w8_high(w, units + 4 * p + 4 * k).alias("type"),
            B.ws24_low(w, units + 4 * p + 4 * k).alias("scale")))
        digunit = F.transform(_range(d), lambda k: F.struct(
            B.w16(w, units + 4 * (p + a + k)).alias("normal"),
            B.w16(w, units + 4 * (p + a + k) + 2).alias("valid")))
        fmt = b["format"]
        fmt_text = F.format_string(
            "%d (freq %s, analog %s, phasor %s, %s)", fmt,
            F.when(B.bit(fmt, 3), "float").otherwise("int"),
            F.when(B.bit(fmt, 2), "float").otherwise("int"),
            F.when(B.bit(fmt, 1), "float").otherwise("int"),
            F.when(B.bit(fmt, 0), "polar").otherwise("rectangular"))
        return F.array(
            _line(F.concat(prefix, F.lit("STN")), F.to_json(F.array(b["station"]))),
            _line(F.concat(prefix, F.lit("IDCODE")), b["pmu_id"]),
            _line(F.concat(prefix, F.lit("FORMAT")), fmt_text),
            _line(F.concat(prefix, F.lit("PHNMR")), p),
            _line(F.concat(prefix, F.lit("ANNMR")), a),
            _line(F.concat(prefix, F.lit("DGNMR")), d),
            _line(F.concat(prefix, F.lit("CHNAM")), F.to_json(names)),
            _line(F.concat(prefix, F.lit("PHUNIT")), F.to_json(phunit)),
            _line(F.concat(prefix, F.lit("ANUNIT")), F.to_json(anunit)),
            _line(F.concat(prefix, F.lit("DIGUNIT")), F.to_json(digunit)),
            _line(F.concat(prefix, F.lit("FNOM")),
                  F.format_string("%s (word %d)", fnom_label(b["fnom_hz"]), b["fnom_word"])),
            _line(F.concat(prefix, F.lit("CFGCNT")), b["cfgcnt"]),
        )

    header = F.array(
        _line("FRAMESIZE", F.col("framesize")),
        _line("IDCODE", F.col("idcode")),
        _line("SOC", F.col("soc")),
        _line("FRACSEC", F.format_string("quality %d, fraction %d",
                                         F.col("time_quality"), F.col("fraction"))),
        _line("TIME_BASE", F.col("time_base")),
        _line("NUM_PMU", F.col("num_pmu")),
    )
    lines = F.concat(header, F.flatten(F.transform("pmus", pmu_lines)),
                     F.array(_line("DATA_RATE", F.col("data_rate"))))
    return configs.select("source_id", "pos", F.posexplode(lines).alias("i", "line")).select(
        "source_id", "pos", (F.col("i") + 1).alias("ordinal"),
        F.col("line.key").alias("key"), F.col("line.value").alias("value"))
