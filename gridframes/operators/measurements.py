"""Data frames to typed measurement rows, one per frame and PMU block.

A data frame carries no counts: its layout comes from the bound
configuration (``cfg.pmus``: per PMU its FORMAT, counts and block offset).
Decoding is one ``inline`` of that layout followed by reads of each PMU's
block, so it needs no shuffle: a frame is decoded where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframes.functions import binary as B
from gridframes.functions.blocks import block_values
from gridframes.operators.binding import event_time

MEASUREMENT_COLUMNS = [
    "source_id", "pos", "config_pos", "framesize", "idcode", "soc", "fraction",
    "time_quality", "ts", "pmu_pos", "pmu_id", "format", "stat", "freq", "dfreq",
    "phasors", "analogs", "digitals",
]

# STAT labels as the original receiver printed them: (bit clear, bit set).
ERROR_LABELS = [
    "Good Measurement",
    "PMU error. No information about data",
    "PMU in test mode (do not use values) or",
    "PMU error (do not use values)",
]
STAT_FLAGS = [
    # (column, bit, label column, label when clear, label when set)
    ("sync_lost", 13, "sync_label", "in sync with UTC", "Not in sync with UTC"),
    ("sorted_by_arrival", 12, "sort_label", "Data Sorting by timestamp", "Data Sorting by arival"),
    ("trigger", 11, "trigger_label", "Trigger detected", "No trigger"),
    ("config_pending", 10, "config_label", "Config change effected", "1 min. to config change"),
    ("data_modified", 9, "modified_label", "Data Modified", "Data not modified"),
]


def _decode_blocks(rows: DataFrame, ts: Column) -> DataFrame:
    """Rows with frame, header fields and one PMU's layout → measurement rows."""
    block = F.substring("frame", F.col("data_offset") + 1, F.col("data_size"))
    values = block_values("block", "format", "phnmr", "annmr", "dgnmr")
    read = rows.withColumn("block", block).withColumns({f"_{name}": v for name, v in values.items()})
    return read.select(
        "source_id", "pos", "config_pos", "framesize", "idcode", "soc", "fraction",
        "time_quality", ts.alias("ts"), "pmu_pos", "pmu_id", "format",
        "_scalars.stat", "_scalars.freq", "_scalars.dfreq",
        *[F.col(f"_{name}").alias(name) for name in ("phasors", "analogs", "digitals")])


def decode_measurements(bound_valid_data: DataFrame) -> DataFrame:
    """Valid data frames with a bound ``cfg`` → one row per frame and PMU."""
    rows = bound_valid_data.select(
        "source_id", "pos", "frame", "framesize", "idcode", "soc", "fraction", "time_quality",
        F.col("cfg.config_pos").alias("config_pos"), F.col("cfg.time_base").alias("time_base"),
        F.inline("cfg.pmus"))
    ts = event_time(F.col("soc"), F.col("fraction"), F.col("time_base"))
    return _decode_blocks(rows, ts)


def fixed_layout_size(num_pmu: int, phnmr: int, annmr: int, dgnmr: int, fmt: int) -> int:
    phasor = 8 if fmt & 2 else 4
    freq = 8 if fmt & 8 else 4
    analog = 4 if fmt & 4 else 2
    return 16 + num_pmu * (2 + phnmr * phasor + freq + annmr * analog + 2 * dgnmr)


def decode_fixed_layout(annotated: DataFrame, num_pmu: int = 1, phnmr: int = 3, annmr: int = 0,
                        dgnmr: int = 0, fmt: int = 0b1110,
                        time_base: int = 1_000_000) -> DataFrame:
    """Decode data frames with a layout given by the caller, no configuration.

    Takes annotated frames; keeps Data frames that pass the sync, size and
    checksum checks and whose size equals the layout's. ``config_pos`` and
    ``pmu_id`` are null; ``format`` is the parameter.
    """
    size = fixed_layout_size(num_pmu, phnmr, annmr, dgnmr, fmt)
    block = (size - 16) // num_pmu if num_pmu else 0
    ok = ((F.col("frame_type") == "Data") & F.col("reason").isNull()
          & (F.col("framesize") == size))
    layout = F.array(*[
        F.struct(F.lit(i + 1).alias("pmu_pos"), F.lit(14 + i * block).alias("data_offset"))
        for i in range(num_pmu)
    ]) if num_pmu else F.array().cast("array<struct<pmu_pos:int,data_offset:int>>")
    rows = annotated.where(ok).select(
        "source_id", "pos", "frame", "framesize", "idcode", "soc", "fraction", "time_quality",
        F.lit(None).cast("long").alias("config_pos"), F.inline(layout),
    ).select(
        "*", F.lit(None).cast("int").alias("pmu_id"), F.lit(fmt).alias("format"),
        F.lit(phnmr).alias("phnmr"), F.lit(annmr).alias("annmr"), F.lit(dgnmr).alias("dgnmr"),
        F.lit(block).alias("data_size"))
    ts = event_time(F.col("soc"), F.col("fraction"), F.lit(time_base))
    return _decode_blocks(rows, ts)


def receiver_frequency_feed(annotated: DataFrame) -> DataFrame:
    """The original receiver's query: PMU 1's frequency in its default layout.

    Every frame that passes the sync, size and checksum checks, whatever its
    type, is read as one PMU with three float rectangular phasors, so the
    float frequency sits at byte 40. Frames under 50 bytes give no row.
    """
    checked = F.col("reason").isNull() | (F.col("reason") == "unknown_type")
    return annotated.where(checked & (F.col("length") >= 50)).select(
        "source_id", "pos",
        event_time(F.col("soc"), F.col("fraction"), F.lit(1_000_000)).alias("ts"),
        B.wf32(F.col("w"), 40).alias("freq"),
    )


def decode_status(measurements: DataFrame, *keep: str) -> DataFrame:
    """Flags and labels of STAT per reading; ``keep`` names further columns to carry along."""
    stat = F.col("stat")
    code = B.bits(stat, 14, 2)
    error_label = F.element_at(F.array(*[F.lit(x) for x in ERROR_LABELS]), code + 1)
    flags, labels = [], []
    for name, n, label, clear, set_ in STAT_FLAGS:
        flags.append(B.bit(stat, n).alias(name))
        labels.append(F.when(B.bit(stat, n), set_).otherwise(clear).alias(label))
    return measurements.select(
        "source_id", "pos", "pmu_pos", "stat", code.alias("error_code"), *flags,
        error_label.alias("error_label"), *labels, *keep)


def unlocked_time(stat):
    """Code (0 to 3) of how long the device has been without time synchronization."""
    return B.bits(stat, 4, 2)


def status_details(measurements: DataFrame) -> DataFrame:
    stat = F.col("stat")
    return measurements.select(
        "source_id", "pos", "pmu_pos", "stat",
        B.bits(stat, 6, 3).alias("pmu_time_quality"),
        unlocked_time(stat).alias("unlocked_time"),
        B.bits(stat, 0, 4).alias("trigger_reason"))


def phasor_values(measurements: DataFrame) -> DataFrame:
    fmt = F.col("format")
    return measurements.select(
        "source_id", "pos", "pmu_pos", "ts", B.bit(fmt, 0).alias("polar"),
        B.bit(fmt, 1).alias("phasor_float"), F.posexplode("phasors").alias("i", "p"),
    ).select("source_id", "pos", "pmu_pos", (F.col("i") + 1).alias("channel_pos"), "ts",
             F.col("p.a").alias("a"), F.col("p.b").alias("b"), "polar", "phasor_float")


def frequency_values(measurements: DataFrame) -> DataFrame:
    return measurements.select("source_id", "pos", "pmu_pos", "ts",
                               B.bit(F.col("format"), 3).alias("freq_float"), "freq", "dfreq")


def analog_values(measurements: DataFrame) -> DataFrame:
    return measurements.select(
        "source_id", "pos", "pmu_pos", "ts", B.bit(F.col("format"), 2).alias("analog_float"),
        F.posexplode("analogs").alias("i", "value"),
    ).select("source_id", "pos", "pmu_pos", (F.col("i") + 1).alias("channel_pos"), "ts",
             "analog_float", "value")


def digital_words(measurements: DataFrame) -> DataFrame:
    return measurements.select(
        "source_id", "pos", "pmu_pos", "ts", F.posexplode("digitals").alias("i", "word"),
    ).select("source_id", "pos", "pmu_pos", (F.col("i") + 1).alias("word_pos"), "ts", "word")


def frequency_series(measurements: DataFrame, pmu_pos: int = 1) -> DataFrame:
    return measurements.where(F.col("pmu_pos") == pmu_pos).select("source_id", "pos", "ts", "freq")


def fracsec_high() -> Column:
    """The first three bytes of FRACSEC: its signed 32-bit word without the last byte."""
    high = F.col("time_quality") * 65536 + F.shiftright("fraction", 8)
    return F.when(F.col("time_quality") >= 128, high - (1 << 24)).otherwise(high)


def reading(value: Column, float_bit: int) -> Column:
    """A reading as the original receiver gives it: floats as sent, 16-bit numbers unsigned."""
    return F.when(B.bit(F.col("format"), float_bit), value).otherwise(F.pmod(value, F.lit(65536.0)))


def stat_labels() -> Column:
    """The six status texts of STAT, in the original receiver's order."""
    stat = F.col("stat")
    return F.array(F.element_at(F.array(*[F.lit(x) for x in ERROR_LABELS]), B.bits(stat, 14, 2) + 1),
                   *[F.when(B.bit(stat, n), s).otherwise(c) for _, n, _, c, s in STAT_FLAGS])


def record_fields(measurements: DataFrame) -> DataFrame:
    """The original receiver's per-frame record as a long key/value table.

    Frame keys FRAMESIZE, IDCODE, SOC and FRACSEC, then per PMU n the keys
    n-STAT, n-PHASORS, n-FREQ, n-DFREQ, n-ANALOG, n-DIGITAL. ``item`` numbers
    list elements from 1 and ``part`` names the member of a pair; ``num`` holds
    numbers and ``text`` the STAT labels.

    Numbers follow that receiver's conventions: FRACSEC is the pair of its last
    byte and its first three bytes as a signed number, and 16-bit readings are unsigned.
    """
    # A reading's lines are numbered, and each is read off by its number: building lists of entries costs far more.
    # -5 to -1 are the frame's (with its first PMU only), 0 to 5 STAT, 6 and 7 the frequency; then come the lists.
    numbered = measurements.withColumns({
        "labels": stat_labels(), "phasor_end": 8 + 2 * F.array_size("phasors")}).withColumn(
        "analog_end", F.col("phasor_end") + F.array_size("analogs"))
    first = F.when(F.col("pmu_pos") == 1, -5).otherwise(0)
    last = F.col("analog_end") + F.array_size("digitals") - 1
    lines = numbered.select("*", F.explode(F.sequence(first, last)).alias("line"))

    line, none = F.col("line"), F.lit(None)
    place = line - 8
    phasor = F.get("phasors", F.shiftright(place, 1))
    analog, digital = line - F.col("phasor_end"), line - F.col("analog_end")
    is_a = place % 2 == 0
    kinds = [  # (which lines, key, item, part, num, text)
        (line == -5, "FRAMESIZE", none, none, F.col("framesize"), none),
        (line == -4, "IDCODE", none, none, F.col("idcode"), none),
        (line == -3, "SOC", none, none, F.col("soc"), none),
        (line == -2, "FRACSEC", none, F.lit("last_byte"), F.col("fraction").bitwiseAND(255), none),
        (line == -1, "FRACSEC", none, F.lit("first_bytes"), fracsec_high(), none),
        (line < 6, "-STAT", line + 1, none, F.col("stat"), F.get("labels", line)),
        (line == 6, "-FREQ", none, none, reading(F.col("freq"), 3), none),
        (line == 7, "-DFREQ", none, none, reading(F.col("dfreq"), 3), none),
        (line < F.col("phasor_end"), "-PHASORS", F.shiftright(place, 1) + 1, F.when(is_a, "a").otherwise("b"),
         reading(F.when(is_a, phasor["a"]).otherwise(phasor["b"]), 1), none),
        (line < F.col("analog_end"), "-ANALOG", analog + 1, none, reading(F.get("analogs", analog), 2), none),
        (F.lit(True), "-DIGITAL", digital + 1, none, F.get("digitals", digital), none),
    ]

    def pick(values: list[Column], kind: str) -> Column:
        """The value that belongs to the line's kind."""
        out = F.lit(None).cast(kind)
        for (applies, *_), value in reversed(list(zip(kinds, values))):
            out = F.when(applies, value.cast(kind)).otherwise(out)
        return out

    names, items, parts, nums, texts = list(zip(*kinds))[1:]
    name = pick([F.lit(n) for n in names], "string")
    return lines.select(
        "source_id", "pos", "pmu_pos", "ts",
        F.when(line < 0, name).otherwise(F.concat(F.col("pmu_pos").cast("string"), name)).alias("key"),
        pick(items, "int").alias("item"), pick(parts, "string").alias("part"),
        pick(nums, "double").alias("num"), pick(texts, "string").alias("text"))
