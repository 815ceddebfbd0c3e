"""Frame-level operators: type, checksum, common header and validation.

All of these are column expressions over a ``frames`` DataFrame
``(source_id, pos, frame, ...)``: they add columns and never shuffle.
The only Python on this path is the vectorized CRC UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframes.functions import binary as B
from gridframes.functions.crc import crc_computed, words_and_crc

# Frame types by bits 6-4 of the second sync byte; 6 and 7 are reserved.
FRAME_TYPES = {
    0: "Data",
    1: "Header",
    2: "Config-1",
    3: "Config-2",
    4: "Command",
    5: "Config-3",
}

# Reject reasons, in the order they are tested (the first that holds wins).
REASONS = [
    "bad_sync",
    "truncated",
    "bad_size",
    "bad_crc",
    "unknown_type",
    "bad_config",
    "no_config",
    "layout_mismatch",
]

# Smallest frame: header (14 bytes) plus checksum (2 bytes).
MIN_FRAME = 16


def _type_of(lead: Column, second: Column, length: Column) -> tuple[Column, Column]:
    kind = B.bits(second, 4, 3)
    label = F.lit("Error")
    for code, name in sorted(FRAME_TYPES.items(), reverse=True):
        label = F.when(kind == code, F.lit(name)).otherwise(label)
    is_sync = (length >= 2) & (lead == 0xAA)
    frame_type = F.when(~is_sync, F.lit("Error")).when(
        second.bitwiseAND(128) != 0, F.lit("Error")).otherwise(label)
    version = F.when(is_sync, second.bitwiseAND(15))
    return frame_type, version


def frame_type_of(hx: Column, length: Column) -> tuple[Column, Column]:
    """(frame_type, version) from the sync word; 'Error' when it is not one."""
    return _type_of(B.u8(hx, 0), B.u8(hx, 1), length)


def annotate(frames: DataFrame) -> DataFrame:
    """Add words, length, type, checksum and header fields to frames.

    Adds: ``w`` (the frame's 16-bit words, for the field readers),
    ``length``, ``framesize``, ``frame_type``, ``version``, ``crc_read``,
    ``crc_computed``, ``crc_ok``, ``idcode``, ``soc``, ``fraction``,
    ``time_quality`` and ``reason``: the first of bad_sync, truncated,
    bad_size, bad_crc and unknown_type that holds. The configuration-dependent
    reasons are added by the binder.
    """
    df = frames.withColumn("_wc", words_and_crc("frame")).select(
        "*", F.col("_wc.words").alias("w"), F.length("frame").alias("length"),
        F.col("_wc.crc").alias("crc_computed")).drop("_wc")
    w, length = F.col("w"), F.col("length")
    lead = B.w8_high(w, 0)
    second = B.w16(w, 0).bitwiseAND(255)
    frame_type, version = _type_of(lead, second, length)
    has_header = length >= 14
    crc_read = (F.when(length < 2, F.lit(None).cast("int"))
                .when(length % 2 == 0, B.w16(w, length - 2))
                .otherwise(B.u16(F.hex("frame"), length - 2)))
    df = df.select(
        "*",
        F.when(length >= 4, B.w16(w, 2)).alias("framesize"),
        frame_type.alias("frame_type"),
        version.alias("version"),
        crc_read.alias("crc_read"),
        F.when(has_header, B.w16(w, 4)).alias("idcode"),
        F.when(has_header, B.w32(w, 6)).alias("soc"),
        F.when(has_header, B.w8_high(w, 10)).alias("time_quality"),
        F.when(has_header, B.w24_low(w, 10)).alias("fraction"),
    )
    crc_ok = F.coalesce(F.col("crc_read") == F.col("crc_computed"), F.lit(False))
    n = F.col("framesize")
    reason = (
        F.when((length < 4) | (lead != 0xAA), F.lit("bad_sync"))
        .when(length < n, F.lit("truncated"))
        .when((n < MIN_FRAME) | (length > n), F.lit("bad_size"))
        .when(~crc_ok, F.lit("bad_crc"))
        .when(F.col("frame_type") == "Error", F.lit("unknown_type"))
    )
    return df.withColumn("crc_ok", crc_ok).withColumn("reason", reason)


def classify_frames(frames: DataFrame) -> DataFrame:
    hx, length = F.hex("frame"), F.length("frame")
    frame_type, version = frame_type_of(hx, length)
    return frames.select("source_id", "pos", frame_type.alias("frame_type"),
                         version.cast("int").alias("version"))


def check_crc(frames: DataFrame) -> DataFrame:
    length = F.length("frame")
    crc_read = F.when(length >= 2, B.u16(F.hex("frame"), length - 2))
    df = frames.select("source_id", "pos", crc_read.alias("crc_read"),
                       crc_computed("frame").alias("crc_computed"))
    return df.withColumn(
        "crc_ok", F.coalesce(F.col("crc_read") == F.col("crc_computed"), F.lit(False)))


def decode_headers(frames: DataFrame) -> DataFrame:
    """Common header of every frame that starts with 0xAA and has 14 bytes."""
    hx = F.col("hx")
    df = frames.withColumn("hx", F.hex("frame")).where(
        (F.length("frame") >= 14) & (B.u8(hx, 0) == 0xAA))
    return df.select(
        "source_id", "pos",
        B.u16(hx, 2).alias("framesize"),
        B.u16(hx, 4).alias("idcode"),
        B.u32(hx, 6).alias("soc"),
        B.u8(hx, 10).alias("time_quality"),
        B.u24_low(hx, 10).alias("fraction"),
    )


def command_frames(annotated: DataFrame) -> DataFrame:
    """Valid command frames with their command word (u16 at byte 14)."""
    return annotated.where((F.col("frame_type") == "Command") & F.col("reason").isNull()).select(
        "source_id", "pos", "idcode", "soc", B.w16(F.col("w"), 14).alias("command"))


def header_messages(annotated: DataFrame) -> DataFrame:
    """Free text of valid header frames: bytes 14 up to the checksum."""
    valid = annotated.where((F.col("frame_type") == "Header") & F.col("reason").isNull())
    return valid.select(
        "source_id", "pos", "idcode", "soc",
        B.latin1_text(F.col("frame"), 14, F.col("length") - 16).alias("text"),
    )


# Reference SQL (DuckDB) for ``classify_frames`` over a ``pmu_frames`` view.
CLASSIFY_FRAMES_SQL = """
WITH f AS (SELECT source_id, pos, min(frame) AS frame FROM pmu_frames GROUP BY source_id, pos),
h AS (SELECT source_id, pos, octet_length(frame) AS n, hex(frame) AS hx FROM f),
b AS (SELECT source_id, pos, n, substr(hx, 1, 2) AS lead,
             CASE WHEN n >= 2 THEN ('0x' || substr(hx, 3, 2))::INTEGER END AS s FROM h)
SELECT source_id, pos,
       CASE WHEN n < 2 OR lead <> 'AA' THEN 'Error'
            WHEN (s & 128) <> 0 THEN 'Error'
            ELSE CASE (s >> 4) & 7 WHEN 0 THEN 'Data' WHEN 1 THEN 'Header'
                 WHEN 2 THEN 'Config-1' WHEN 3 THEN 'Config-2' WHEN 4 THEN 'Command'
                 WHEN 5 THEN 'Config-3' ELSE 'Error' END END AS frame_type,
       CASE WHEN n < 2 OR lead <> 'AA' THEN NULL ELSE s & 15 END AS version
FROM b
"""

# Reference SQL (DuckDB) for ``decode_headers`` over a ``pmu_frames`` view.
DECODE_HEADERS_SQL = """
WITH f AS (SELECT source_id, pos, min(frame) AS frame FROM pmu_frames GROUP BY source_id, pos),
h AS (SELECT source_id, pos, hex(frame) AS hx FROM f
      WHERE octet_length(frame) >= 14 AND substr(hex(frame), 1, 2) = 'AA')
SELECT source_id, pos,
       ('0x' || substr(hx, 5, 4))::INTEGER AS framesize,
       ('0x' || substr(hx, 9, 4))::INTEGER AS idcode,
       ('0x' || substr(hx, 13, 8))::BIGINT AS soc,
       ('0x' || substr(hx, 21, 2))::INTEGER AS time_quality,
       ('0x' || substr(hx, 23, 6))::INTEGER AS fraction
FROM h
"""
