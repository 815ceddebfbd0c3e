"""Column functions against struct.unpack."""

import math
import random
import struct

import pyarrow as pa
from pyspark.sql import functions as F

from gridframes.functions import binary as B
from gridframes.functions.crc import crc_ccitt_bytes, words_and_crc_of


def test_crc_check_value():
    assert crc_ccitt_bytes(b"123456789") == 0x29B1


def test_f32_widening_is_exact(spark):
    rng = random.Random(3)
    words = [0, 0x80000000, 0x7F800000, 0xFF800000, 0x7FC00000, 0x00000001, 0x807FFFFF,
             0x3F800000] + [rng.getrandbits(32) for _ in range(3000)]
    df = spark.createDataFrame([(struct.pack(">I", w),) for w in words], "b binary")
    got = df.select(B.f32(F.hex("b"), 0).alias("v"), "b").collect()
    for row in got:
        want = struct.unpack(">f", row.b)[0]
        if math.isnan(want):
            assert math.isnan(row.v)
        else:
            assert row.v == want and math.copysign(1, row.v) == math.copysign(1, want)


def test_integer_readers(spark):
    raw = bytes([0xE3, 0x6A, 0xFF, 0xFF, 0xFF, 0xFF, 0x00, 0x10])
    df = spark.createDataFrame([(raw,)], "b binary").select(F.hex("b").alias("h"))
    r = df.select(B.u16("h", 0).alias("u"), B.i16("h", 0).alias("i"), B.u32("h", 2).alias("w"),
                  B.s24_low("h", 2).alias("s"), B.u8("h", 7).alias("b")).collect()[0]
    assert (r.u, r.i, r.w, r.s, r.b) == (58218, -7318, 0xFFFFFFFF, -1, 16)


def test_latin1_text_trims_edges(spark):
    raw = b"\x00 St\xe9 A \x00\x00"
    df = spark.createDataFrame([(raw,)], "b binary")
    assert df.select(B.latin1_text("b", 0, len(raw)).alias("t")).first().t == "Sté A"


def test_words_of_a_batch():
    frames = [b"", b"\x01", None, b"\x01\x02\x03", b"\xff\xfe", b"123456789\x00\x00", b"\x00"]
    want = [None if f is None else [int.from_bytes(f[i:i + 2]) for i in range(0, len(f), 2)] for f in frames]
    for first in (0, 3):
        got = words_and_crc_of(pa.array(frames, pa.binary())[first:]).to_pylist()
        assert [r["words"] for r in got] == want[first:]
        assert [r["crc"] for r in got][5 - first] == 0x29B1 and got[-1]["crc"] is None
    assert words_and_crc_of(pa.array([], pa.binary())).to_pylist() == []


def test_a_float_reads_its_bits_once(spark):
    assert str(B.wf32(F.col("w"), 4)).count("65536") == 1
