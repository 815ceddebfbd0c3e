"""Configuration frames too short for their fixed fields are rejected, not fatal."""
import binascii
import struct

from gridframes.operators.configs import decode_configs
from gridframes.operators.frames import annotate
from gridframes.plans.pipeline import decode_frames


def config_frame(size):
    body = (struct.pack(">HHHIIIH", 0xAA31, size, 7, 1_772_000_000, 0, 1_000_000, 1) + bytes(size))[:size - 2]
    return bytearray(body + struct.pack(">H", binascii.crc_hqx(body, 0xFFFF)))


def test_short_config_frames_are_bad_configs(spark):
    rows = [("a", 100 * n, config_frame(n), None) for n in range(16, 31)]
    raw = spark.createDataFrame(rows, "source_id string, pos long, frame binary, received_at timestamp")
    decoded = decode_frames(raw)
    assert {r.pos: r.reason for r in decoded.rejects.collect()} == {100 * n: "bad_config" for n in range(16, 31)}
    assert decoded.configs.count() == 0 and decoded.measurements.count() == 0
