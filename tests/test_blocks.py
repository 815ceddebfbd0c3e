"""Readings of PMU data blocks of any layout, read for a whole batch at once (made-up values)."""
import math
import struct

import pyarrow as pa
from pyspark.sql import functions as F

from gridframes.functions.blocks import analogs_of, digitals_of, phasors_of, scalars_of
from gridframes.operators.binding import event_time
from gridframes.operators.measurements import decode_measurements

FLOATS = struct.pack(">HffffffHH", 0x8001, 1.5, -2.25, 60.0, math.nan, -0.0, math.inf, 7, 65535)
WHOLE = struct.pack(">HHhhhhhhH", 3, 65535, -1, 40000 - 65536, -4, -5, 6, -7, 9)


def test_blocks_of_different_layouts():
    # All floats with 1 phasor, 2 analogs, 2 words; 16-bit polar with 2 phasors, 1 word; no channel at all.
    blocks = pa.array([b"skipped!", FLOATS, WHOLE, struct.pack(">Hhh", 1, -2, 3)], pa.binary()).slice(1)
    fmt, p, a, d = (pa.array(x, pa.int32()) for x in ([15, 1, 0], [1, 2, 0], [2, 0, 0], [2, 1, 0]))
    assert [tuple(r.values()) for r in scalars_of(blocks, fmt, p).to_pylist()[1:]] == [(3, -5.0, 6.0), (1, -2.0, 3.0)]
    first = scalars_of(blocks, fmt, p)[0].as_py()
    assert first["stat"] == 0x8001 and first["freq"] == 60.0 and math.isnan(first["dfreq"])
    assert phasors_of(blocks, fmt, p).to_pylist() == [
        [{"a": 1.5, "b": -2.25}], [{"a": 65535.0, "b": -1.0}, {"a": 40000.0, "b": -4.0}], []]
    analogs = analogs_of(blocks, fmt, p, a).to_pylist()
    assert analogs == [[0.0, math.inf], [], []] and math.copysign(1, analogs[0][0]) == -1
    assert digitals_of(blocks, fmt, p, a, d).to_pylist() == [[7, 65535], [65529], []]
    assert scalars_of(blocks[:0], fmt[:0], p[:0]).to_pylist() == []


def test_readings_need_only_the_frame(spark):
    """Frames are stored without their words; their readings come from the bytes."""
    pmus = "array(named_struct('pmu_pos', 1, 'pmu_id', 7, 'format', 15, 'phnmr', 1, 'annmr', 2, 'dgnmr', 2, 'data_offset', 14, 'data_size', 30))"
    frames = spark.createDataFrame([("a", 0, bytearray(bytes(14) + FLOATS + bytes(2)))], "source_id string, pos long, frame binary").selectExpr(
        "*", "46 framesize", "7 idcode", "5L soc", "3 fraction", "0 time_quality", f"named_struct('config_pos', 0L, 'time_base', 10, 'pmus', {pmus}) cfg")
    row = decode_measurements(frames).first()
    assert (row.stat, row.freq, row.analogs, row.digitals) == (0x8001, 60.0, [0.0, math.inf], [7, 65535])


def test_time_is_worked_out_once(spark):
    """The expression of a time stays small, however often a report mentions it."""
    assert str(event_time(F.col("soc"), F.col("fraction"), F.col("base"))).count("fraction") == 1
