"""CRC-CCITT and 16-bit words of frame bytes, as Arrow-batched UDFs.

Spark has no CRC-16 built in. The checksum of a synchrophasor frame is
CRC-16 with polynomial 0x1021, initial value 0xFFFF, no reflection and no
final XOR (``binascii.crc_hqx`` with seed 0xFFFF computes exactly that;
the ASCII text ``123456789`` gives 0x29B1). It covers every byte but the
last two, which hold the stored checksum.

The same pass also returns each frame's big-endian 16-bit words
(read with NumPy), from which every header, configuration and data
field is read with ``get``. Producing the words inside the UDF keeps
them a plain input column for the optimizer: filters on fields derived from
them are never rewritten into repeated conversions of the frame.
"""

from __future__ import annotations

import sys

import binascii
import functools
import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CRC_SEED = 0xFFFF


def crc_ccitt_bytes(data: bytes) -> int:
    return binascii.crc_hqx(data, CRC_SEED)


def crc_of_bodies(frames: pd.Series) -> pd.Series:
    """CRC of each frame's bytes but the last two (null under 2 bytes)."""
    out = [
        None if f is None or len(f) < 2 else binascii.crc_hqx(f[:-2], CRC_SEED)
        for f in frames
    ]
    return pd.Series(out, dtype="Int32")


@functools.cache
def _crc_udf():
    return F.pandas_udf(crc_of_bodies, "int")


def crc_computed(frame) -> Column:
    """CRC of all bytes except the last two; null for frames under 2 bytes."""
    return _crc_udf()(F.col(frame) if isinstance(frame, str) else frame)


def octets_of(frames: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buffer that holds a batch's frames, and the offset in it at which each starts (and the last one ends)."""
    frames = frames.cast(pa.large_binary())
    _, offsets, data = frames.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(frames) + 1, 8 * frames.offset) if len(frames) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(memoryview(data or b""), np.uint8)


def words_and_crc_of(frames: pa.Array) -> pa.Array:
    """Per frame: CRC of all bytes but the last two, and its 16-bit words
    (an odd trailing byte becomes a last word holding just that byte).

    The words of a whole batch are read at once from the buffer that holds its frames."""
    missing = frames.is_null().to_numpy(zero_copy_only=False)
    offsets, data = octets_of(frames)
    view = memoryview(data)
    crcs = [binascii.crc_hqx(view[a:b - 2], CRC_SEED) if b - a >= 2 else None for a, b in itertools.pairwise(offsets.tolist())]

    sizes = np.diff(offsets)
    ends = np.concatenate([[0], np.cumsum((sizes + 1) // 2)])
    octets = data[offsets[0]:offsets[-1]]
    # A zero before the last byte of a frame of odd length makes a word of that byte alone.
    alone = offsets[1:][sizes % 2 == 1] - offsets[0] - 1
    words = np.insert(octets, alone, 0).view(">u2").astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words), mask=pa.array(missing))
    return pa.StructArray.from_arrays([pa.array(crcs, pa.int32()), lists], ["crc", "words"])


@functools.cache
def _words_udf():
    # Marked non-deterministic only so that the optimizer never copies the
    # call into pushed-down filters (which would run it twice per row).
    return F.arrow_udf(words_and_crc_of, "struct<crc:int,words:array<int>>").asNondeterministic()


def words_and_crc(frame) -> Column:
    """Struct of ``crc`` (as ``crc_computed``) and ``words`` of each frame."""
    return _words_udf()(F.col(frame) if isinstance(frame, str) else frame)
