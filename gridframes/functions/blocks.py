"""Readings of PMU data blocks, as Arrow-batched UDFs.

A data block holds STAT, the phasors, FREQ, DFREQ, the analogs and the digital
words of one PMU at one instant, without any counts: its FORMAT word and the
counts come from the configuration. Each UDF reads one part of all blocks of a
batch at once with NumPy, so a query that leaves a part out does not pay for it.

Callers pass blocks of exactly the size that their layout gives.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframes.functions.crc import octets_of

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For lists of these lengths: their offsets, and the list and place of every element."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    return offsets, owner, np.arange(offsets[-1]) - offsets[owner]


class Blocks:
    """The 16-bit words of a batch's blocks and where in them each part of a block starts."""

    def __init__(self, blocks: pa.Array, formats: pa.Array, *counts: pa.Array):
        offsets, data = octets_of(blocks)
        self.words = data[offsets[0]:offsets[-1]].view(">u2").astype(np.uint16)
        self.stat = (offsets[:-1] - offsets[0]) // 2
        formats = formats.to_numpy(zero_copy_only=False)
        self.polar, self.phasor_float, self.analog_float, self.freq_float = ((formats >> n) & 1 == 1 for n in range(4))
        self.counts = [c.to_numpy(zero_copy_only=False) for c in counts]
        self.phasors = self.stat + 1
        self.freq = self.phasors + self.counts[0] * np.where(self.phasor_float, 4, 2)
        self.analogs = self.freq + np.where(self.freq_float, 4, 2)

    def numbers(self, at: np.ndarray, is_float: np.ndarray, unsigned: np.ndarray | bool = False) -> np.ndarray:
        """IEEE singles or 16-bit numbers at the words ``at``, as doubles."""
        word = self.words[at]
        out = np.where(unsigned, word.astype(np.float64), word.view(np.int16))
        bits = word[is_float].astype(np.uint32) << 16 | self.words[at[is_float] + 1]
        with np.errstate(invalid="ignore"):
            out[is_float] = bits.view(np.float32)
        return out


def scalars_of(blocks: pa.Array, formats: pa.Array, phasors: pa.Array) -> pa.Array:
    b = Blocks(blocks, formats, phasors)
    dfreq = b.freq + np.where(b.freq_float, 2, 1)
    return pa.StructArray.from_arrays(
        [pa.array(b.words[b.stat], pa.int32()), pa.array(b.numbers(b.freq, b.freq_float)), pa.array(b.numbers(dfreq, b.freq_float))],
        ["stat", "freq", "dfreq"])


def phasors_of(blocks: pa.Array, formats: pa.Array, phasors: pa.Array) -> pa.Array:
    b = Blocks(blocks, formats, phasors)
    offsets, owner, k = _lists(b.counts[0])
    wide = b.phasor_float[owner]
    at = b.phasors[owner] + k * np.where(wide, 4, 2)
    pairs = pa.StructArray.from_arrays(
        [pa.array(b.numbers(at, wide, b.polar[owner])), pa.array(b.numbers(at + np.where(wide, 2, 1), wide))], ["a", "b"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)


def analogs_of(blocks: pa.Array, formats: pa.Array, phasors: pa.Array, analogs: pa.Array) -> pa.Array:
    b = Blocks(blocks, formats, phasors, analogs)
    offsets, owner, k = _lists(b.counts[1])
    wide = b.analog_float[owner]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(b.numbers(b.analogs[owner] + k * np.where(wide, 2, 1), wide)))


def digitals_of(blocks: pa.Array, formats: pa.Array, phasors: pa.Array, analogs: pa.Array, digitals: pa.Array) -> pa.Array:
    b = Blocks(blocks, formats, phasors, analogs, digitals)
    offsets, owner, k = _lists(b.counts[2])
    first = b.analogs + b.counts[1] * np.where(b.analog_float, 2, 1)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(b.words[first[owner] + k], pa.int32()))


@functools.cache
def _udfs():
    # Marked non-deterministic only so that the optimizer never copies a call
    # into pushed-down filters (which would run it twice per row).
    return [F.arrow_udf(f, kind).asNondeterministic() for f, kind in (
        (scalars_of, "struct<stat:int,freq:double,dfreq:double>"), (phasors_of, "array<struct<a:double,b:double>>"),
        (analogs_of, "array<double>"), (digitals_of, "array<int>"))]


def block_values(block: str, fmt: str, phasors: str, analogs: str, digitals: str) -> dict[str, Column]:
    """``scalars`` (struct of stat, freq and dfreq), ``phasors``, ``analogs`` and ``digitals`` of the named columns' blocks."""
    scalars, phasor, analog, digital = _udfs()
    return {"scalars": scalars(block, fmt, phasors), "phasors": phasor(block, fmt, phasors),
            "analogs": analog(block, fmt, phasors, analogs), "digitals": digital(block, fmt, phasors, analogs, digitals)}
