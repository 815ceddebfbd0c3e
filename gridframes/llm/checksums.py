"""CRC-32 of many spans of one byte array at once.

A CRC is linear: each byte adds (by XOR) a value that depends only on the byte and
on how many bytes follow it in its span. ``Tables.near`` holds these values for
all bytes and distances up to ``DEPTH``; XOR over a span, and a constant for its
length, give its CRC. Longer spans are cut into blocks of ``DEPTH`` bytes counted
from their end, and neighbouring blocks are folded into one until one is left.
"""

from __future__ import annotations

import zlib
from functools import cache
from typing import NamedTuple

import numpy as np

DEPTH = 128


class Tables(NamedTuple):
    near: np.ndarray
    zeros: np.ndarray


def shifted(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The state after as many zero bytes as ``table`` (4 x 256) stands for."""
    return (table[0][state & 255] ^ table[1][(state >> 8) & 255]
            ^ table[2][(state >> 16) & 255] ^ table[3][state >> 24])


@cache
def tables() -> Tables:
    """Contribution of each byte by its distance from the end, and the CRC of 0 to ``DEPTH`` zero bytes."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(DEPTH + 1)], np.uint32)
    last = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ zeros[1]
    near = np.empty((DEPTH, 256), np.uint32)
    near[0] = last
    for distance in range(1, DEPTH):
        near[distance] = last[near[distance - 1] & 255] ^ (near[distance - 1] >> 8)
    return Tables(near, zeros)


@cache
def skip(level: int) -> np.ndarray:
    """Table for ``shifted`` over ``DEPTH`` * 2 ** ``level`` zero bytes."""
    if level:
        half = skip(level - 1)
        return np.stack([shifted(part, half) for part in half])
    state = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    one = tables().near[0]
    for _ in range(DEPTH):
        state = one[state & 255] ^ (state >> 8)
    return state


def xor_of_blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the bytes' contributions for spans of 1 to ``DEPTH`` bytes."""
    length = ends - starts
    first = np.cumsum(length) - length
    at = np.arange(int(length.sum()), dtype=np.int64)
    distance = np.repeat(first + length - 1, length) - at
    index = (distance << 8) | data[at + np.repeat(starts - first, length)]
    return np.bitwise_xor.reduceat(tables().near.reshape(-1)[index], first)


def fold(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the contributions of long spans, and of their starting state, without the final inversion."""
    blocks = -(-(ends - starts) // DEPTH)
    span = np.repeat(np.arange(len(starts)), blocks)
    behind = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(len(span))
    stop = ends[span] - behind * DEPTH
    values = xor_of_blocks(data, np.maximum(starts[span], stop - DEPTH), stop)
    level = 0
    while (blocks > 1).any():
        # An odd number of blocks gets an empty one in front.
        firsts = np.cumsum(blocks) - blocks
        values = np.insert(values, firsts[blocks % 2 == 1], 0)
        values = shifted(values[0::2], skip(level)) ^ values[1::2]
        blocks = (blocks + 1) // 2
        level += 1
    return values


def zeros_crc(length: int) -> int:
    """CRC of ``length`` zero bytes."""
    state, level, blocks = np.uint32(0xFFFFFFFF), 0, length // DEPTH
    while blocks:
        if blocks & 1:
            state = shifted(state, skip(level))
        blocks, level = blocks >> 1, level + 1
    for _ in range(length % DEPTH):
        state = tables().near[0][state & 255] ^ (state >> 8)
    return int(state) ^ 0xFFFFFFFF


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each span; spans may overlap."""
    length = ends - starts
    out = np.zeros(len(starts), np.uint32)
    short = (length > 0) & (length <= DEPTH)
    if short.any():
        out[short] = xor_of_blocks(data, starts[short], ends[short]) ^ tables().zeros[length[short]]
    long = length > DEPTH
    if long.any():
        sizes, which = np.unique(length[long], return_inverse=True)
        out[long] = fold(data, starts[long], ends[long]) ^ np.array([zeros_crc(int(n)) for n in sizes], np.uint32)[which]
    return out
