"""Builders of synchrophasor frames for tests (made-up devices and values)."""

from __future__ import annotations

import binascii
import struct


def with_crc(body: bytes) -> bytes:
    return body + struct.pack(">H", binascii.crc_hqx(body, 0xFFFF))


def header(kind: int, size: int, idcode: int, soc: int, fracsec: int) -> bytes:
    return bytes([0xAA, (kind << 4) | 1]) + struct.pack(">HHII", size, idcode, soc, fracsec)


def name16(s: str) -> bytes:
    return s.encode("latin-1")[:16].ljust(16, b" ")


def config2(idcode, soc, pmus, time_base=1_000_000, data_rate=30, fracsec=0):
    """pmus: list of dicts with station, pmu_id, format, phunit, anunit, digunit,
    names (list), fnom, cfgcnt."""
    blocks = b""
    for p in pmus:
        blocks += name16(p["station"]) + struct.pack(
            ">HHHHH", p["pmu_id"], p["format"], len(p["phunit"]), len(p["anunit"]),
            len(p["digunit"]))
        blocks += b"".join(name16(n) for n in p["names"])
        blocks += b"".join(struct.pack(">I", u) for u in p["phunit"] + p["anunit"] + p["digunit"])
        blocks += struct.pack(">HH", p["fnom"], p["cfgcnt"])
    size = 24 + len(blocks)
    body = header(3, size, idcode, soc, fracsec) + struct.pack(">IH", time_base, len(pmus))
    body += blocks + struct.pack(">h", data_rate)
    return with_crc(body)


def data_frame(idcode, soc, fracsec, payload: bytes) -> bytes:
    return with_crc(header(0, 16 + len(payload), idcode, soc, fracsec) + payload)
