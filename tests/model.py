"""A plain-Python model of frame validation and decoding, for tests.

Written directly from the wire format with ``struct``, one frame at a time,
with no Spark. Tests run it on small tables and compare its rows with the
Spark jobs' rows.
"""

from __future__ import annotations

import binascii
import math
import struct
from collections import defaultdict
from datetime import datetime, timedelta, timezone

TYPES = {0: "Data", 1: "Header", 2: "Config-1", 3: "Config-2", 4: "Command", 5: "Config-3"}
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def u16(b, o):
    return struct.unpack_from(">H", b, o)[0]


def i16(b, o):
    return struct.unpack_from(">h", b, o)[0]


def u32(b, o):
    return struct.unpack_from(">I", b, o)[0]


def f32(b, o):
    return struct.unpack_from(">f", b, o)[0]


def text(b):
    return b.decode("latin-1").strip("".join(chr(c) for c in range(0x21)))


def frame_type(f):
    if len(f) < 2 or f[0] != 0xAA:
        return "Error", None
    s = f[1]
    if s & 0x80:
        return "Error", s & 15
    return TYPES.get((s >> 4) & 7, "Error"), s & 15


def crc_ok(f):
    return len(f) >= 2 and binascii.crc_hqx(f[:-2], 0xFFFF) == u16(f, len(f) - 2)


def block_size(fmt, p, a, d):
    return 2 + p * (8 if fmt & 2 else 4) + (8 if fmt & 8 else 4) + a * (4 if fmt & 4 else 2) + 2 * d


def parse_config(f):
    """PMU blocks of a Config-2 frame, or None when it is malformed."""
    n = u16(f, 2)
    if u32(f, 14) & 0xFFFFFF == 0:
        return None
    num = u16(f, 18)
    if 24 + 30 * num > n:
        return None
    o, pmus, doff = 20, [], 14
    for k in range(num):
        if o + 26 > n - 4:
            return None
        fmt, p, a, d = u16(f, o + 18), u16(f, o + 20), u16(f, o + 22), u16(f, o + 24)
        end = o + 30 + 20 * p + 20 * a + 260 * d
        if end > n - 4:
            return None
        fnom = u16(f, end - 4)
        size = block_size(fmt, p, a, d)
        pmus.append(dict(pmu_pos=k + 1, station=text(f[o:o + 16]), pmu_id=u16(f, o + 16),
                         format=fmt, phnmr=p, annmr=a, dgnmr=d, fnom_word=fnom,
                         fnom_hz=50 if fnom & 1 else 60, cfgcnt=u16(f, end - 2),
                         data_offset=doff, data_size=size, block_offset=o))
        doff += size
        o = end
    if o != n - 4:
        return None
    return dict(time_base=u32(f, 14) & 0xFFFFFF, num_pmu=num, data_rate=i16(f, n - 4),
                pmus=pmus, data_frame_size=16 + sum(p["data_size"] for p in pmus))


def dedup(rows):
    """rows: (source_id, pos, frame, received_at) → {(source_id, pos): (frame, received_at, copies)}"""
    out = {}
    for s, p, f, r in rows:
        if (s, p) in out:
            f0, r0, c = out[(s, p)]
            rr = [x for x in (r0, r) if x is not None]
            out[(s, p)] = (min(f0, f), min(rr) if rr else None, c + 1)
        else:
            out[(s, p)] = (f, r, 1)
    return out


def pre_reason(f):
    n_len = len(f)
    if n_len < 4 or f[0] != 0xAA:
        return "bad_sync"
    n = u16(f, 2)
    if n_len < n:
        return "truncated"
    if n < 16 or n_len > n:
        return "bad_size"
    if not crc_ok(f):
        return "bad_crc"
    if frame_type(f)[0] == "Error":
        return "unknown_type"
    return None


def timestamp(soc, fraction, time_base):
    micros = soc * 1_000_000 + (fraction * 1_000_000) // time_base
    return EPOCH + timedelta(microseconds=micros)


def run(frames):
    """frames: {(source_id, pos): frame bytes} → (reasons, configs, measurements)."""
    reasons, configs = {}, {}
    for key, f in frames.items():
        r = pre_reason(f)
        if r is None and frame_type(f)[0] == "Config-2":
            cfg = parse_config(f)
            if cfg is None:
                r = "bad_config"
            else:
                configs[key] = dict(cfg, idcode=u16(f, 4))
        reasons[key] = r
    by_device = defaultdict(list)
    for (s, p), c in configs.items():
        by_device[(s, c["idcode"])].append(p)
    for v in by_device.values():
        v.sort()
    measurements, bound = [], {}
    for key, f in frames.items():
        if reasons[key] is not None or frame_type(f)[0] != "Data":
            continue
        s, pos = key
        cands = [p for p in by_device.get((s, u16(f, 4)), []) if p < pos]
        if not cands:
            reasons[key] = "no_config"
            continue
        cfg = configs[(s, cands[-1])]
        bound[key] = cands[-1]
        if u16(f, 2) != cfg["data_frame_size"]:
            reasons[key] = "layout_mismatch"
            continue
        measurements.extend(decode_data(s, pos, f, cands[-1], cfg))
    return reasons, configs, measurements, bound


def decode_data(source, pos, f, config_pos, cfg):
    soc, fraction = u32(f, 6), u32(f, 10) & 0xFFFFFF
    ts = timestamp(soc, fraction, cfg["time_base"])
    rows = []
    for pm in cfg["pmus"]:
        o, fmt = pm["data_offset"], pm["format"]
        stat = u16(f, o)
        o += 2
        phasors = []
        for _ in range(pm["phnmr"]):
            if fmt & 2:
                phasors.append((f32(f, o), f32(f, o + 4)))
                o += 8
            else:
                first = u16(f, o) if fmt & 1 else i16(f, o)
                phasors.append((float(first), float(i16(f, o + 2))))
                o += 4
        if fmt & 8:
            freq, dfreq = f32(f, o), f32(f, o + 4)
            o += 8
        else:
            freq, dfreq = float(i16(f, o)), float(i16(f, o + 2))
            o += 4
        analogs = []
        for _ in range(pm["annmr"]):
            if fmt & 4:
                analogs.append(f32(f, o))
                o += 4
            else:
                analogs.append(float(i16(f, o)))
                o += 2
        digitals = [u16(f, o + 2 * k) for k in range(pm["dgnmr"])]
        rows.append(dict(source_id=source, pos=pos, config_pos=config_pos, framesize=u16(f, 2),
                         idcode=u16(f, 4), soc=soc, fraction=fraction, time_quality=f[10],
                         ts=ts, pmu_pos=pm["pmu_pos"], pmu_id=pm["pmu_id"], format=fmt,
                         stat=stat, freq=freq, dfreq=dfreq, phasors=phasors, analogs=analogs,
                         digitals=digitals))
    return rows


def same_float(x, y):
    if x is None or y is None:
        return x is y
    if math.isnan(x) or math.isnan(y):
        return math.isnan(x) and math.isnan(y)
    return x == y and math.copysign(1, x) == math.copysign(1, y)
