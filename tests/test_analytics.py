"""Analytics against brute-force Python over the same decoded rows."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridframes.operators import units as U
from gridframes.operators.measurements import decode_status, status_details
from gridframes.plans import analytics as A
from gridframes.plans import models
from gridframes.plans.pipeline import decode_frames
from gridframes.sources.captures import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def decoded(request, spark, data_dir):
    d = decode_frames(read_table(spark, f"{data_dir}/{request.param}", "pmu_frames"))
    eu = U.engineering_units(U.with_channels(d.measurements, U.channel_table(d.configs)))
    return d, eu


def _runs(rows, inside):
    """Maximal runs of consecutive rows (already ordered) where inside(row)."""
    out, cur = [], []
    for r in rows:
        if inside(r):
            cur.append(r)
        elif cur:
            out.append(cur)
            cur = []
    if cur:
        out.append(cur)
    return out


def test_frequency_excursions(decoded):
    _, eu = decoded
    rows = [r for r in eu.select("source_id", "pmu_id", "pos", "ts", "freq_hz", "fnom_hz").collect()
            if r.freq_hz is not None and math.isfinite(r.freq_hz) and r.ts is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[(r.source_id, r.pmu_id)].append(r)
    want = set()
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r.ts, r.pos))
        for run in _runs(rs, lambda r: abs(r.freq_hz - r.fnom_hz) > 0.1):
            worst = min(run, key=lambda r: (-abs(r.freq_hz - r.fnom_hz), r.ts, r.pos))
            want.add((*key, run[0].ts, run[-1].ts, len(run), worst.freq_hz - worst.fnom_hz))
    got = {tuple(r) for r in A.frequency_excursions(eu).collect()}
    assert got == want


def test_sync_loss_intervals(decoded):
    d, _ = decoded
    m = d.measurements
    status = decode_status(m).join(status_details(m).select(
        "source_id", "pos", "pmu_pos", "unlocked_time"), ["source_id", "pos", "pmu_pos"]).join(
        m.select("source_id", "pos", "pmu_pos", "pmu_id", "ts"), ["source_id", "pos", "pmu_pos"])
    rows = [r for r in status.collect() if r.ts is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[(r.source_id, r.pmu_id)].append(r)
    want = set()
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r.ts, r.pos))
        for run in _runs(rs, lambda r: r.sync_lost):
            want.add((*key, run[0].ts, run[-1].ts, len(run), max(r.unlocked_time for r in run)))
    got = {tuple(r) for r in A.sync_loss_intervals(status).collect()}
    assert got == want


def test_frame_gaps(decoded):
    d, _ = decoded
    rows = [r for r in A.valid_data_times(d.frames).collect() if r.data_rate]
    groups = defaultdict(list)
    for r in rows:
        groups[(r.source_id, r.config_pos)].append(r)
    want = set()
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r.ts, r.pos))
        for a, b in zip(rs, rs[1:]):
            interval = 1 / a.data_rate if a.data_rate > 0 else -a.data_rate
            gap = (b.ts - a.ts).total_seconds()
            if gap > 1.5 * interval:
                want.add((*key, a.ts, b.ts, math.floor(gap / interval + 0.5) - 1))
    got = {tuple(r) for r in A.frame_gaps(d.frames).collect()}
    assert got == want


def test_top_rocof_readings(decoded):
    _, eu = decoded
    rows = [r for r in eu.select("source_id", "pos", "pmu_pos", "ts", "rocof").collect()
            if r.rocof is not None and math.isfinite(r.rocof)]
    rows.sort(key=lambda r: (-abs(r.rocof), r.source_id, r.pos, r.pmu_pos))
    want = [(i + 1, r.source_id, r.pos, r.pmu_pos) for i, r in enumerate(rows[:100])]
    got = [(r.rank, r.source_id, r.pos, r.pmu_pos) for r in
           A.top_rocof_readings(eu).orderBy("rank").collect()]
    assert got == want


def test_source_health_hourly(decoded):
    d, _ = decoded
    rows = d.frames.select("source_id", "received_at", "reason", "frame_type", "copies").collect()
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        hour = r.received_at.replace(minute=0, second=0, microsecond=0) if r.received_at else None
        c = want[(r.source_id, hour)]
        c[0] += 1
        c[1] += r.reason is None
        c[2] += r.reason is not None
        c[3] += r.reason is None and r.frame_type == "Data"
        c[4] += r.copies - 1
    got = {(r.source_id, r.hour): [r.frames, r.valid_frames, r.rejected_frames, r.data_frames,
                                   r.redelivered_rows] for r in A.source_health_hourly(d.frames).collect()}
    assert got == dict(want)


def test_pmu_config_history(decoded):
    from gridframes.operators.configs import pmu_configs
    d, _ = decoded
    fields = ["station", "format", "phnmr", "annmr", "dgnmr", "fnom_hz", "cfgcnt"]
    rows = pmu_configs(d.configs).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.source_id, r.pmu_id)].append(r)
    want = set()
    for key, rs in groups.items():
        rs.sort(key=lambda r: r.config_pos)
        versions = []
        for r in rs:
            attrs = tuple(getattr(r, f) for f in fields)
            if versions and versions[-1][1] == attrs:
                versions[-1][2] += 1
            else:
                versions.append([r.config_pos, attrs, 1])
        for i, (start, attrs, n) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want.add((*key, start, end, end is None, n, *attrs))
    got = {tuple(r) for r in A.pmu_config_history(pmu_configs(d.configs)).collect()}
    assert got == want


def test_clock_anomalies(decoded):
    from datetime import timedelta
    d, _ = decoded
    rows = A.valid_data_times(d.frames).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.source_id].append(r)
    want = {}
    for src, rs in groups.items():
        rs.sort(key=lambda r: r.pos)
        back = sum(1 for a, b in zip(rs, rs[1:]) if b.ts < a.ts)
        ahead = sum(1 for r in rs if r.received_at and r.ts > r.received_at + timedelta(seconds=60))
        behind = sum(1 for r in rs if r.received_at and r.ts < r.received_at - timedelta(days=1))
        want[src] = (len(rs), back, ahead, behind, min(r.ts for r in rs), max(r.ts for r in rs))
    got = {r.source_id: (r.frames, r.backwards, r.ahead, r.behind, r.min_ts, r.max_ts)
           for r in A.clock_anomalies(d.frames).collect()}
    assert got == want


def test_fleet_frequency_second(decoded):
    _, eu = decoded
    rows = [r for r in eu.select("source_id", "pmu_id", "ts", "freq_hz", "fnom_hz").collect()
            if r.ts is not None and r.freq_hz is not None and math.isfinite(r.freq_hz)]
    groups = defaultdict(list)
    for r in rows:
        groups[(r.fnom_hz, r.ts.replace(microsecond=0))].append(r)
    got = {(r.fnom_hz, r.second): r for r in A.fleet_frequency_second(eu).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        g = got[key]
        assert g.readings == len(rs)
        assert g.sources == len({r.source_id for r in rs})
        assert g.pmus == len({(r.source_id, r.pmu_id) for r in rs})
        assert g.min_hz == min(r.freq_hz for r in rs) and g.max_hz == max(r.freq_hz for r in rs)
        assert g.mean_hz == pytest.approx(sum(r.freq_hz for r in rs) / len(rs))


def test_phase_angle_difference(decoded):
    _, eu = decoded
    coords = U.phasor_coordinates(eu).where((F.col("channel_pos") == 1) & (F.col("unit_type") == "V"))
    rows = coords.select("source_id", "pos", "pmu_pos", "angle").collect()
    by_frame = defaultdict(dict)
    for r in rows:
        by_frame[(r.source_id, r.pos)][r.pmu_pos] = r.angle
    want = {}
    for (src, pos), angles in by_frame.items():
        if 1 not in angles:
            continue
        for p, a in angles.items():
            if p == 1:
                continue
            d = a - angles[1]
            if math.isnan(d):
                want[(src, pos, p)] = d
                continue
            while d > math.pi:
                d -= 2 * math.pi
            while d <= -math.pi:
                d += 2 * math.pi
            want[(src, pos, p)] = d
    got = {(r.source_id, r.pos, r.pmu_pos): r.diff for r in A.phase_angle_difference(
        U.phasor_coordinates(eu)).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (math.isnan(v) and math.isnan(got[k])) or got[k] == pytest.approx(v, abs=1e-9)


def test_digital_state_changes(decoded):
    d, _ = decoded
    bits = U.digital_channels(U.with_channels(d.measurements, U.channel_table(d.configs)))
    rows = [r for r in bits.collect() if r.ts is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[(r.source_id, r.pmu_id, r.word_pos, r.bit)].append(r)
    want = set()
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r.ts, r.pos))
        for a, b in zip(rs, rs[1:]):
            if a.state != b.state:
                want.add((*key, b.pos, b.ts, b.name, a.state, b.state, b.abnormal))
    got = {tuple(r) for r in A.digital_state_changes(bits).collect()}
    assert got == want
    changed = A.changed_digitals(d.measurements)
    assert changed.count() < d.measurements.count() / 2
    few = U.digital_channels(U.with_channels(changed, U.channel_table(d.configs)))
    assert {tuple(r) for r in A.digital_state_changes(few).collect()} == want


def test_frame_latency(decoded):
    d, _ = decoded
    rows = [r for r in A.valid_data_times(d.frames).collect() if r.received_at is not None]
    want = defaultdict(list)
    for r in rows:
        hour = r.received_at.replace(minute=0, second=0, microsecond=0)
        want[(r.source_id, hour)].append((r.received_at - r.ts).total_seconds())
    got = {(r.source_id, r.hour): r for r in A.frame_latency(d.frames).collect()}
    assert set(got) == set(want)
    for k, lat in want.items():
        g = got[k]
        assert g.frames == len(lat) and g.late_frames == sum(x > 2 for x in lat)
        assert g.max_latency_s == pytest.approx(max(lat)) and g.min_latency_s == pytest.approx(min(lat))


def test_source_sessions(decoded):
    d, _ = decoded
    frames = A.valid_data_times(d.frames).collect()
    by_cfg = defaultdict(list)
    for r in frames:
        by_cfg[(r.source_id, r.config_pos)].append(r.ts)
    got = {(r.source_id, r.config_pos): r for r in A.source_sessions(d.frames, d.configs).collect()}
    configs = d.configs.select("source_id", "pos", "data_rate").collect()
    assert set(got) == {(c.source_id, c.pos) for c in configs}
    for c in configs:
        g, ts = got[(c.source_id, c.pos)], by_cfg.get((c.source_id, c.pos), [])
        assert g.data_frames == len(ts)
        assert g.first_ts == (min(ts) if ts else None) and g.last_ts == (max(ts) if ts else None)
        rate = c.data_rate
        assert g.configured_rate == (None if rate == 0 else (rate if rate > 0 else 1 / -rate))
        span = (max(ts) - min(ts)).total_seconds() if ts else 0
        want = (len(ts) - 1) / span if span > 0 else None
        assert (g.observed_rate is None and want is None) or g.observed_rate == pytest.approx(want)


def test_phasor_magnitude_minute(decoded):
    _, eu = decoded
    coords = U.phasor_coordinates(eu)
    rows = [r for r in coords.collect()
            if r.ts is not None and r.magnitude is not None and math.isfinite(r.magnitude)]
    groups = defaultdict(list)
    for r in rows:
        groups[(r.source_id, r.pmu_id, r.channel_pos, r.ts.replace(second=0, microsecond=0))].append(r)
    got = {(r.source_id, r.pmu_id, r.channel_pos, r.minute): r
           for r in A.phasor_magnitude_minute(coords).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        g, latest = got[k], max(rs, key=lambda r: r.config_pos)
        assert (g.unit_type, g.name) == (latest.unit_type, latest.name)
        mags = [r.magnitude for r in rs]
        assert g.n == len(mags) and g.min_mag == min(mags) and g.max_mag == max(mags)
        assert g.mean_mag == pytest.approx(sum(mags) / len(mags))


def test_channel_readings_long_lists_every_channel(decoded):
    _, eu = decoded
    want = []
    for r in eu.collect():
        key = (r.source_id, r.pos, r.pmu_pos)
        want += [(*key, "phasor", i + 1, r.ph_name[i], r.ph_unit[i], repr(p.a), repr(p.b))
                 for i, p in enumerate(r.eu_phasors)]
        want += [(*key, "analog", i + 1, r.an_name[i], r.an_unit[i], repr(v), "None") for i, v in enumerate(r.eu_analogs)]
        want += [(*key, "digital", i + 1, r.dg_name[16 * i], None, repr(float(v)), "None") for i, v in enumerate(r.digitals)]
    got = [(r.source_id, r.pos, r.pmu_pos, r.kind, r.channel_pos, r.name, r.unit_type, repr(r.value_a), repr(r.value_b))
           for r in A.channel_readings_long(eu).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_clusters_without_readings(decoded):
    _, eu = decoded
    assert models.pmu_frequency_clusters(eu.limit(0)).collect() == []
