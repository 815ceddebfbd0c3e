"""Disturbances and fleet reports against plain calculations over made-up readings."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import mean, median

import pytest

from gridframes.plans import disturbances as D
from gridframes.plans import exports as X
from gridframes.plans import fleet as G
from gridframes.plans.analytics import excursion_episodes

START = datetime(2026, 3, 2, 11, 50, tzinfo=timezone.utc)
READING = ("source_id string, pmu_id int, pos long, pmu_pos int, config_pos long, ts timestamp, freq_hz double, rocof double, "
           "fnom_hz int, format int, eu_phasors array<struct<a:double,b:double>>, ph_unit array<string>, ph_name array<string>, stat int")


def near(a, b):
    return a == b or (a is not None and b is not None and (math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)))


def same(got, want):
    assert set(got) == set(want)
    for k, row in want.items():
        assert all(near(a, b) if isinstance(b, float) else a == b for a, b in zip(got[k], row, strict=True)), (k, got[k], row)


@pytest.fixture(scope="module")
def readings():
    """Nine PMUs in three zones over twenty minutes, with common swings, odd values and silent times."""
    rng, rows = random.Random(4), []
    for n, source in enumerate(["north-1", "north-1", "north-2", "north-3", "south-1", "south-2", "south-2", "west", "north-4"]):
        fnom, phase = (60 if n == 8 else 50), rng.random()
        units = rng.choice([["V", "I", "I"], ["V", "V", "I", "I", "I"], ["I"], ["I", "V"]])
        at, pos = 0.0, 0
        while at < 1200:
            at += rng.choice([0.5, 0.5, 0.5, 1.0, 2.5]) if rng.random() > 0.003 else rng.choice([40, 90])
            swing = 0.05 * math.sin(at / 90) * (-1 if source.startswith("south") else 1)
            dip = 0.3 if 300 < at - phase < 305 or 330 < at < 331 + n or 316 < at < 318 and n == 2 or 700 + 9 * n < at < 704 + 9 * n else 0.0
            hz = fnom + swing - dip + rng.gauss(0, 0.001)
            hz = rng.choice([math.nan, math.inf, None]) if rng.random() < 0.01 else hz
            pos += 100
            ts = None if rng.random() < 0.003 else START + timedelta(seconds=round(at, 1) + (0.03 if n == 5 else 0))
            phasors = [(rng.choice([rng.uniform(-9, 9)] * 30 + [math.nan]), rng.uniform(-3, 3)) for _ in units]
            rows.append((source, n % 2 + 1, pos, n % 2 + 1, 0 if n < 7 else 1, ts, hz, 0.0, fnom, 14 + n % 2, phasors, units,
                         [f"{u}{i}" for i, u in enumerate(units)], rng.choice([0, 0, 0, 0x2000, 0x4000])))
    return rows + rng.sample(rows, 0)


@pytest.fixture(scope="module")
def eu(spark, readings):
    return spark.createDataFrame(readings, READING).cache()


def plain_disturbances(episodes):
    out = []
    for fnom in {e.fnom_hz for e in episodes}:
        group = []
        for e in sorted((e for e in episodes if e.fnom_hz == fnom), key=lambda e: e.start_ts):
            if group and e.start_ts - max(g.end_ts for g in group) > timedelta(seconds=10):
                out.append((fnom, group))
                group = []
            group.append(e)
        out.append((fnom, group))
    return out


def test_disturbances(eu, readings):
    episodes = excursion_episodes(eu).collect()
    want = {}
    for fnom, group in plain_disturbances(episodes):
        first = min(group, key=lambda e: (e.start_ts, e.source_id, e.pmu_id))
        worst = max((e.worst_deviation for e in group), key=lambda d: (abs(d), d))
        want[fnom, first.start_ts] = (max(e.end_ts for e in group), len(group), len({(e.source_id, e.pmu_id) for e in group}),
                                      len({e.source_id for e in group}), worst, first.source_id, first.pmu_id)
    found = D.disturbance_catalog(eu).cache()
    same({tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}, want)
    assert any(v[1] > 5 for v in want.values()) and len(want) > 3

    utc = lambda t: t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(timezone.utc).replace(tzinfo=None)
    spans = [(f, s, v[0]) for (f, s), v in want.items()]
    records, response = {}, defaultdict(list)
    for r in readings:
        for fnom, start, end in spans:
            if r[5] is None or r[8] != fnom:
                continue
            s = (utc(r[5]) - start).total_seconds()
            if -5 <= s and (utc(r[5]) - end).total_seconds() <= 5:
                records[r[0], r[2], r[3]] = (fnom, start, float(s))
            if -16 <= s <= 52 and r[6] is not None and math.isfinite(r[6]):
                response[fnom, start, r[0], r[1]].append((s, r[6]))
    got = D.disturbance_records(eu, found).collect()
    assert len(got) == len(records)
    same({(r.source_id, r.pos, r.pmu_pos): (r.fnom_hz, r.start_ts, r.offset_s) for r in got}, records)
    for key, values in response.items():
        extreme = min(((-abs(hz - key[0]), s, hz) for s, hz in values if 0 <= s <= 20), default=(None,) * 3)
        average = lambda part: float(mean(part)) if part else None
        response[key] = (average([hz for s, hz in values if s <= -2]), extreme[2], extreme[1], average([hz for s, hz in values if s >= 20]))
    same({tuple(r)[:4]: tuple(r)[4:] for r in D.frequency_response(eu, found).collect()}, response)


def finite_readings(readings):
    return [r for r in readings if r[5] is not None and r[6] is not None and math.isfinite(r[6])]


def test_coherence(eu, readings):
    minutes = defaultdict(list)
    for r in finite_readings(readings):
        minutes[r[0], r[1], int(r[5].timestamp() // 60)].append(r[6] - r[8])
    series = {k: mean(v) for k, v in minutes.items()}
    zone = lambda source: source.split("-")[0]
    zones = defaultdict(list)
    for (source, _, minute), x in series.items():
        zones[zone(source), minute].append(x)
    want = {}
    for pmu in {k[:2] for k in series}:
        pairs = [(x, median(zones[zone(pmu[0]), k[2]])) for k, x in series.items() if k[:2] == pmu and len(zones[zone(pmu[0]), k[2]]) > 1]
        r = None
        if len(pairs) >= 10:
            mx, my = mean(p[0] for p in pairs), mean(p[1] for p in pairs)
            r = sum((x - mx) * (y - my) for x, y in pairs) / math.sqrt(sum((x - mx) ** 2 for x, _ in pairs) * sum((y - my) ** 2 for _, y in pairs))
        want[pmu] = (zone(pmu[0]), len(pairs), r, r is not None and r >= 0.9)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in G.coherent_groups_by_reference(eu).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2] and got[k][3] == want[k][3] and (got[k][2] == want[k][2] or abs(got[k][2] - want[k][2]) < 1e-7)


def test_separations(eu, readings):
    pmus = defaultdict(list)
    for r in finite_readings(readings):
        pmus[r[8], int(r[5].timestamp() // 1), r[0].split("-")[0], r[0], r[1]].append(r[6])
    zones = defaultdict(lambda: defaultdict(list))
    for (fnom, s, zone, *_), values in pmus.items():
        zones[fnom, s][zone].append(mean(values))
    apart = {}
    for key, found in zones.items():
        values = {z: median(v) for z, v in found.items()}
        high, low = max(values, key=values.get), min(values, key=values.get)
        if values[high] - values[low] > 0.05:
            apart[key] = (values[high] - values[low], high, low)
    want = {}
    for fnom, s in sorted(apart):
        if (fnom, s - 1) not in apart:
            end = s
            while (fnom, end + 1) in apart:
                end += 1
            want[fnom, s] = (end, end - s + 1, *max(apart[fnom, t] for t in range(s, end + 1)))
    got = G.grid_separations(eu).selectExpr("fnom_hz", "unix_seconds(start_second)", "unix_seconds(end_second)", "seconds",
                                            "max_spread", "high_zone", "low_zone").collect()
    assert len(want) > 3
    same({tuple(r)[:2]: tuple(r)[2:] for r in got}, want)


RATES = {0: 2, 1: -1}


@pytest.fixture(scope="module")
def configs(spark, readings):
    sources = {r[0] for r in readings}
    return spark.createDataFrame([(s, c, rate) for s in sources for c, rate in RATES.items()], "source_id string, pos long, data_rate int")


def test_common_rate(eu, readings, configs):
    instants = defaultdict(list)
    for r in finite_readings(readings):
        instants[r[0], r[1], round(r[5].timestamp() * 1e6)].append(r)
    want, last = {}, {}
    for (source, pmu, at), found in sorted(instants.items()):
        hz, rate = mean(r[6] for r in found), RATES[max(found, key=lambda r: r[2])[4]]
        before = last.get((source, pmu))
        if before and (at - before[0]) / 1e6 <= 1.5 * (1 / rate if rate > 0 else -rate):
            for g in range(before[0] // 100000 * 100000 + 100000, at, 100000):
                want[source, pmu, g] = (before[1] + (hz - before[1]) * (g - before[0]) / (at - before[0]), False)
        if at % 100000 == 0:
            want[source, pmu, at] = (hz, True)
        last[source, pmu] = (at, hz)
    got = G.common_rate_series(eu, configs).selectExpr("source_id", "pmu_id", "unix_micros(ts)", "freq_hz", "measured").collect()
    assert len(got) == len(want)
    same({tuple(r)[:3]: tuple(r)[3:] for r in got}, want)


def test_power(eu, readings):
    found = defaultdict(list)
    for r in readings:
        values = [(a * math.cos(b), a * math.sin(b)) if r[9] & 1 else (a, b) for a, b in r[10]]
        volts = [v for v, u in zip(values, r[11]) if u == "V"]
        currents = [(i + 1, v) for i, (v, u) in enumerate(zip(values, r[11])) if u == "I"]
        for k, (channel, i) in enumerate(currents if volts and r[5] else []):
            v = volts[min(k, len(volts) - 1)]
            p, q = v[0] * i[0] + v[1] * i[1], v[1] * i[0] - v[0] * i[1]
            if math.isfinite(p) and math.isfinite(q):
                found[r[0], r[1], channel, int(r[5].timestamp() // 60)].append((p, q, r[12][channel - 1]))
    want = {k: (v[-1][2], len(v), float(mean(x[0] for x in v)), min(x[0] for x in v), max(x[0] for x in v), float(mean(x[1] for x in v)))
            for k, v in found.items()}
    got = G.power_flow_minute(eu).selectExpr("source_id", "pmu_id", "channel_pos", "unix_seconds(minute) div 60 m", "name", "n", "mean_w",
                                             "min_w", "max_w", "mean_var").collect()
    same({tuple(r)[:4]: tuple(r)[4:] for r in got}, want)


def test_availability_includes_silent_days(spark, configs):
    at = lambda day, second: datetime(2026, 3, day, 0, 0, second, tzinfo=timezone.utc)
    rows = [("west", 1, 10, 1, 0, at(2, 1), 0), ("west", 1, 20, 1, 0, at(2, 1), 0x4000), ("west", 1, 30, 1, 0, at(2, 2), 0x2000),
            ("west", 1, 40, 1, 1, at(5, 0), 0), ("west", 1, 50, 1, 1, None, 0)]
    m = spark.createDataFrame(rows, "source_id string, pmu_id int, pos long, pmu_pos int, config_pos long, ts timestamp, stat int")
    got = {r.day.day: tuple(r)[3:] for r in G.pmu_availability_daily(m, configs).collect()}
    full = 2 * 86400.0
    assert got == {2: (2, 1, full, 1 / full), 3: (0, 0, full, 0.0), 4: (0, 0, full, 0.0), 5: (1, 1, 86400.0, 1 / 86400)}


def test_csv_round_trip(spark, tmp_path):
    """Names with every sign that CSV treats specially, and values that text forms tend to lose."""
    values = [math.nan, math.inf, -math.inf, -0.0, 0.1, 1e-45, 58218.0]
    names = [" a,\"b\" ", "two\nlines\r\n", "", "\\N", "é\\", "'", "\t"]
    rows = [(name, i, 1, 52, 7, 2**32 - 1, 255, -8388608, ["Good, \"x\"", ""], [(v, -v)] if i else [], v, v, [v] * i, [i] * i)
            for i, (name, v) in enumerate(zip(names, values))]
    df = spark.createDataFrame(rows, X.RECORDS)
    path = str(tmp_path / "records")
    for _ in range(2):
        X.write_csv(df, path)
    assert sorted(map(repr, X.read_csv(spark, path).collect())) == sorted(map(repr, df.collect()))
    X.print_records(df)
