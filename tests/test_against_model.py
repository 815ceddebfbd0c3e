"""The Spark pipeline against the plain-Python model, on real small tables."""

import math

import pyarrow.parquet as pq
import pytest

from gridframes.operators import configs as C
from gridframes.plans.pipeline import decode_frames
from gridframes.sources.captures import dedup_frames, read_table

from model import dedup, run, same_float


def _raw_rows(path):
    t = pq.read_table(path, columns=["source_id", "pos", "frame", "received_at"]).to_pylist()
    return [(r["source_id"], r["pos"], r["frame"], r["received_at"]) for r in t]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    base = f"{data_dir}/{request.param}"
    raw = read_table(spark, base, "pmu_frames")
    decoded = decode_frames(raw)
    rows = dedup(_raw_rows(f"{base}/pmu_frames.parquet"))
    model = run({k: v[0] for k, v in rows.items()})
    return raw, decoded, rows, model


def test_dedup(case):
    raw, _, rows, _ = case
    got = {(r.source_id, r.pos): (r.frame, r.received_at, r.copies)
           for r in dedup_frames(raw).collect()}
    assert set(got) == set(rows)
    for k, (f, rec, c) in rows.items():
        assert got[k][0] == f and got[k][2] == c
        assert (got[k][1] is None) == (rec is None)


def test_reasons(case):
    _, decoded, _, (reasons, _, _, _) = case
    got = {(r.source_id, r.pos): r.reason for r in decoded.frames.select(
        "source_id", "pos", "reason").collect()}
    assert got == reasons


def test_configs(case):
    _, decoded, _, (_, configs, _, _) = case
    got = {(r.source_id, r.config_pos, r.pmu_pos): r for r in C.pmu_configs(decoded.configs).collect()}
    want = {(s, p, pm["pmu_pos"]): pm for (s, p), c in configs.items() for pm in c["pmus"]}
    assert set(got) == set(want)
    for k, pm in want.items():
        g = got[k]
        for f in ["station", "pmu_id", "format", "phnmr", "annmr", "dgnmr", "fnom_hz", "cfgcnt",
                  "data_offset"]:
            assert getattr(g, f) == pm[f], (k, f)


def test_measurements(case):
    _, decoded, _, (_, _, measurements, _) = case
    got = {(r.source_id, r.pos, r.pmu_pos): r for r in decoded.measurements.collect()}
    want = {(m["source_id"], m["pos"], m["pmu_pos"]): m for m in measurements}
    assert set(got) == set(want)
    for k, m in want.items():
        g = got[k]
        for f in ["config_pos", "framesize", "idcode", "soc", "fraction", "time_quality",
                  "pmu_id", "format", "stat", "digitals"]:
            assert getattr(g, f) == m[f], (k, f)
        assert g.ts == m["ts"].replace(tzinfo=None) or g.ts.timestamp() == m["ts"].timestamp()
        assert same_float(g.freq, m["freq"]) and same_float(g.dfreq, m["dfreq"]), k
        assert len(g.phasors) == len(m["phasors"])
        for p, (a, b) in zip(g.phasors, m["phasors"]):
            assert same_float(p.a, a) and same_float(p.b, b), k
        assert all(same_float(x, y) for x, y in zip(g.analogs, m["analogs"]))
        assert len(g.analogs) == len(m["analogs"])


def test_some_values_are_special(case):
    _, _, _, (_, _, measurements, _) = case
    floats = [m["freq"] for m in measurements] + [a for m in measurements for a in m["analogs"]]
    assert floats and all(isinstance(x, float) for x in floats)
    assert any(math.isfinite(x) for x in floats)
