"""The frame stream against a model that takes one frame after the other."""

import math
import os
import tempfile
from collections import Counter, defaultdict

import model
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from frames_util import config2, data_frame

from gridframes.operators.binding import arrival_steps
from gridframes.streaming import monitors as M
from gridframes.streaming.frames import FrameStreamJob

HOUR = 3_600_000_000


def one_by_one(rows):
    """Judge every frame when its first copy arrives, knowing only what came before."""
    configs, seen, reasons, readings = defaultdict(dict), {}, {}, []
    for source, pos, frame, received_at in rows:
        if (source, pos) in seen:
            continue
        seen[source, pos] = (frame, received_at)
        reason = model.pre_reason(frame)
        kind = model.frame_type(frame)[0]
        if reason is None and kind == "Config-2":
            config = model.parse_config(frame)
            if config:
                configs[source, model.u16(frame, 4)][pos] = config
            reason = None if config else "bad_config"
        if reason is None and kind == "Data":
            known = configs[source, model.u16(frame, 4)]
            at = max((p for p in known if p < pos), default=None)
            if at is None:
                reason = "no_config"
            elif model.u16(frame, 2) != known[at]["data_frame_size"]:
                reason = "layout_mismatch"
            else:
                readings += model.decode_data(source, pos, frame, at, known[at])
        reasons[source, pos] = reason
    return reasons, configs, readings, seen


def in_files(table, files):
    """The table as a folder of files that arrive one after the other."""
    base = tempfile.mkdtemp(prefix="gridframes-frames-")
    os.makedirs(f"{base}/pmu_frames.parquet")
    size = -(-len(table) // files)
    for i in range(files):
        path = f"{base}/pmu_frames.parquet/part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return base


@pytest.fixture(scope="module")
def arrivals(data_dir):
    """The frames in order of arrival, without keys whose copies differ."""
    table = pq.read_table(f"{data_dir}/odd/pmu_frames.parquet")
    rows = list(zip(*(table[c].to_pylist() for c in ("source_id", "pos", "frame", "received_at"))))
    versions = defaultdict(set)
    for source, pos, frame, _ in rows:
        versions[source, pos].add(frame)
    keep = [len(versions[r[0], r[1]]) == 1 for r in rows]
    return table.filter(keep), [r for r, k in zip(rows, keep) if k]


def key(reading):
    return reading["source_id"], reading["pos"], reading["pmu_pos"], reading["config_pos"], reading["stat"]


@pytest.mark.parametrize("files", [1, 3])
def test_equals_one_by_one(spark, arrivals, files):
    table, rows = arrivals
    reasons, configs, readings, seen = one_by_one(rows)
    base, folder = in_files(table, files), tempfile.mkdtemp()
    watching = {
        "configs": M.CurrentConfigs(spark, folder), "health": M.SourceHealth(spark, folder), "sync": M.SyncLoss(spark, folder),
        "alarms": M.FrequencyAlarms(spark, folder), "counts": M.WindowMonitor(spark, f"{folder}/n", M.frame_count_windows()),
        "fleet": M.WindowMonitor(spark, f"{folder}/f", M.fleet_windows(10**10)),
        "latency": M.WindowMonitor(spark, f"{folder}/l", M.latency_windows())}
    job = FrameStreamJob(spark, folder, list(watching.values()))
    job.run(spark, base, max_files_per_trigger=1)
    job.run(spark, base, max_files_per_trigger=1)  # nothing new: nothing changes

    got = Counter(tuple(r) for r in job.measurements.read().select("source_id", "pos", "pmu_pos", "config_pos", "stat").collect())
    assert got == Counter(key(r) for r in readings)
    rejects = {(r.source_id, r.pos): r.reason for r in job.rejects.read().collect()}
    assert rejects == {k: v for k, v in reasons.items() if v}

    current = {(r.source_id, r.idcode): (r.config_pos, r.updates) for r in watching["configs"].report().collect()}
    assert current == {k: (max(v), len(v)) for k, v in configs.items() if v}

    arrived, copies = {}, Counter()
    for source, pos, _, at in rows:
        copies[source, pos] += 1
        times = [t for t in (arrived.get((source, pos)), at) if t is not None]
        arrived[source, pos] = min(times, default=None)
    health = defaultdict(lambda: [0] * 5)
    for k, reason in reasons.items():
        row = health[k[0], arrived[k] and arrived[k].replace(minute=0, second=0, microsecond=0)]
        data = reason is None and model.frame_type(seen[k][0])[0] == "Data"
        for i, n in enumerate((1, reason is None, reason is not None, data, copies[k] - 1)):
            row[i] += n
    got = watching["health"].report().selectExpr("source_id", "unix_micros(hour) hour", *M.HEALTH).collect()
    micros = lambda t: t and round(t.timestamp()) * 1_000_000
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == {(s, micros(h)): v for (s, h), v in health.items()}

    by_pmu = defaultdict(list)
    for r in readings:
        by_pmu[r["source_id"], r["pmu_id"]].append((r["ts"], r["pos"], r["pmu_pos"], bool(r["stat"] & 0x2000)))
    starts = []
    for (source, pmu), series in by_pmu.items():
        series.sort()
        starts += [(source, pmu, now[1]) for last, now in zip([(0, 0, 0, False), *series], series) if now[3] and not last[3]]
    assert sorted(tuple(r) for r in watching["sync"].report().select("source_id", "pmu_id", "pos").collect()) == sorted(starts)

    windows = Counter((r["source_id"], int(r["ts"].timestamp() // 1)) for r in readings if r["pmu_pos"] == 1)
    counts = watching["counts"].report().selectExpr("source_id", "unix_seconds(window_start) s", "n").collect()
    assert len({r[:2] for r in counts}) == len(counts)
    assert all(0 < r.n <= windows[r.source_id, r.s] for r in counts)
    if files == 1:
        assert {(r.source_id, r.s): r.n for r in counts} == windows
    late = watching["latency"].report()
    first_at = sum(1 for k, (_, at) in seen.items() if arrived[k] and reasons[k] is None and model.frame_type(seen[k][0])[0] == "Data")
    assert late.groupBy("source_id", "minute").count().where("count > 1").count() == 0
    total = late.agg({"frames": "sum"}).first()[0]
    assert total == first_at if files == 1 else total <= first_at

    alarms = {(r.source_id, r.pos, r.pmu_pos) for r in watching["alarms"].report().collect()}
    seconds = defaultdict(list)
    expected = set()
    for r in readings:
        nominal = next(p["fnom_hz"] for p in configs[r["source_id"], r["idcode"]][r["config_pos"]]["pmus"] if p["pmu_pos"] == r["pmu_pos"])
        hz = r["freq"] if r["format"] & 8 else nominal + r["freq"] / 1000
        if math.isfinite(hz):
            seconds[nominal, int(r["ts"].timestamp() // 1)].append((r["source_id"], r["pmu_id"], hz))
            if abs(hz - nominal) > 0.1:
                expected.add((r["source_id"], r["pos"], r["pmu_pos"]))
    assert alarms == expected
    fleet = {(r.fnom_hz, r.s): (r.readings, r.sources, r.pmus, r.low, r.high) for r in watching["fleet"].report().selectExpr(
        "fnom_hz", "unix_seconds(second) s", "readings", "sources", "pmus", "min_hz low", "max_hz high").collect()}
    assert fleet == {k: (len(v), len({r[0] for r in v}), len({r[:2] for r in v}), min(r[2] for r in v), max(r[2] for r in v))
                     for k, v in seconds.items()}


def test_starts_with_a_configuration_and_late_ones(spark):
    """A device sends its configuration first; later ones govern only what arrives after them."""
    pmu = dict(station="A", pmu_id=7, format=15, phunit=[0], anunit=[], digunit=[], names=["V"], fnom=0, cfgcnt=0)
    wide = dict(pmu, phunit=[0, 0], names=["V", "W"])
    one, two = config2(1, 100, [pmu]), config2(1, 200, [wide])
    small, large = data_frame(1, 300, 0, bytes(18)), data_frame(1, 300, 0, bytes(26))
    steps = [[("s", 0, one)], [("s", 500, small), ("s", 600, large), ("s", 400, two), ("s", 700, large), ("s", 300, config2(1, 150, [pmu])),
                               ("s", 800, large), ("s", 450, small)], [("s", 900, large), ("s", 350, small)]]
    rows = [(*r, None) for step in steps for r in step]
    base = tempfile.mkdtemp(prefix="gridframes-frames-")
    os.makedirs(f"{base}/pmu_frames.parquet")
    job = FrameStreamJob(spark, tempfile.mkdtemp())
    for i, step in enumerate(steps):
        columns = [*map(list, zip(*step)), pa.array([None] * len(step), pa.timestamp("us", "UTC"))]
        path = f"{base}/pmu_frames.parquet/part-{i}.parquet"
        pq.write_table(pa.table(columns, ["source_id", "pos", "frame", "received_at"]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        job.run(spark, base)
    reasons, _, readings, _ = one_by_one(rows)
    assert {(r.pos, r.config_pos) for r in job.measurements.read().collect()} == {(r["pos"], r["config_pos"]) for r in readings}
    assert {r.pos: r.reason for r in job.rejects.read().collect()} == {p: v for (_, p), v in reasons.items() if v}
    assert reasons["s", 600] == "layout_mismatch" and reasons["s", 700] is None


def test_steps_of_several_devices():
    """Devices gone through together keep apart; within one, a configuration that came earlier hides later ones before it."""
    configs = pd.DataFrame({"source_id": ["b", "a", "b", "a"], "idcode": [7, 7, 7, 7], "pos": [10, 20, 30, 40], "arrived": ["4", "1", "2", "3"]})
    steps = {(r.source_id, r.pos): [s["config_pos"] for s in r.steps] for r in arrival_steps(configs).itertuples()}
    assert steps == {("b", 10): [10], ("b", 30): [30], ("a", 20): [20], ("a", 40): [20, 40]}


def test_monitors_read_written_measurements(spark):
    class Plans:
        def update(self, step):
            self.plan = step.readings._jdf.queryExecution().toString()
            self.rows = step.readings.count(), step.decoded.measurements.count()

    pmu = dict(station="A", pmu_id=7, format=15, phunit=[0], anunit=[], digunit=[], names=["V"], fnom=0, cfgcnt=0)
    frames = [config2(1, 100, [pmu]), *(data_frame(1, 300 + k, 0, bytes(18)) for k in range(3))]
    rows = pd.DataFrame({"source_id": "s", "pos": [0, 500, 600, 700], "frame": frames,
                         "received_at": pd.to_datetime([1, 2, 3, 4], unit="s", utc=True).astype("datetime64[us, UTC]")})
    plans = Plans()
    FrameStreamJob(spark, tempfile.mkdtemp(), [plans]).run(spark, in_files(pa.Table.from_pandas(rows), 1))
    assert "EvalPython" not in plans.plan
    assert plans.rows == (3, 3)
