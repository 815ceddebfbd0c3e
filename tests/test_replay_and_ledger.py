"""Replay files, the ledger of captured bytes and the log of reconfigurations, against plain Python."""

import os
import random
import tempfile
from collections import defaultdict

import model
import pyarrow.parquet as pq
import pytest

from gridframes.plans import queries as Q
from gridframes.plans import replay as R

FIELDS = ["station", "format", "phnmr", "annmr", "dgnmr", "fnom_hz", "cfgcnt"]


def frame_rows(data_dir, table=None):
    table = table or pq.read_table(f"{data_dir}/odd/pmu_frames.parquet")
    return list(zip(*(table[c].to_pylist() for c in ("source_id", "pos", "frame", "received_at"))))


@pytest.mark.parametrize("per_file", [3000, 7])
def test_replay_files(spark, data_dir, per_file, monkeypatch):
    frames = {k: v[0] for k, v in model.dedup(frame_rows(data_dir)).items()}
    reasons, _, _, bound = model.run(frames)
    data = defaultdict(list)
    for (source, pos), at in bound.items():
        if reasons[source, pos] is None:
            data[source, at].append(pos)
    want = {}
    for (source, at), places in data.items():
        places = sorted(places)
        for i in range(0, len(places), per_file):
            part = places[i:i + per_file]
            want[source, at, i // per_file + 1] = (len(part), frames[source, at] + b"".join(frames[source, p] for p in part))
    monkeypatch.setattr(R.replay_contents, "__defaults__", (per_file,))
    for _ in range(2):
        got = Q.replay_files(spark, f"{data_dir}/odd").collect()
        assert len(got) == len(want)
        assert {(r.source_id, r.config_pos, r.file_no): (r.frames, bytes(r.content)) for r in got} == want


def test_replay_names_and_no_frames(spark):
    names = ["a/b", "A/b", "ä b", "%2F", ""]
    configs = spark.createDataFrame([(n, 0, n.encode() + b"|") for n in names], "source_id string, pos long, frame binary")
    data = spark.createDataFrame([(n, 5 * i, 0, bytes([i])) for n in names for i in (3, 1, 2)],
                                 "source_id string, pos long, config_pos long, frame binary")
    folder = tempfile.mkdtemp()
    got = R.write_replay_files(R.replay_contents(data, configs), folder).collect()
    assert {r.source_id: bytes(r.content) for r in got} == {n: n.encode() + b"|\x01\x02\x03" for n in names}
    assert R.write_replay_files(R.replay_contents(data.limit(0), configs), folder).count() == 0


def expected_log(rows):
    kept, pmus = model.dedup(rows), defaultdict(dict)
    for (source, pos), (frame, at, _) in kept.items():
        if model.pre_reason(frame) is None and model.frame_type(frame)[0] == "Config-2":
            for p in reversed((model.parse_config(frame) or {"pmus": []})["pmus"]):
                pmus[source, p["pmu_id"]][pos] = ([p[c] for c in FIELDS], at)
    log = set()
    for (source, pmu), configs in pmus.items():
        before, start = None, None
        for pos, (values, at) in sorted(configs.items()):
            if values != before:
                changed = tuple(c for c, a, b in zip(FIELDS, values, before or values) if a != b)
                log.add((source, pmu, pos, start, changed, at and round(at.timestamp() * 1e6), *values))
                before, start = values, pos
    return log
