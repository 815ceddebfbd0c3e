"""Writing jobs: reruns leave the same rows; values survive the round trip."""

import math
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from gridframes.operators.configs import pmu_configs
from gridframes.plans import jobs as J
from gridframes.plans import queries as Q
from gridframes.plans.analytics import pmu_config_history
from gridframes.plans.pipeline import decode_frames
from gridframes.sources.captures import read_table

KEY = ["source_id", "pos", "pmu_pos"]


@pytest.fixture(scope="module")
def base(data_dir):
    folder = tempfile.mkdtemp(prefix="gridframes-jobs-test-")
    for name in ["pmu_frames", "capture_chunks", "capture_files", "frame_topic"]:
        shutil.copy(f"{data_dir}/odd/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_capture_to_measurements_rerun_is_stable(spark, base):
    first = _rows(Q.capture_to_measurements(spark, base), KEY + ["config_pos", "stat"])
    second = _rows(Q.capture_to_measurements(spark, base), KEY + ["config_pos", "stat"])
    assert first == second and len(first) == len(set(first))
    batch = _rows(decode_frames(read_table(spark, base, "pmu_frames")).measurements,
                  KEY + ["config_pos", "stat"])
    assert first == batch


def test_write_measurements_round_trip_keeps_special_floats(spark, base):
    back = Q.write_measurements(spark, base)
    got = {(r.source_id, r.pos, r.pmu_pos): r.freq for r in back.collect()}
    assert "day" in back.columns
    again = Q.write_measurements(spark, base)
    assert again.count() == len(got)
    src = {(r.source_id, r.pos, r.pmu_pos): r.freq for r in
           decode_frames(read_table(spark, base, "pmu_frames")).measurements.collect()}
    assert set(src) == set(got)
    for k, v in src.items():
        w = got[k]
        assert (math.isnan(v) and math.isnan(w)) or (v == w and math.copysign(1, v) == math.copysign(1, w))


def test_config_catalog_and_history_equal_the_full_decode(spark, base):
    """Loads in either order, the catalogue twice; copies of one frame may differ between the loads."""
    want = pmu_configs(decode_frames(read_table(spark, base, "pmu_frames")).configs)
    history = pmu_config_history(want)
    for _ in range(2):
        assert _rows(Q.config_catalog(spark, base), want.columns) == _rows(want, want.columns)
    got = Q.pmu_config_history(spark, base)
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, got.select(*history.columns).collect()), key=key) == sorted(map(tuple, history.collect()), key=key)


def test_measurement_upsert(spark, base, data_dir):
    merged = Q.measurement_upsert(spark, base)
    assert merged.groupBy(*KEY).count().where(F.col("count") > 1).count() == 0
    first = _rows(merged, KEY)
    assert _rows(Q.measurement_upsert(spark, base), KEY) == first
    clean = tempfile.mkdtemp(prefix="gridframes-upsert-test-")
    shutil.copy(f"{data_dir}/sf0.001/pmu_frames.parquet", f"{clean}/pmu_frames.parquet")
    full = decode_frames(read_table(spark, clean, "pmu_frames")).measurements
    assert _rows(Q.measurement_upsert(spark, clean), KEY) == _rows(full, KEY)


def test_merge_into_a_table_without_rows(spark):
    """A partitioned table that has got no row yet takes the first ones."""
    path = f"{tempfile.mkdtemp()}/readings"
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 2, "y")], "source_id string, pos long, day string")
    for batch in (rows.limit(0), rows, rows):
        J.merge_new_keys(spark, batch, path, ["source_id", "pos"], "day")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("a", 1, "x"), ("b", 2, "y")]
