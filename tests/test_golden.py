"""Literal frames with known contents, decoded end to end."""

import math

import pytest
from pyspark.sql import functions as F

from gridframes.operators.frames import annotate
from gridframes.operators.measurements import decode_fixed_layout, record_fields
from gridframes.plans.pipeline import decode_frames
from gridframes.operators import configs as C
from gridframes.operators import units as U

G1 = bytes.fromhex(
    "AA01 0032 03E9 65920080 0007A120 0000"
    "43660000 00000000 C2E60000 C3474000 C2E60000 43474000"
    "42481000 BE000000 A109".replace(" ", ""))

_NAMES = ["VA", "VB", "VC", "I1", "ANALOG1", "ANALOG2", "ANALOG3"] + [
    f"BREAKER {x} STATUS" for x in "123456789ABCDEFG"]
G2 = (bytes.fromhex("AA3101C61E36448527F056071098000F42400001")
      + b"Station A".ljust(16, b" ")
      + bytes.fromhex("1E36 0004 0004 0003 0001".replace(" ", ""))
      + b"".join(n.encode().ljust(16, b" ") for n in _NAMES)
      + bytes.fromhex("000DF847 000DF847 000DF847 0100B2D0 00000001 01000001 02000001"
                      " 0000FFFF 0000 0016 001E D5D1".replace(" ", "")))
G3 = bytes.fromhex(
    "AA01 0034 1E36 44853600 000041B1 0000"
    "392B 0000 E36A CE7C E36A 3183 0444 0000"
    "09C4 0000 42C80000 447A0000 461C4000 3C12 D43F".replace(" ", ""))
G4 = bytes.fromhex("AA41 0012 1E36 44856030 0F0BBFD0 0002 CE00".replace(" ", ""))


def _frames(spark, rows):
    return spark.createDataFrame(
        [(s, p, f, None) for s, p, f in rows],
        "source_id string, pos long, frame binary, received_at timestamp")


def test_golden_sizes():
    assert len(G1) == 50 and len(G2) == 454 and len(G3) == 52 and len(G4) == 18


def test_g1_fixed_layout(spark):
    ann = annotate(_frames(spark, [("g", 0, G1)]))
    row = decode_fixed_layout(ann).collect()[0]
    assert row.idcode == 1001 and row.soc == 1704067200 and row.fraction == 500000
    assert [(p.a, p.b) for p in row.phasors] == [(230, 0), (-115, -199.25), (-115, 199.25)]
    assert row.freq == 50.015625 and row.dfreq == -0.125
    assert row.config_pos is None and row.pmu_id is None and row.format == 14


def test_g2_config_and_g3_data(spark):
    decoded = decode_frames(_frames(spark, [("g", 0, G2), ("g", 454, G3), ("g", 506, G4)]))
    cfg = decoded.configs.collect()[0]
    assert (cfg.idcode, cfg.soc, cfg.time_base) == (7734, 1149577200, 1000000)
    assert (cfg.time_quality, cfg.fraction) == (86, 463000)
    assert cfg.num_pmu == 1 and cfg.data_rate == 30
    pmu = cfg.pmus[0]
    assert (pmu.phnmr, pmu.annmr, pmu.dgnmr, pmu.fnom_hz, pmu.cfgcnt) == (4, 3, 1, 60, 22)
    names = C.channel_names(decoded.configs).where(F.col("kind") == "analog").orderBy(
        "channel_pos").select("name").collect()
    assert [r.name for r in names] == ["ANALOG1", "ANALOG2", "ANALOG3"]
    ph = C.phasor_units(decoded.configs).orderBy("channel_pos").collect()
    assert [(r.unit_type, r.scale) for r in ph] == [("V", 915527)] * 3 + [("I", 45776)]
    an = C.analog_units(decoded.configs).orderBy("channel_pos").collect()
    assert [(r.unit_type, r.scale) for r in an] == [("PoW", 1), ("RMS", 1), ("Peak", 1)]
    dg = C.digital_units(decoded.configs).collect()[0]
    assert (dg.normal, dg.valid) == (0, 65535)

    m = decoded.measurements.collect()
    assert len(m) == 1
    r = m[0]
    assert r.ts.isoformat().startswith("2006-06-06T08:00:00.016817")
    assert [(p.a, p.b) for p in r.phasors] == [(14635, 0), (-7318, -12676), (-7318, 12675),
                                               (1092, 0)]
    assert (r.freq, r.dfreq) == (2500, 0)
    assert r.analogs == [100, 1000, 10000] and r.digitals == [15378]

    eu = U.engineering_units(U.with_channels(decoded.measurements,
                                             U.channel_table(decoded.configs))).collect()[0]
    assert eu.freq_hz == pytest.approx(62.5)
    assert eu.eu_phasors[0].a == pytest.approx(133987.37645)
    assert math.hypot(eu.eu_phasors[3].a, eu.eu_phasors[3].b) == pytest.approx(499.87392, rel=1e-6)

    kinds = {r.pos: (r.frame_type, r.reason) for r in decoded.frames.collect()}
    assert kinds[506] == ("Command", None)


def _record(measurements):
    return {(r.key, r.item, r.part): r.num for r in record_fields(measurements).collect()}


def test_record_keeps_the_original_value_conventions(spark):
    floats = _record(decode_fixed_layout(annotate(_frames(spark, [("g", 0, G1)]))))
    assert (floats["FRACSEC", None, "last_byte"], floats["FRACSEC", None, "first_bytes"]) == (32, 1953)
    assert floats["1-PHASORS", 2, "b"] == -199.25 and floats["1-DFREQ", None, None] == -0.125
    integers = _record(decode_frames(_frames(spark, [("g", 0, G2), ("g", 454, G3)])).measurements)
    assert integers["1-PHASORS", 2, "a"] == 58218 and integers["1-PHASORS", 3, "b"] == 12675
    assert integers["1-FREQ", None, None] == 2500 and integers["1-ANALOG", 3, None] == 10000
