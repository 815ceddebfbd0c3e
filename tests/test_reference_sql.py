"""Queries against their DuckDB reference SQL on small tables."""

import duckdb
import pytest

from gridframes.operators import frames as FR
from gridframes.sources import captures as S

TABLES = ["pmu_frames", "capture_chunks", "capture_files", "frame_topic"]


def _duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con.sql(sql).fetchall()


def _norm(rows):
    return sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v
                        for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["classify_frames", "decode_headers", "dedup_copies", "read_captures"])
def test_matches_reference_sql(spark, data_dir, scale, name):
    base = f"{data_dir}/{scale}"
    if name == "classify_frames":
        got = FR.classify_frames(S.dedup_frames(S.read_table(spark, base, "pmu_frames")))
        want = _duck(base, FR.CLASSIFY_FRAMES_SQL)
    elif name == "decode_headers":
        got = FR.decode_headers(S.dedup_frames(S.read_table(spark, base, "pmu_frames")))
        want = _duck(base, FR.DECODE_HEADERS_SQL)
    elif name == "dedup_copies":
        got = S.dedup_frames(S.read_table(spark, base, "pmu_frames")).select(
            "source_id", "pos", "frame", "copies")
        want = [(r[0], r[1], r[2], r[4]) for r in _duck(base, S.DEDUP_FRAMES_SQL)]
    else:
        got = S.read_captures(spark, base)
        want = _duck(base, S.READ_CAPTURES_SQL)
    assert _norm(got.collect()) == _norm(want)
