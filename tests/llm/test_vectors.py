"""Vector groups against all pairwise cosines."""
import numpy as np
import pytest

from gridframes.llm import vectors as V


@pytest.mark.parametrize("tile", [4096, 60])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(V, "TILE", tile)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    x = [(centres[i % 12] + rng.standard_normal(16) * rng.choice([0.1, 0.35, 0.6])).tolist() for i in range(220)]
    x += [x[3], x[3], x[3], None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    x += [(np.array(x[5]) * 1e-200).tolist()]
    rows = [(900 - i, v, i) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies long")
    ids = [r[0] for r in rows if r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    y = np.array([dict((r[0], r[1]) for r in rows)[i] for i in ids])
    y = y / np.abs(y).max(axis=1, keepdims=True)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near = y @ y.T >= 0.9
    links = {i: int(near[k].sum()) - 1 for k, i in enumerate(ids)}
    root = np.array(ids)
    while True:
        new = np.where(near, root[None, :], 10**6).min(axis=1)
        if (new == root).all():
            break
        root = new
    groups = dict(zip(ids, root.tolist()))
    for r in V.near_duplicate_vectors(table).collect():
        assert (r.n_links, r.component_id) == (links.get(r.vec_id, 0), groups.get(r.vec_id, r.vec_id))
        assert r.kept == (r.vec_id == r.component_id)


def test_empty_table(spark):
    assert V.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_tiles_grow_with_the_table():
    assert V.tile_count(0, 64) == V.tile_count(4096, 64) == 1 and V.tile_count(4097, 64) == 2
    assert V.tile_count(2_000_000, 64) == 64
    assert V.tile_count(50_000_000, 64) == 763  # full tiles of 32 MB
