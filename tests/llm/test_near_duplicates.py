"""Near-duplicate groups against all pairs of made-up texts."""
import random
import re

import pytest

from gridframes.llm import near_duplicates as N
from gridframes.llm.components import connected_components
from gridframes.plans.materialize import Workspace


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            break
    return root


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = [None, "", " \n", "one", "ONE", "one two", "Été un deux", "été un deux", "a b c d e", "A  b\tc d e"]
    base = [f"w{rng.randrange(5000)}" for _ in range(200)]
    made += [" ".join(edited(base, rng.randrange(12), rng)) for _ in range(80)]
    chain = [f"c{rng.randrange(5000)}" for _ in range(120)]
    for _ in range(12):
        chain = edited(chain, 2, rng)
        made.append(" ".join(chain))
    made += [" ".join(f"u{rng.randrange(300)}" for _ in range(rng.randrange(3, 900))) for _ in range(40)]
    return made + made[20:30] + [" ".join(base) * 300]


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(1000 - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    sets = {1000 - i: shingles(t) for i, t in enumerate(texts)}
    ids = sorted(i for i in sets if sets[i])
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    got = {r.doc_id: r for r in N.near_duplicates(docs).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in N.near_duplicates(docs).collect())
    assert got == [(0, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_estimate_follows_similarity():
    import numpy as np
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    sets = np.concatenate([items[:2000], items[500:2500]])
    registers = N.sketches(sets, np.array([0, 2000, 4000]))
    merged = N.sketches(items[:2500], np.array([0, 2500]))
    assert (np.maximum(registers[0], registers[1]) == merged[0]).all()
    size = np.array([2000])
    assert abs(N.estimate(registers[:1], registers[1:], size, size)[0] - 0.6) < 0.15


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links, Workspace(spark, "test")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_tiles_join_what_central_documents_leave_apart(spark, texts, monkeypatch):
    """One bucket of all documents, cut into many tiles, yields the components of all pairs."""
    import numpy as np
    monkeypatch.setattr(N, "TILE_DOCUMENTS", 8)
    rows = {i: N.shingle_sets(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]), 5)
            for i, t in enumerate(texts) if t and t.strip()}
    documents = spark.createDataFrame(
        [(i, len(s), bytearray(N.sketches(s, w)[0].tobytes()), s.view(np.int64).tolist()) for i, (s, w) in rows.items()],
        "id long, n long, sketch binary, items array<long>")
    members = documents.selectExpr("0L AS key", "id", "n")
    labels = spark.createDataFrame([], "id long, component long")
    found = N.remaining_links(members, documents, documents.select("id", "items"), labels, 0.75).collect()
    sets = {i: shingles(texts[i]) for i in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert {(min(a, b), max(a, b)) for a, b in found} <= set(links)
    assert components(sets, [(r.a, r.b) for r in found]) == components(sets, links)
