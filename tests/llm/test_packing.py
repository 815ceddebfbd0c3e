"""Packed bins: nothing lost, no conflicts, and the tightest compatible bin each time."""
import random

from gridframes.llm import packing as P


def plain_best_fit(sizes, sources, clusters, capacity):
    bins, out = [], [None] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(capacity - sum(sizes[j] for j in b), n) for n, b in enumerate(bins)
                if sum(sizes[j] for j in b) + sizes[i] <= capacity
                and not any(sources[j] & sources[i] or clusters[j] & clusters[i] for j in b)]
        if not fits:
            bins.append([])
        number = min(fits)[1] if fits else len(bins) - 1
        bins[number].append(i)
        out[i] = number
    return out


def test_tightest_compatible_bin():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(0, 40)
        sizes = [rng.randint(1, 20) for _ in range(n)]
        sources, clusters = [1 << rng.randint(0, 8) for _ in range(n)], [rng.choice([0, 1, 2]) for _ in range(n)]
        assert P.best_fit(sizes, sources, clusters, 20)[0].tolist() == plain_best_fit(sizes, sources, clusters, 20)


def test_everything_is_placed_once(spark):
    rows = [(i, "é" * (i % 40), ["a", "b", "c", None][i % 4], "x") for i in range(300)]
    rows += [(500, None, "a", "x"), (501, "long " * 100, "a", "x"), (None, "no id", "a", "x"), (600, "again", "b", "x"), (600, "again", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, bin string")
    got = P.pack(docs, capacity=64).collect()
    expected = sorted((r[0] or -1, len((r[1] or "").encode())) for r in rows)
    total, bins = {}, {}
    for r in got:
        total[r.doc_id or -1] = total.get(r.doc_id or -1, 0) + r.length
        if r.bin:
            bins.setdefault(r.bin, []).append(r)
    sums = {}
    for key, size in expected:
        sums[key] = sums.get(key, 0) + size
    assert total == sums
    source = {r[0]: r[2] for r in rows}
    for held in bins.values():
        held.sort(key=lambda r: r.position)
        assert all(a.position + a.length == b.position for a, b in zip(held, held[1:]))
        assert held[0].position == 0 and held[-1].position + held[-1].length <= 64
        known = [source[r.doc_id] for r in held if source[r.doc_id]]
        assert len(known) == len(set(known))
    assert P.pack(docs.limit(0)).count() == 0
