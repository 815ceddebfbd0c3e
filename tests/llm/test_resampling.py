"""Checksums of spans against zlib, and drawn documents against a plain calculation."""
import hashlib
import math
import random
import re
import zlib

import numpy as np

from gridframes.llm import resampling
from gridframes.llm.checksums import DEPTH, crc32_of_spans


def test_checksums_of_spans():
    rng = random.Random(1)
    data = rng.randbytes(6000)
    spans = [(0, 0), (5, 5), (0, 6000), (0, DEPTH), (3, DEPTH + 4), (0, 3 * DEPTH)]
    spans += [tuple(sorted((rng.randrange(6000), rng.randrange(6000)))) for _ in range(300)]
    spans += [(a, min(a + rng.randrange(40), 6000)) for a in range(0, 6000, 7)]
    starts, ends = np.array(spans).T
    got = crc32_of_spans(np.frombuffer(data, np.uint8), starts, ends)
    assert got.tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain(docs, target):
    seen, wanted = [0] * 10000, [0] * 10000
    for table, counts in ((docs, seen), (target, wanted)):
        for _, text in table:
            for bucket in plain_features(text)[1]:
                counts[bucket] += 1
    s, t = sum(seen), sum(wanted)
    gain = [math.floor(1000 * math.log((b + 1) * (s + 10000) / ((a + 1) * (t + 10000)))) for a, b in zip(seen, wanted)]
    rows = []
    for doc, text in docs:
        n, found = plain_features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    drawn = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(drawn[:5 * len(drawn) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def made_up_documents():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeÀé5", k=rng.randint(1, 9))) for _ in range(300)] + ["Word", "ö" * 300, "Z" * 70]
    texts = ["".join(w + rng.choice([" ", ", ", "\n\n", "."]) for w in rng.choices(words, k=rng.randint(0, 60))) for _ in range(700)]
    texts += ["word " * 20, "word " * 19 + "end", "a " * 40000, None, "", "?", "no space at the end", "one"]
    return list(enumerate(texts)), [(i, " ".join(rng.choices(words[:80], k=50))) for i in range(30)]


def test_equals_plain_calculation(spark):
    docs, target = made_up_documents()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, weight long").repartition(5)
    got = resampling.importance_resample(frame, spark.createDataFrame(target, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, target)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.importance_resample(none, none).count() == 0
    one = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert resampling.importance_resample(one, none).count() == 2
