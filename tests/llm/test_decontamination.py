"""Contamination against a plain search for word windows."""
import hashlib
import re

import pytest

from gridframes.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    doc, hit, met = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        size = min(10, len(passage))
        for i in range(len(passage) - size + 1 if passage else 0):
            for p in range(len(doc) - size + 1):
                if doc[p:p + size] == passage[i:i + size]:
                    hit.update(range(p, p + size))
                    met.add(str(item))
    return len(doc), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit)


LONG = "one two three four five six seven eight nine ten eleven twelve Été thirteen"
ITEMS = [(1, LONG), (2, "short Passage"), (10, LONG[:60] + " other end"), (3, None), (4, "..!"), (None, "no id here"),
         (5, "la " * 12), (2, "second text of two")]
TEXTS = ["", None, "nothing here", LONG, "x" + LONG, LONG.upper().replace("É", "É"), "so " + LONG + " " + LONG[4:],
         "SHORT, passage! short", "la " * 40, "no id here", LONG[:50], "a short", "passage second text of two",
         "Ünï " * 3000 + LONG, LONG]


@pytest.fixture
def tables(spark):
    docs = spark.createDataFrame([(i % 14, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, items string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block", [D.BENCHMARK_BYTES, 100])
def test_matches_brute_force(tables, monkeypatch, block):
    monkeypatch.setattr(D, "BENCHMARK_BYTES", block)
    docs, benchmark = tables
    items = [i for i in ITEMS if i[0] is not None]
    got = sorted(tuple(r)[:6] for r in D.contamination(docs, benchmark).collect())
    assert got == sorted((i % 14, *brute(t, items)) for i, t in enumerate(TEXTS))
    kept = D.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(t or "" for t in TEXTS if not brute(t, items)[4])


def test_longest_match(tables):
    longest = {r.doc_id: r.longest_match for r in D.contamination(*tables).collect()}
    assert longest[3] == 14 and longest[7] == 2 and longest[2] == 0


def test_empty_tables(tables):
    docs, benchmark = tables
    assert D.contamination(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in D.contamination(docs, benchmark.limit(0)).collect()} == {0}
