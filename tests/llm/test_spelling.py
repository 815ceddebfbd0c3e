"""Near words, forms and roots against a comparison of all pairs."""
import random
import re
from collections import Counter

import pytest

from gridframes.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(texts):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    form, out = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
        out[word] = [n, len(near), form[word], counts[best] if form[word] else None]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word].append(root)
    return out


def made_up_texts():
    """Words over few letters, so that many are near each other; made up for the test."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aàb", k=rng.randint(5, 8))) for _ in range(250)]
    words += ["x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, "Straße", "STRASSE", "Éclair", "éclair", "eclair"]
    heads = ["colour", "colours", "colourz", "kolourz"]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(40)] + [" ".join(words[250:])] * 6
    texts += [" ".join(w for w, n in zip(heads, (700, 130, 25, 5)) for _ in range(n)), None, "", "1 2 3"]
    return texts


@pytest.mark.parametrize("list_chars", [spelling.LIST_CHARS, 40])
def test_equals_all_pairs(spark, list_chars):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    got = {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in spelling.spelling_variants(docs, list_chars=list_chars).collect()}
    expected = plain(texts)
    assert expected["kolourz"][-1] == "colour"
    assert got == expected


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
