"""Quality and toxicity: held-out accuracy on made-up texts, and odd texts."""
import random

import numpy as np
import pytest

from gridframes.llm import quality as Q
from gridframes.llm import toxicity as X

SYLLABLES = "the ing tion er wh of ly and st re".split()
INSULTS = ("grubbel", "snarfwit", "mudkopf")  # stand for insults; made up for the test


def made_up(rng, words):
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(words)]


@pytest.fixture(scope="module")
def tables(spark):
    rng, docs, labels = random.Random(8), [], []
    for i in range(400):
        words = made_up(rng, rng.randint(5, 150))
        toxic, good = int(i % 4 == 0), int(i % 5 > 0)
        if toxic:
            for _ in range(1 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        docs.append((i, " ".join(words) if good else rng.choice(["!! ", " ### "]).join(w.upper() for w in words), "x"))
        labels.append((i, good, toxic))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "?!", "x"), (1003, " ".join(made_up(rng, 60000) + ["snarfwit", "mudkopf"]), "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("module, label, threshold", [(Q, "quality", 0.3), (X, "toxic", 0.7)])
def test_held_out_accuracy(tables, module, label, threshold):
    docs, labels = tables
    model = module.learn(docs, labels.where("doc_id % 3 > 0"))
    got = {r.doc_id: r.score for r in module.score(docs, model).collect()}
    assert len(got) == 404 and all(0 <= s <= 1 for s in got.values())
    held = [r for r in labels.collect() if r.doc_id % 3 == 0]
    assert np.mean([(got[r.doc_id] >= threshold) == r[label] for r in held]) > 0.93
    if module is X:
        assert got[1000] == got[1001] == got[1002] == 0
    assert module.score(docs.limit(0), model).count() == 0
    nothing = module.learn(docs, labels.limit(0))
    assert nothing is None and module.score(docs, nothing).count() == 404
