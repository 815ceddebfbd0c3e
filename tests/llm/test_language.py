"""Language identification: held-out accuracy on made-up sentences, and odd texts."""
import random

import pytest

from gridframes.llm import language as L

SYLLABLES = {"en": "the ing and tion er that wh of", "de": "der ung sch ein und ich keit ö", "nl": "het een ij van oor aan ge den",
             "fr": "le eau que é tion oi les è", "es": "el ción ado que ñ os rr la"}


def made_up(language, rng, words):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    rows = [(i, made_up(lang, rng, rng.randint(8, 60)), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    return docs, L.learn(docs.where("doc_id % 3 > 0"), "doc_id", "text", "lang")


def test_held_out_accuracy(tables):
    docs, model = tables
    got = {r.doc_id: r for r in L.identify(docs, model).collect()}
    held = [r for r in docs.collect() if r.doc_id % 3 == 0]
    assert sum(got[r.doc_id].lang_pred == r.lang for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_texts(spark, tables):
    texts = [None, "", "123 !? \n", "é", "der ungschein und keit " * 20000]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], tables[0].schema)
    got = [r.lang_pred for r in L.identify(docs, tables[1]).orderBy("doc_id").collect()]
    assert got[:3] == ["und"] * 3 and got[3] != "und" and got[4] == "de"
    kept = L.keep_identified(docs, tables[1])
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4]
    assert {r.lang_pred for r in L.identify(docs, L.learn(docs, "doc_id", "text", "lang")).collect()} == {"und"}


def test_prediction_ignores_neighbouring_texts(spark, tables):
    docs, model = tables
    some = docs.where("doc_id < 40")
    together = {r.doc_id: r.score for r in L.identify(some.coalesce(1), model).collect()}
    for row in some.where("doc_id % 13 = 0").collect():
        alone = L.identify(spark.createDataFrame([row], docs.schema), model).first()
        assert abs(alone.score - together[row.doc_id]) < 1e-5
