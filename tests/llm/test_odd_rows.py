"""Rows that would be lost or stop a job if taken lightly. All credentials here are made up for the test."""
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridframes.llm import language, main_text, near_duplicates, sampling, secrets, text


def test_corpus_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "1234 ?", None), (3, "ein Text", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    kept = language.keep_identified(docs, language.learn(docs, "doc_id", "text", "lang"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_sample_of_a_very_large_table(spark):
    """A label with a thousand million times the wanted rows still gives about that many."""
    rows = spark.range(200_000).select("id", F.lit("x").alias("label"))
    place = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(10 ** 6)) * 10 ** 9 + F.pmod(F.xxhash64(F.lit("finer"), "id"), F.lit(10 ** 9))
    assert rows.where(place < sampling.PLACES // 1000).count() == pytest.approx(200, abs=60)
    assert sampling.PLACES * 800 // 10 ** 12 > 0
    assert sampling.sample_per_label(rows, "label", 1000, "id").count() == pytest.approx(1000, abs=130)
    assert sampling.sample_per_label(rows, "label", 10 ** 6, "id").count() == 200_000


@pytest.mark.parametrize("content, value", [
    ('passphrase = "xK9 vQ2 mZ7 pL4wq" end', "xK9 vQ2 mZ7 pL4wq"), ("the pwd: Grüße7xQ!zk9 now", "Grüße7xQ!zk9"),
    ('password: "correct horse battery staple".', "correct horse battery staple"), ("pwd: 'it\\'s w3 T9x'", "it\\'s w3 T9x")])
def test_values_with_spaces_and_letters_outside_ascii(content, value):
    a, b = next(secrets.context_values(content))
    assert content[a:b] == value
    assert any(start <= a and b <= end for start, _, end in secrets.find_spans(content))


def test_open_quote_ends_with_its_line():
    assert list(secrets.context_values('password: "short\nlong line of "text"')) == []


@pytest.mark.parametrize("html, texts", [
    ('<article><p title="5" screen">One is here.</p><p>A 5" pipe.</p><p>Three.</p></article>', ["One is here.", 'A 5" pipe.', "Three."]),
    ("<p data=it's>One.</p><p>Two.</p>", ["One.", "Two."]), ('<p title="a > b">One.</p>', ["One."]),
    ("<p title='a > b' x = \"<i>\">One.</p>", ["One."]), ("<p a==>One.</p><p", ["One."])])
def test_stray_quotes_in_tags(html, texts):
    assert [content for content, _ in main_text.page_blocks(html)] == texts


def test_blocks_of_many_short_texts():
    rows = [end - row for row, end, _, _ in text.blocks(pa.array(["ab"] * 5000))]
    assert sum(rows) == 5000 and max(rows) == text.BLOCK_ROWS


def test_rows_that_share_an_id(spark):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    near = a.replace("a30", "x")
    rows = [(1, b), (1, a), (2, near), (2, near), (3, b + " end"), (4, "alone here"), (4, None), (None, a), (1, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in got) == sorted(
        [(1, 1, 56), (1, 1, 56), (1, 1, 56), (2, 1, 56), (2, 1, 56), (3, 1, 57), (4, 4, 1), (4, 4, 0), (0, 0, 56)])
    kept = [r.text for r in near_duplicates.one_of_each(docs).collect()]
    assert len(kept) == 4 and {None, "alone here"} < set(kept)
