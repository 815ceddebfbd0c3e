"""Language identification in two steps: first the family, then the language.

Texts become the square roots of their letter-trigram frequencies. One linear
support vector machine per language family picks the family; within it, one
machine for each pair of its languages votes for the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.llm import text
from gridframes.llm.sampling import held_out, sample_per_label

BUCKETS = 4096
#: Bound on the labelled texts used per language.
SAMPLE = 800
UNKNOWN = "und"

#: Families of closely related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "pt", "it", "ca", "gl", "ro"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "mr", "ne", "bn", "pa", "gu"),
}


class Model(NamedTuple):
    languages: list[str]
    family: list[int]
    family_weights: np.ndarray
    pairs: list[tuple[int, int]]
    pair_weights: np.ndarray


def letter_table() -> np.ndarray:
    """Byte table: letters lower-cased, all other ASCII a space. Non-ASCII letters of
    the Latin-1 range fold their case too, as it is one bit of their second byte."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    table[0x80:0x9F] += 32
    return table


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of hashed trigram frequencies, one row per text (zero without letters)."""
    texts = len(offsets) - 1
    letters = text.translate(data, letter_table())
    single = np.ones(len(letters), bool)
    single[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    offsets = np.concatenate([[0], np.cumsum(single)])[offsets]
    code = letters[single].astype(np.uint32)
    if len(code) < 3:
        return np.zeros((texts, BUCKETS), np.float32)
    gram = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77)) + code[2:] * np.uint32(0xC2B2AE3D)
    gram = ((gram * np.uint32(0x27D4EB2F)) >> np.uint32(20)).astype(np.int64)
    gram += np.repeat(np.arange(texts) * BUCKETS, np.diff(offsets))[:-2]
    whole = np.ones(len(gram), bool)
    for before in (1, 2):
        at = offsets[1:-1] - before
        whole[at[(at >= 0) & (at < len(gram))]] = False
    out = np.bincount(gram[whole], minlength=texts * BUCKETS).reshape(texts, BUCKETS).astype(np.float32)
    total = out.sum(axis=1, keepdims=True)
    return np.sqrt(out / np.maximum(total, 1))


def has_letter(content: str) -> bool:
    return any(c.isalpha() for c in content)


def train_svm(rows: np.ndarray, sides: np.ndarray, penalty: float = 30.0, steps: int = 120) -> np.ndarray:
    """Linear support vector machines (squared hinge) for several targets at once.

    ``sides`` holds +1, -1 or 0 (row unused) per row and target. Solved by
    accelerated gradient steps; the last weight is the bias.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    counts = np.stack([np.maximum((sides == s).sum(axis=0), 1) for s in (1, -1)])
    weight = np.where(sides > 0, 0.5 / counts[0], np.where(sides < 0, 0.5 / counts[1], 0)).astype(np.float32) * penalty
    bound = 1 + 4 * penalty
    now = ahead = np.zeros((rows.shape[1], sides.shape[1]), np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sides * (rows @ ahead)) * weight * sides
        new = ahead - (ahead - 2 * (rows.T @ slack)) / bound
        ahead = new + step / (step + 3) * (new - now)
        now = new
    return now


def fit(rows: np.ndarray, labels: list[str]) -> Model:
    languages = sorted(set(labels))
    of = {code: name for name, codes in FAMILIES.items() for code in codes}
    names = [of.get(language, language) for language in languages]
    families = sorted(set(names))
    family = [families.index(name) for name in names]
    y = np.array([languages.index(label) for label in labels])
    side = np.where(np.array(family)[y][:, None] == np.arange(len(families)), 1, -1).astype(np.float32)
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]
    versus = np.stack([np.where(y == a, 1, np.where(y == b, -1, 0)) for a, b in pairs], axis=1).astype(np.float32) \
        if pairs else np.zeros((len(y), 0), np.float32)
    return Model(languages, family, train_svm(rows, side), pairs, train_svm(rows, versus))


def predict(model: Model, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language number and confidence (0 to 1) per row."""
    sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -5, 5)))
    of_family = rows @ model.family_weights[:-1] + model.family_weights[-1]
    best = of_family.argmax(axis=1)
    votes = np.zeros((len(rows), len(model.languages)))
    closest = np.full((len(rows), len(model.languages)), np.inf)
    versus = rows @ model.pair_weights[:-1] + model.pair_weights[-1]
    for k, (a, b) in enumerate(model.pairs):
        votes[:, a] += versus[:, k] > 0
        votes[:, b] += versus[:, k] <= 0
        closest[:, a] = np.minimum(closest[:, a], versus[:, k])
        closest[:, b] = np.minimum(closest[:, b], -versus[:, k])
    votes[np.array(model.family)[None, :] != best[:, None]] = -1
    chosen = (votes + 1e-3 * np.tanh(np.minimum(closest, 1))).argmax(axis=1)
    at = np.arange(len(rows))
    return chosen, sure(of_family[at, best]) * sure(closest[at, chosen])


def learn(docs: DataFrame, id_column: str, text_column: str, label_column: str, per_label: int = SAMPLE) -> Model:
    """Fit on a bounded sample of the labelled texts; their features are counted in tasks.

    Without any labelled text, the model calls every text ``und``.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.blocks(batch.column("text")):
                found = features(data, offsets).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(row, end - row), pa.array(
                    [r.tobytes() for r in found], pa.binary())], ["label", "features"])

    sample = sample_per_label(rows, "label", per_label, "id").mapInArrow(count, "label string, features binary").toArrow()
    if not sample.num_rows:
        return Model([UNKNOWN], [0], np.zeros((BUCKETS + 1, 1), np.float32), [], np.zeros((BUCKETS + 1, 0), np.float32))
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return fit(x, sample["label"].to_pylist())


def _identified(model: Model, column: pa.Array) -> Iterator[tuple[int, int, list, list]]:
    for row, end, data, offsets in text.blocks(column):
        chosen, score = predict(model, features(data, offsets))
        names, score = [model.languages[c] for c in chosen], score.tolist()
        ascii_letters = np.concatenate([[0], np.cumsum((data | 32) - 97 < 26)])
        for i in np.flatnonzero(np.diff(ascii_letters[offsets]) == 0):
            content = column[row + int(i)].as_py()
            if content is None or not has_letter(content):
                names[i], score[i] = UNKNOWN, 0.0
        yield row, end, names, score


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text: the id column, ``lang_pred`` and ``score`` (0 to 1).
    Null texts and texts without a letter are ``und`` with score 0."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, names, score in _identified(model, batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, end - row), pa.array(names), pa.array(score, pa.float64())],
                    ["id", "lang_pred", "score"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def keep_identified(docs: DataFrame, model: Model, text_column: str = "text", languages: list[str] | None = None,
                    min_score: float = 0.0) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in one of the languages (all learned
    ones unless given) with at least this score. Texts without letters are rejected.
    A model that learned no language tells none apart, and then all other texts stay."""
    if languages is None and model.languages == [UNKNOWN]:
        languages, min_score = [UNKNOWN], 0.0
    wanted = set(languages if languages is not None else model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, names, score in _identified(model, batch.column(text_column)):
                keep = [name in wanted and s >= min_score and s > 0 for name, s in zip(names, score)]
                yield batch.slice(row, end - row).filter(pa.array(keep, pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the table ``documents``, learned from three quarters of its labels."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    apart = held_out("doc_id", 4, 2)
    model = learn(docs.where(~apart), "doc_id", "text", "lang")
    return identify(docs, model).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
