"""Text quality by the votes of similar labelled texts.

A text is counted as hashed terms: letter trigrams, trigrams of its shape
(letters, capitals and digits reduced to one sign each) and repeated words. A
truncated singular value decomposition of a labelled sample maps the weighted
counts to latent-semantic vectors. Every document is compared with all labelled
vectors, block by block, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.llm import language, text
from gridframes.llm.sampling import held_out, sample_per_label

SHAPES = 4096
DIMENSIONS = 48
NEIGHBOURS = 15
#: Bound on the labelled texts used per label.
SAMPLE = 1500


class Model(NamedTuple):
    weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def shape_table() -> np.ndarray:
    """Byte table: small letters a, capitals A, digits 0, white space blank, other signs themselves."""
    table = np.arange(256, dtype=np.uint8)
    for low, high, to in ((97, 122, 97), (128, 255, 97), (65, 90, 65), (48, 57, 48), (9, 13, 32)):
        table[low:high + 1] = to
    return table


def terms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of term frequencies per text: letter trigrams, shapes, repeated words."""
    texts = len(offsets) - 1
    shape = text.translate(data, shape_table()).astype(np.int64)
    shapes = np.zeros((texts, SHAPES), np.float32)
    if len(shape) > 2:
        code = ((shape[:-2] * 31 + shape[1:-1]) * 31 + shape[2:]) % SHAPES + np.repeat(np.arange(texts) * SHAPES, np.diff(offsets))[:-2]
        whole = np.ones(len(code), bool)
        for before in (1, 2):
            at = offsets[1:-1] - before
            whole[at[(at >= 0) & (at < len(code))]] = False
        shapes = np.bincount(code[whole], minlength=texts * SHAPES).reshape(texts, SHAPES).astype(np.float32)
    shapes /= np.maximum(shapes.sum(axis=1, keepdims=True), 1)
    hashes, first = text.words(data, offsets, text.NON_SPACE)
    again = np.zeros(len(hashes) + 1)
    again[1:-1] = hashes[1:] == hashes[:-1]
    starts = first[:-1][first[:-1] < len(hashes)]
    again[starts] = 0
    total = np.concatenate([[0], np.cumsum(again)])
    repeated = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
    return np.hstack([language.features(data, offsets), np.sqrt(shapes), np.sqrt(repeated)[:, None].astype(np.float32)])


def project(rows: np.ndarray, weight: np.ndarray, axes: np.ndarray) -> np.ndarray:
    found = (rows * weight) @ axes
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Weights by inverse spread of each term, then the leading axes of the weighted sample."""
    held = (rows > 0).sum(axis=0)
    weight = np.where(held > 0, np.log((1 + len(rows)) / (1 + held)) + 0.3, 0).astype(np.float32)
    rng = np.random.default_rng(0)
    x = rows * weight
    axes = np.linalg.qr(x.T @ (x @ rng.standard_normal((x.shape[1], DIMENSIONS + 10)).astype(np.float32)))[0]
    for _ in range(4):
        axes = np.linalg.qr(x.T @ (x @ axes))[0]
    _, _, turn = np.linalg.svd(x @ axes, full_matrices=False)
    axes = (axes @ turn.T)[:, :DIMENSIONS].astype(np.float32)
    return Model(weight, axes, project(rows, weight, axes), labels.astype(np.float32), float(labels.mean()))


def vote(model: Model, vectors: np.ndarray) -> np.ndarray:
    """Similarity-weighted share of label 1 among each vector's nearest labelled vectors."""
    near = vectors @ model.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 8 + 1e-9
    return (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)


def labelled_terms(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label: str,
                   per_label: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms and labels of a bounded sample; only the sample's ids are broadcast."""
    chosen = sample_per_label(labels.select(F.col(id_column).alias("id"), F.col(label).alias("label")), "label", per_label, "id")
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen.dropDuplicates(["id"])), "id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(row, end - row).cast(pa.int64()),
                     pa.array([r.tobytes() for r in terms(data, offsets).astype(np.float16)], pa.binary())], ["label", "terms"])

    found = rows.mapInArrow(count, "label long, terms binary").toArrow()
    width = language.BUCKETS + SHAPES + 1
    x = np.frombuffer(b"".join(found["terms"].to_pylist()), np.float16).reshape(-1, width)
    return x.astype(np.float32), found["label"].to_numpy()


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label: str = "quality", per_label: int = SAMPLE) -> Model | None:
    """Fit on a bounded sample of labelled texts; None if there is no labelled text."""
    x, y = labelled_terms(docs, labels, id_column, text_column, label, per_label)
    return fit(x, y) if len(y) else None


def score(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher: better) of every whole text.

    Null and empty texts match nothing and get the mean label of the sample, as
    does every text if there is no model (0.5).
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.blocks(batch.column("text")):
                found = np.full(end - row, 0.5)
                if model is not None:
                    vectors = project(terms(data, offsets), model.weight, model.axes)
                    found = np.where(np.abs(vectors).sum(axis=1) > 0, vote(model, vectors), model.prior)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, end - row), pa.array(
                    np.clip(found, 0, 1).astype(np.float64))], ["id", "score"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the table ``documents``, learned from four fifths of the table ``labels``."""
    docs, apart = spark.read.parquet(f"{base}/documents.parquet"), held_out("doc_id", 5, 0)
    model = learn(docs, spark.read.parquet(f"{base}/labels.parquet").where(~apart))
    return score(docs, model).select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
