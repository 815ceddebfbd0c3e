"""Toxicity of texts by a recurrent network over windows of words.

Every word enters with two kinds of evidence learned from labelled texts: how
much more often the word stands in toxic texts, and the same for its character
trigrams, which covers words never seen before. A bidirectional gated recurrent
network reads windows of ``WINDOW`` words that overlap by half, attention
pools its states, and a text scores as high as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.llm import text
from gridframes.llm.sampling import held_out, sample_per_label

WINDOW = 32
STRIDE = 16
STATES = 8
INPUTS = 3
WORD_BITS, CHAR_BITS = 18, 16
#: Bound on the labelled texts used per label.
SAMPLE = 3000


def log_odds(toxic, clean, n_toxic: int, n_clean: int, trust: float = 1.0):
    """Smoothed log-odds of toxic against clean texts; zero for what was never seen."""
    share = n_toxic / (n_toxic + n_clean)
    return (np.log((toxic + trust * share) / (clean + trust * (1 - share))) - np.log(share / (1 - share))).astype(np.float32)


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, first word per text, character-trigram buckets, and each word's first trigram."""
    lowered = text.translate(data, text.lower_table())
    starts, ends = text.word_bounds(lowered, offsets, text.ALPHANUMERIC)
    words = (text.hash_spans(lowered, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    size = ends - starts
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(starts - first, size)
    code = lowered[at].astype(np.uint32)
    before, after = np.roll(code, 1), np.roll(code, -1)
    before[first], after[first + size - 1] = 0, 0
    grams = ((before * np.uint32(0x9E3779B1) ^ code * np.uint32(0x85EBCA77)) + after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return words, np.searchsorted(starts, offsets), (grams >> np.uint32(32 - CHAR_BITS)).astype(np.int64), first


def inputs(words: np.ndarray, grams: np.ndarray, first: np.ndarray, word_odds: np.ndarray, char_odds: np.ndarray) -> np.ndarray:
    """Network inputs per word: its own evidence, and the mean and maximum over its trigrams."""
    out = np.zeros((len(words) + 1, INPUTS), np.float32)
    if len(words):
        of = char_odds[grams]
        size = np.diff(np.append(first, len(grams)))
        out[:-1, 0] = word_odds if len(word_odds) == len(words) else word_odds[words]
        out[:-1, 1] = np.add.reduceat(of, first) / size
        out[:-1, 2] = np.maximum.reduceat(of, first)
    return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner text and word indices of all windows; -1 beyond the end of a text."""
    size = np.diff(first)
    count = np.where(size > 0, np.maximum(-(-(size - WINDOW) // STRIDE), 0) + 1, 0)
    owner = np.repeat(np.arange(len(size)), count)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = first[owner][:, None] + turn[:, None] * STRIDE + np.arange(WINDOW)
    return owner, np.where(at < first[owner + 1][:, None], at, -1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def initial(rng: np.random.Generator) -> dict[str, np.ndarray]:
    make = lambda *shape: (rng.standard_normal(shape) * 0.4).astype(np.float32)
    return {"in": make(2, INPUTS, 3 * STATES), "gates": make(2, STATES, 2 * STATES), "new": make(2, STATES, STATES),
            "bias": np.zeros((2, 3 * STATES), np.float32), "attend": make(2 * STATES, STATES), "query": make(STATES),
            "out": make(2 * STATES), "level": np.zeros(1, np.float32)}


def forward(p: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, dict]:
    """Probability per window (windows x steps x inputs), and what the gradient needs."""
    n, steps, _ = x.shape
    states = np.zeros((n, steps, 2 * STATES), np.float32)
    trail = [[], []]
    for way in (0, 1):
        given = x @ p["in"][way] + p["bias"][way]
        h = np.zeros((n, STATES), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            gate = sigmoid(given[:, t, :2 * STATES] + h @ p["gates"][way])
            keep, reset = gate[:, :STATES], gate[:, STATES:]
            new = np.tanh(given[:, t, 2 * STATES:] + (reset * h) @ p["new"][way])
            on = real[:, t, None]
            trail[way].append((t, h, keep, reset, new))
            h = np.where(on, keep * h + (1 - keep) * new, h)
            states[:, t, way * STATES:(way + 1) * STATES] = h
    bent = np.tanh(states @ p["attend"])
    heed = np.where(real, bent @ p["query"], -1e9)
    heed = np.exp(heed - heed.max(axis=1, keepdims=True))
    heed /= heed.sum(axis=1, keepdims=True)
    pooled = (heed[:, :, None] * states).sum(axis=1)
    return sigmoid(pooled @ p["out"] + p["level"]), {"states": states, "trail": trail, "bent": bent, "heed": heed, "pooled": pooled}


def gradient(p: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy, back through attention and time."""
    found, c = forward(p, x, real)
    g = {k: np.zeros_like(v) for k, v in p.items()}
    error = (found - y) / len(y)
    g["out"], g["level"] = error @ c["pooled"], np.array([error.sum()])
    pooled = error[:, None] * p["out"]
    states = c["heed"][:, :, None] * pooled[:, None, :]
    heed = (c["states"] * pooled[:, None, :]).sum(axis=2)
    heed = c["heed"] * (heed - (c["heed"] * heed).sum(axis=1, keepdims=True))
    g["query"] = np.einsum("nt,nts->s", heed, c["bent"])
    bent = heed[:, :, None] * p["query"] * (1 - c["bent"] ** 2)
    g["attend"] = np.einsum("nta,nts->as", c["states"], bent)
    states = states + bent @ p["attend"].T
    for way in (0, 1):
        back = np.zeros((len(y), STATES), np.float32)
        for t, h, keep, reset, new in reversed(c["trail"][way]):
            back = back + states[:, t, way * STATES:(way + 1) * STATES]
            on = real[:, t, None]
            of_new = np.where(on, back * (1 - keep) * (1 - new ** 2), 0)
            of_keep = np.where(on, back * (h - new) * keep * (1 - keep), 0)
            through = of_new @ p["new"][way].T
            of_reset = through * h * reset * (1 - reset)
            gates = np.hstack([of_keep, of_reset])
            g["new"][way] += (reset * h).T @ of_new
            g["gates"][way] += h.T @ gates
            total = np.hstack([gates, of_new])
            g["in"][way] += x[:, t].T @ total
            g["bias"][way] += total.sum(axis=0)
            back = np.where(on, back * keep, back) + through * reset + gates @ p["gates"][way].T
    return g


def train(x: np.ndarray, real: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 256) -> dict[str, np.ndarray]:
    """Fit by Adam on batches with as many toxic as clean windows."""
    rng = np.random.default_rng(7)
    p = initial(rng)
    mean, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    sides = [np.flatnonzero(y == 0), np.flatnonzero(y == 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(side, batch // 2) for side in sides])
        g = gradient(p, x[rows], real[rows], y[rows])
        for k in p:
            mean[k] += 0.1 * (g[k] - mean[k])
            spread[k] += 0.01 * (g[k] ** 2 - spread[k])
            rate = 0.02 * min(1, 2 - 2 * step / steps)
            p[k] = (p[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return p


def fit(texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Evidence tables and network from labelled texts.

    Evidence for a training text leaves out that text itself. A toxic text
    teaches its window of strongest evidence; clean texts teach their strongest
    window and one other.
    """
    n_toxic, n_clean = int((labels == 1).sum()), int((labels == 0).sum())
    counts = np.zeros((2, 1 << WORD_BITS), np.float32)
    parts = []
    for row, end, data, offsets in text.blocks(texts):
        words, first, grams, begins = pieces(data, offsets)
        for i in range(end - row):
            counts[labels[row + i], np.unique(words[first[i]:first[i + 1]])] += 1
        parts.append((labels[row:end], words, first, grams, begins))
    word_odds = log_odds(counts[1], counts[0], n_toxic, n_clean)
    sums, seen = np.zeros(1 << CHAR_BITS), np.full(1 << CHAR_BITS, 2.0)
    known = np.zeros(1 << WORD_BITS, bool)
    for _, words, _, grams, begins in parts:
        new = np.zeros(len(words), bool)
        new[np.unique(words, return_index=True)[1]] = True
        new &= ~known[words]
        known[words] = True
        size = np.diff(np.append(begins, len(grams)))
        of = np.repeat(new, size)
        sums += np.bincount(grams[of], np.repeat(word_odds[words], size)[of], minlength=len(sums))
        seen += np.bincount(grams[of], minlength=len(seen))
    char_odds = (sums / seen).astype(np.float32)
    rng, xs, reals, ys = np.random.default_rng(3), [], [], []
    for y, words, first, grams, begins in parts:
        own = np.repeat(y, np.diff(first))
        odds = log_odds(np.maximum(counts[1, words] - own, 0), np.maximum(counts[0, words] - (1 - own), 0), n_toxic, n_clean)
        x = inputs(words, grams, begins, odds, char_odds)
        owner, at = windows(first)
        strength = np.sort(x[at, 0], axis=1)[:, -3:].sum(axis=1)
        for i in range(len(y)):
            mine = np.flatnonzero(owner == i)
            if len(mine):
                pick = [mine[strength[mine].argmax()]] + ([rng.choice(mine)] if y[i] == 0 else [])
                xs.append(x[at[pick]])
                reals.append(at[pick] >= 0)
                ys += [y[i]] * len(pick)
    network = train(np.concatenate(xs), np.concatenate(reals), np.array(ys, np.float32))
    return network | {"words": word_odds, "chars": char_odds}


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label: str = "toxic", per_label: int = SAMPLE) -> dict[str, np.ndarray] | None:
    """Fit on a bounded sample of labelled texts; None unless both labels occur."""
    chosen = sample_per_label(labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")), "label", per_label, "id")
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
            .join(F.broadcast(chosen.dropDuplicates(["id"])), "id").select("text", "label").toArrow())
    y = rows["label"].to_numpy()
    return fit(rows["text"].combine_chunks(), y) if {0, 1} <= set(y.tolist()) else None


def worst_window(model: dict[str, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Highest probability over all windows of each text; zero for texts without words."""
    words, first, grams, begins = pieces(data, offsets)
    x = inputs(words, grams, begins, model["words"], model["chars"])
    owner, at = windows(first)
    out = np.zeros(len(offsets) - 1)
    for i in range(0, len(owner), 2048):
        part = at[i:i + 2048]
        np.maximum.at(out, owner[i:i + 2048], forward(model, x[part], part >= 0)[0])
    return out


def score(docs: DataFrame, model: dict[str, np.ndarray] | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher: more toxic) of every whole text.
    Null and wordless texts score 0, as does every text if there is no model."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.blocks(batch.column("text")):
                found = worst_window(model, data, offsets) if model else np.zeros(end - row)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, end - row), pa.array(found)], ["id", "score"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of the table ``documents``, learned from two thirds of the table ``labels``."""
    docs, apart = spark.read.parquet(f"{base}/documents.parquet"), held_out("doc_id", 3, 1)
    model = learn(docs, spark.read.parquet(f"{base}/labels.parquet").where(~apart))
    return score(docs, model).select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
