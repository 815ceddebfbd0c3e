"""Main text of web pages by labelling their blocks in sequence.

A page becomes the sequence of its text blocks. Each block enters as a hashed
vector of its tag path and one of its words; a bidirectional LSTM reads the
whole page and decides for every block whether it belongs to the article.

The network learns from pages that mark their article with ``article`` or
``main``. In half of the training pages these marks are hidden, so that it
learns to judge by position, words and the other tags as well.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.llm import text
from gridframes.llm.sampling import sample_per_label

PATHS, WORDS, STATES = 64, 32, 12
INPUTS = PATHS + WORDS + 3
#: Bound on the pages that teach the network.
SAMPLE = 400

#: Comments and elements of plain characters, which run to the end of the page if nothing closes them, and tags.
#: A quote opens a value only behind the sign of equality; elsewhere it is a stray character.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)(?=[\s/>])(?!\s*/>).*?(?:</\1\s*>|\Z)"
                 r"|<(/?)([a-zA-Z][a-zA-Z0-9:_.-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
EMPTY = {"br", "img", "meta", "link", "input", "hr", "wbr", "source", "area", "base", "col", "embed", "track", "param",
         "script", "style", "textarea", "title"}
#: Elements left out with all they hold, if they are closed; those in NESTED may hold their own kind.
SKIPPED, NESTED = {"noscript", "template", "select", "button", "svg", "iframe"}, {"template", "svg"}
INLINE = {"a", "b", "i", "u", "s", "em", "strong", "span", "small", "sub", "sup", "code", "mark", "abbr", "cite", "q", "time",
          "font", "label", "del", "ins", "kbd", "var", "big", "tt", "img", "wbr"}
ARTICLE = {"article", "main"}
#: Names of tags, classes and ids that hold something other than the article.
ASIDE = {"nav", "menu", "header", "footer", "aside", "sidebar", "ad", "ads", "advert", "advertisement", "banner", "cookie", "cookies",
         "notice", "comment", "comments", "respond", "related", "share", "social", "form", "newsletter", "subscribe", "promo",
         "sponsored", "breadcrumb", "breadcrumbs", "navigation", "popup", "modal", "dialog"}


def skipped_elements(tags: list[re.Match]) -> dict[int, int]:
    """For each start tag of a closed element to leave out, the place of its end tag.

    A second start tag of a kind that cannot hold itself shows that the first was never closed.
    """
    opened: dict[str, list[int]] = {name: [] for name in SKIPPED}
    ends = {}
    for i, m in enumerate(tags):
        if not m[3] or (name := m[3].lower()) not in SKIPPED:
            continue
        if m[2]:
            if opened[name]:
                ends[opened[name].pop()] = i
        elif name != "svg" or not m[4].endswith("/"):
            if name not in NESTED:
                opened[name].clear()
            opened[name].append(i)
    return ends


def page_blocks(html: str) -> list[tuple[str, tuple[str, ...]]]:
    """Text blocks of a page with the names on their tag path.

    Character references are decoded and white space is one space. Inline tags
    do not end a block; ``br`` is white space. Open paragraphs and list items end
    where the next block begins. Of buttons, drawings and the like that are never
    closed, only the tag is left out.
    """
    out, path, parts, at, resume = [], [], [], 0, 0
    tags = list(TAG.finditer(html))
    skipped = skipped_elements(tags)

    def close() -> None:
        content = " ".join(unescape("".join(parts)).split()) if parts else ""
        if content:
            out.append((content, tuple(name for names in path for name in names)))
        parts.clear()

    for i, m in enumerate(tags):
        if i < resume:
            continue
        if m.start() > at:
            parts.append(html[at:m.start()])
        if i in skipped:
            resume = skipped[i] + 1
            at = tags[skipped[i]].end()
            continue
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name == "br":
            parts.append(" ")
        elif name in INLINE or name in SKIPPED:
            continue
        elif m[2]:
            close()
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), None)
            if depth is not None:
                del path[depth:]
        else:
            close()
            if name not in EMPTY:
                if path and path[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or path and path[-1][0] == name in ("li", "dt", "dd", "td", "tr", "option"):
                    path.pop()
                words = [w for a in NAMED.findall(m[4]) for w in re.split(r"[^a-z]+", a.lower()) if w] if m[4] else []
                path.append((name, *(re.findall("[a-z]+", name) if "-" in name else ()), *words))
    parts.append(html[at:])
    close()
    return out


def in_article(path: tuple[str, ...]) -> bool:
    """What the page's own marks say: inside the article and in none of its side parts."""
    start = next((i for i, name in enumerate(path) if name in ARTICLE), None)
    return start is not None and not any(name in ASIDE and name != "header" for name in path[start:]) \
        and not any(name in ASIDE for name in path[:start])


def inputs(blocks: list[tuple[str, tuple[str, ...]]], hidden: np.ndarray | None = None) -> np.ndarray:
    """One vector per block: path names, words, and length; ``hidden`` drops the article's mark."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    if not blocks:
        return x
    known: dict = {}
    for i, (content, path) in enumerate(blocks):
        mask = hidden is not None and bool(hidden[i])
        if (path, mask) not in known:
            names = ["div" if mask and name in ARTICLE else name for name in path]
            known[path, mask] = sorted({zlib.crc32(name.encode()) % PATHS for name in names}
                                       | {zlib.crc32(f"last {name}".encode()) % PATHS for name in names[-1:]})
        x[i, known[path, mask]] = 1
        x[i, -3:] = np.log1p(len(content)) / 5, content[-1] in ".!?", 1
    data, where = pa.array([b[0] for b in blocks]), np.arange(len(blocks))
    for row, end, raw, offsets in text.blocks(data):
        hashes, first = text.words(raw, offsets, text.ALPHANUMERIC)
        owner = np.repeat(where[row:end], np.diff(first))
        counts = np.bincount((owner - row) * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64), minlength=(end - row) * WORDS)
        x[row:end, PATHS:PATHS + WORDS] = np.sqrt(counts.reshape(-1, WORDS) / np.maximum(np.diff(first), 1)[:, None])
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(p: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray,
            learning: bool = False) -> tuple[np.ndarray, np.ndarray, list]:
    """Probability per block (pages x blocks), all states, and for learning the trail of the gradient."""
    n, steps, _ = x.shape
    states, trail = np.zeros((n, steps, 2 * STATES), np.float32), []
    for way in (0, 1):
        given = x @ p["in"][way] + p["bias"][way]
        h = c = np.zeros((n, STATES), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            z = given[:, t] + h @ p["back"][way]
            gates, new = sigmoid(z[:, :3 * STATES]), np.tanh(z[:, 3 * STATES:])
            take, keep, show = np.split(gates, 3, axis=1)
            on = real[:, t, None]
            cell = np.where(on, keep * c + take * new, c)
            bent = np.tanh(cell)
            if learning:
                trail.append((way, t, h, c, take, keep, show, new, bent))
            h, c = np.where(on, show * bent, h), cell
            states[:, t, way * STATES:(way + 1) * STATES] = h
    return sigmoid(states @ p["out"] + p["level"]), states, trail


def gradient(p: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy over all real blocks."""
    found, states, trail = forward(p, x, real, learning=True)
    error = np.where(real, found - y, 0) / real.sum()
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["out"], g["level"] = np.einsum("nt,nts->s", error, states), np.array([error.sum()])
    above = error[:, :, None] * p["out"]
    back_h = back_c = None
    for i, (way, t, h, c, take, keep, show, new, bent) in enumerate(reversed(trail)):
        if i in (0, len(trail) // 2):
            back_h, back_c = np.zeros_like(h), np.zeros_like(c)
        on = real[:, t, None]
        of_h = back_h + above[:, t, way * STATES:(way + 1) * STATES]
        of_c = back_c + np.where(on, of_h * show * (1 - bent ** 2), 0)
        z = np.where(on, np.hstack([of_c * new * take * (1 - take), of_c * c * keep * (1 - keep),
                                    of_h * bent * show * (1 - show), of_c * take * (1 - new ** 2)]), 0)
        g["in"][way] += x[:, t].T @ z
        g["back"][way] += h.T @ z
        g["bias"][way] += z.sum(axis=0)
        back_h = np.where(on, 0, of_h) + z @ p["back"][way].T
        back_c = np.where(on, of_c * keep, of_c)
    return g


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(len(x) for x in pages)
    out = np.zeros((len(pages), longest, pages[0].shape[1]), np.float32)
    for i, x in enumerate(pages):
        out[i, :len(x)] = x
    return out, np.arange(longest) < np.array([len(x) for x in pages])[:, None]


def train(pages: list[list[tuple[str, tuple[str, ...]]]], steps: int = 250, batch: int = 24) -> dict[str, np.ndarray]:
    """Fit by Adam; pages are cut to stretches of 200 blocks for training only."""
    rng = np.random.default_rng(5)
    make = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    p = {"in": make(2, INPUTS, 4 * STATES), "back": make(2, STATES, 4 * STATES), "bias": np.zeros((2, 4 * STATES), np.float32),
         "out": make(2 * STATES), "level": np.zeros(1, np.float32)}
    stretches = [page[i:i + 200] for page in pages for i in range(0, len(page), 200)]
    plain = [inputs(page) for page in stretches]
    masked = [inputs(page, np.ones(len(page), bool)) for page in stretches]
    labels = [np.array([[in_article(path)] for _, path in page], np.float32) for page in stretches]
    mean, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(stretches), batch)
        x, real = padded([(masked if rng.random() < 0.5 else plain)[i] for i in rows])
        g = gradient(p, x, real, padded([labels[i] for i in rows])[0][:, :, 0])
        for k in p:
            mean[k] += 0.1 * (g[k] - mean[k])
            spread[k] += 0.01 * (g[k] ** 2 - spread[k])
            rate = 0.02 * min(1, 2 - 2 * step / steps)
            p[k] = (p[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return p


def learn(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", sample: int = SAMPLE) -> dict[str, np.ndarray] | None:
    """Fit on a bounded sample of pages that mark their article; None if there is none."""
    marked = pages.where(F.lower(html_column).rlike("<(article|main)[ >]")).select(
        F.col(id_column).alias("id"), F.col(html_column).alias("html"), F.lit(1).alias("label"))
    rows = sample_per_label(marked, "label", sample, "id").select("html").toArrow()["html"].to_pylist()
    found = [blocks for blocks in map(page_blocks, rows) if any(in_article(path) for _, path in blocks)]
    return train(found) if found else None


def label(model: dict[str, np.ndarray] | None, pages: list[list[tuple[str, tuple[str, ...]]]]) -> list[np.ndarray]:
    """For every page, which blocks belong to the article. Without a model, all that
    stand in no side part do."""
    if model is None:
        return [np.array([not set(path) & ASIDE for _, path in page], bool) for page in pages]
    together = inputs([block for page in pages for block in page])
    first = np.concatenate([[0], np.cumsum([len(page) for page in pages])])
    out: list = [np.zeros(0, bool)] * len(pages)
    order = [i for i in np.argsort(np.diff(first), kind="stable") if len(pages[i])]
    while order:
        longest = len(pages[order[-1]])
        some = order[-max(1, 20000 // longest):]
        del order[-len(some):]
        x, real = padded([together[first[i]:first[i + 1]] for i in some])
        found = forward(model, x, real)[0] >= 0.5
        for i, row in zip(some, found):
            out[i] = row[:len(pages[i])]
    return out


def extract(pages: DataFrame, model: dict[str, np.ndarray] | None, html_column: str = "html",
            keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns and ``text``: the article's blocks in page order, joined by blank
    lines. Null and empty pages and pages without an article give an empty text."""
    rows = pages.select(*keep, F.col(html_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in text.blocks(batch.column("text"), 1 << 21):
                part = batch.slice(row, end - row)
                found = [page_blocks(html or "") for html in part.column("text").to_pylist()]
                texts = ["\n\n".join(b[0] for b, main in zip(page, mains) if main) for page, mains in zip(found, label(model, found))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], part.schema.names)
    return rows.mapInArrow(run, rows.schema)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every row of the table ``pages`` in the folder ``base``."""
    pages = spark.read.parquet(f"{base}/pages.parquet")
    return extract(pages, learn(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
