"""Credentials in texts: patterns, and values that are hard to guess.

Three patterns find assignments, access keys and long hexadecimal strings.
Beyond them, values in a credential context (``pwd is ...``, ``Bearer ...``)
are rated by the cheapest way to guess them: the value is cut into common
words, dates, repeated characters, keyboard walks and brute-force characters
so that the total of the guesses is smallest. Values that stay expensive count
as secrets; placeholders such as ``password123`` do not. The common words are
counted over all texts, so that ordinary words in such a context are cheap too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import inf, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.llm import text

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SHORTEST_ASSIGNED, SHORTEST_ACCESS, SHORTEST_HEX = 6, 20, 24
#: What stands before a value: a credential's name and its sign, and an opening quote.
CONTEXT = re.compile(
    r"""(?ai:(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?)["']?\x20*(?:is\b|=>|:=|[:=])|\bbearer\x20)"""
    r"""\x20*(["']?)""")
SHORTEST_VALUE = 8
VALUE = re.compile(r"\S{8,}")
#: Up to the closing quote on the same line; a backslash takes a quote's meaning.
QUOTED = {quote: re.compile(rf"(?:[^{quote}\\\n]|\\.)*+(?={quote})") for quote in "\"'"}
#: Start of a further parameter's name, up to where its credential word begins.
BEGUN = re.compile(r"[&?;,|][A-Za-z_-]*$")
STEMS = (b"passw", b"passp", b"passc", b"pwd", b"secret", b"token", b"apikey", b"api_key", b"api-key", b"credential", b"bearer ")

#: Words tried first when guessing, the commonest first.
WORDS = ("password", "admin", "welcome", "login", "user", "test", "example", "secret", "letmein", "dragon", "monkey",
         "master", "hello", "love", "sunshine", "princess", "football", "baseball", "shadow", "changeme", "default",
         "token", "your", "here", "pass", "root", "guest", "demo", "sample", "placeholder", "none", "null", "true", "false")
#: Ranked after them: so many words of the texts at most, each found in so many texts at least.
LEARNED_WORDS, LEAST_TEXTS = 50_000, 3
SHORTEST_WORD, LONGEST_WORD = 3, 24
#: Lower-cases A-Z, keeps letters outside ASCII, and digits as 0; all else parts words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 48 if 48 <= c <= 57 else 32 for c in range(256))
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "yxcvbnm", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d")
#: A value counts as secret from this many guesses on (power of ten).
HARD = 10.0


def ranked(words: Iterable[str]) -> dict[str, float]:
    """Logarithm of the guesses for each word, the commonest first."""
    costs: dict[str, float] = {}
    for word in words:
        costs.setdefault(word, log10(len(costs) + 2))
    return costs


COSTS = ranked(WORDS)


def guess_cost(value: str, words: Mapping[str, float] = COSTS, enough: float = inf) -> float:
    """Logarithm (base 10) of the guesses of the cheapest segmentation of ``value``.

    Costs of ``enough`` or more are not told apart: the result is then infinite,
    and the rest of a long value is not looked at.
    """
    lower, n = value.lower(), len(value)
    best = [0.0] + [inf] * n
    furthest = same = 0

    def reach(end: int, cost: float) -> None:
        nonlocal furthest
        if cost < enough:
            best[end] = min(best[end], cost)
            furthest = max(furthest, end)

    for i in range(n):
        if i > furthest:
            return inf
        c, here = value[i], best[i]
        if here == inf:
            continue
        pool = 10 if c.isdigit() else 26 if c.isalpha() else 33
        reach(i + 1, here + log10(pool))
        for j in range(i + SHORTEST_WORD, min(n, i + LONGEST_WORD) + 1):
            if (cost := words.get(lower[i:j])) is not None:
                reach(j, here + cost + (0.3 if value[i:j] != lower[i:j] else 0))
        if date := DATE.match(value, i):
            reach(date.end(), here + (2.1 if date.end() - i == 4 else 4.6))
        if same <= i:
            same = i + 1
            while same < n and value[same] == c:
                same += 1
        # No word or date begins with more than eight equal characters, so a longer run is cut near its end only.
        for j in range(max(i + 2, same - 8), same + 1):
            reach(j, here + log10(pool * (j - i)))
        for row in KEY_ROWS:
            for line in (row, row[::-1]):
                at, j = line.find(lower[i]), i + 1
                while at >= 0 and j < n and at + j - i < len(line) and lower[j] == line[at + j - i]:
                    j += 1
                    if j - i >= 3:
                        reach(j, here + log10(20 * len(KEY_ROWS) * (j - i)))
    return best[n]


def context_values(content: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the values that follow a credential's name. A quoted value ends at
    its closing quote; others end at white space or where the next credential begins."""
    heads = list(CONTEXT.finditer(content))
    for head, following in zip(heads, [*heads[1:], None]):
        limit = following.start() if following else len(content)
        if head[1] and (inside := QUOTED[head[1]].match(content, head.end(), limit)):
            if len(inside[0]) >= SHORTEST_VALUE:
                yield inside.span()
            continue
        if not (found := VALUE.match(content, head.end(), limit)):
            continue
        value = found[0]
        if following and found.end() == limit:
            value = BEGUN.sub("", value)
        value = value.rstrip("\"'.,;:)]}>")
        yield found.start(), found.start() + len(value)


def reaches_outside(start: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    """Whether a part of start:end lies in none of the spans, which are in order."""
    for a, _, b in spans:
        if a <= start < b:
            start = b
    return start < end


def find_spans(content: str, words: Mapping[str, float] = COSTS) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all secrets, ordered by start and kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(content) if len(m[2]) >= SHORTEST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(content) if len(m[0]) >= SHORTEST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(content) if len(m[0]) >= SHORTEST_HEX]
    spans.sort()
    guessed = []
    for start, end in context_values(content):
        if reaches_outside(start, end, spans) and guess_cost(content[start:end], words, HARD) >= HARD:
            guessed.append((start, 3, end))
    return sorted(spans + guessed)


def suspects(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Texts of a block that hold a credential word, an access key's head or a long hexadecimal run."""
    raw = data.tobytes()
    lowered = raw.translate(text.lower_table().tobytes())
    hexadecimal = np.full(256, 32, np.uint8)
    hexadecimal[list(b"0123456789abcdef")] = 120
    found = []
    for where, stems in ((lowered, STEMS), (raw, (b"AKIA",)), (raw.translate(hexadecimal.tobytes()), (b"x" * SHORTEST_HEX,))):
        for stem in stems:
            at = where.find(stem)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, "right")) - 1
                found.append(row)
                at = where.find(stem, int(offsets[row + 1]))
    return sorted(set(found))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column, counts = batch.column(0), Counter()
        for row, end, data, offsets in text.blocks(column):
            plain, where = data.tobytes().translate(WORD_BYTES), offsets.tolist()
            contents = [plain[a:b] for a, b in zip(where, where[1:])]
            for i in suspects(data, offsets):
                content, parts, done = column[row + i].as_py(), [], 0
                for start, stop in context_values(content):
                    parts.append(content[done:start])
                    done = stop
                contents[i] = " ".join([*parts, content[done:]]).encode().translate(WORD_BYTES)
            for content in contents:
                counts.update(set(content.split()))
        kept = {w.decode(): n for w, n in counts.items() if SHORTEST_WORD <= len(w) <= 4 * LONGEST_WORD and b"0" not in w}
        yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])


def common_words(docs: DataFrame, text_column: str = "text") -> dict[str, float]:
    """Guesses for the words that most texts hold, after the words tried first.

    Values in a credential context do not count, so that a secret in many copies
    of a text does not become a common word.
    """
    counts = docs.select(text_column).mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= LEAST_TEXTS).orderBy(F.desc("n"), "word").limit(LEARNED_WORDS)
    return ranked([*WORDS, *top.select("word").toArrow()["word"].to_pylist()])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text: the id column and ``spans`` (kind, start, end).

    Offsets count code points, end exclusive; spans are ordered by start, then
    kind in the order assign, access, hex, guess. A null text has no spans.
    """
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs, text_column))
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            found = [[] for _ in range(len(column))]
            for row, _, data, offsets in text.blocks(column):
                for i in suspects(data, offsets):
                    spans = find_spans(column[row + i].as_py(), words.value)
                    found[row + i] = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, listed)], ["id", "spans"])
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, spans array<struct<kind:string,start:int,end:int>>")
    return found.select(F.col("id").alias(id_column), "spans")


def redact(docs: DataFrame, text_column: str = "text", length_column: str | None = None,
           mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; ``length_column``, if given,
    is set to the new length of changed texts. Other rows and columns stay as they are."""
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs, text_column))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text_column)
            column, changed = batch.column(place), {}
            for row, _, data, offsets in text.blocks(column):
                for i in suspects(data, offsets):
                    content, parts, done = column[row + i].as_py(), [], 0
                    for start, _, end in find_spans(content, words.value):
                        if start >= done:
                            parts += [content[done:start], mark]
                        done = max(done, end)
                    if parts:
                        changed[row + i] = "".join(parts) + content[done:]
            if changed:
                mask = np.zeros(len(column), bool)
                mask[list(changed)] = True
                replace = lambda at, values: batch.set_column(at, batch.schema.field(at), pc.replace_with_mask(
                    batch.column(at), pa.array(mask), pa.array(values, batch.column(at).type)))
                values = [changed[i] for i in sorted(changed)]
                batch = replace(place, values)
                if length_column:
                    batch = replace(batch.schema.get_field_index(length_column), [len(v) for v in values])
            yield batch
    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets per row of the table ``documents``: counts of the three patterns,
    a digest of their spans, and all spans as text (kind:start:end, comma-joined)."""
    found = find_secrets(spark.read.parquet(f"{base}/documents.parquet"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in KINDS[:3]],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
