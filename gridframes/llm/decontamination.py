"""Benchmark passages inside training documents, found with suffix arrays.

Every shard of documents (a few megabytes of text in one task) gets a suffix
array over its words. Each suffix of each benchmark item is looked up by binary
search, which yields all places where its first words occur verbatim, and how
far each match runs on.

A window is ``window`` consecutive words of an item; a shorter item is one
window. A document word inside any occurrence of a window is hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.llm import text
from gridframes.plans.materialize import Workspace

WINDOW = 10
FOUND = ("bits", "items", "longest")
SHARD_BYTES = 2 << 20
#: Benchmark text handled at a time; a larger benchmark takes several passes over the documents.
BENCHMARK_BYTES = 16 << 20


class Suffixes(NamedTuple):
    """All suffixes of benchmark items that begin a window."""
    words: np.ndarray
    start: np.ndarray
    window: np.ndarray
    rest: np.ndarray
    item: np.ndarray
    names: list


def benchmark_suffixes(names: list, texts: pa.Array, window: int) -> Suffixes:
    """Suffixes of the items; ``item`` numbers their names, equal names being one item."""
    order = sorted(set(names))
    number = {name: i for i, name in enumerate(order)}
    words, start, size, rest, item, base = [], [], [], [], [], 0
    for row, end, data, offsets in text.blocks(texts):
        hashes, first = text.words(data, offsets, text.ALPHANUMERIC)
        words.append(hashes)
        for i in range(row, end):
            a, b = int(first[i - row]), int(first[i - row + 1])
            if b > a:
                at = np.arange(a, max(b - window, a) + 1)
                start.append(at + base)
                size.append(np.full(len(at), min(window, b - a)))
                rest.append(b - at)
                item.append(np.full(len(at), number[names[i]]))
        base += len(hashes)
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return Suffixes(join(words, np.uint64) | np.uint64(1), join(start, np.int64), join(size, np.int64),
                    join(rest, np.int64), join(item, np.int64), order)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` words or more.

    Prefix doubling: suffixes that still tie are ordered by the rank of what
    follows, so each step doubles the compared length and touches ties only.
    """
    order = np.argsort(words)
    ordered = words[order]
    begins = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.empty(len(words) + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(begins, np.arange(len(words)), 0))
    rank[-1] = -1
    length = 1
    while length < depth:
        of = rank[order]
        same = of[1:] == of[:-1]
        tied = np.zeros(len(words), bool)
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffix = order[at]
        key = (rank[suffix] << 32) + rank[np.minimum(suffix + length, len(words))] + 1
        by = np.argsort(key)
        suffix, key = suffix[by], key[by]
        order[at] = suffix
        begins = np.concatenate([[True], key[1:] != key[:-1]])
        rank[suffix] = np.maximum.accumulate(np.where(begins, at, 0))
        length *= 2
    return order


def _bound(words, order, test: Suffixes, which, low, high, after: bool) -> np.ndarray:
    """Binary search of the first suffix not before (or, with ``after``, beyond) each window."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        right = np.full(len(active), after)
        undecided, depth = np.arange(len(active)), 1
        while True:
            query = which[active[undecided]]
            undecided = undecided[test.window[query] > depth]
            if not len(undecided):
                break
            query = which[active[undecided]]
            found, wanted = words[order[middle[undecided]] + depth], test.words[test.start[query] + depth]
            differs = found != wanted
            right[undecided[differs]] = (found < wanted)[differs]
            undecided, depth = undecided[~differs], depth + 1
        low[active[right]] = middle[right] + 1
        high[active[~right]] = middle[~right]
        active = active[low[active] < high[active]]
    return low


def occurrences(words: np.ndarray, test: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """All (position, suffix number) pairs where a suffix's window stands in ``words``.

    ``words`` ends in as many zeros as a window is long; no benchmark word is zero.
    """
    order = suffix_array(words, int(test.window.max()))
    ordered, heads = words[order], test.words[test.start]
    low, high = np.searchsorted(ordered, heads, "left"), np.searchsorted(ordered, heads, "right")
    which = np.flatnonzero(low < high)
    low, high = low[which], high[which]
    first = _bound(words, order, test, which, low, high, False)
    count = _bound(words, order, test, which, first, high, True) - first
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return order[np.repeat(first, count) + turn], np.repeat(which, count)


def match_lengths(words: np.ndarray, at: np.ndarray, which: np.ndarray, test: Suffixes) -> np.ndarray:
    """How many words each occurrence goes on to match verbatim."""
    length = test.window[which].copy()
    active = np.flatnonzero(test.rest[which] > length)
    while len(active):
        n = length[active]
        same = words[np.minimum(at[active] + n, len(words) - 1)] == test.words[test.start[which[active]] + n]
        active = active[same]
        length[active] += 1
        active = active[test.rest[which[active]] > length[active]]
    return length


def scan(data: np.ndarray, offsets: np.ndarray, test: Suffixes) -> tuple[np.ndarray, np.ndarray, list, np.ndarray]:
    """Per text of a shard: words, a flag for each word hit, names of items met, longest match."""
    hashes, first = text.words(data, offsets, text.ALPHANUMERIC)
    texts = len(offsets) - 1
    # One zero after every text keeps matches inside it.
    spaced = np.zeros(len(hashes) + texts + (int(test.window.max()) if len(test.start) else 0), np.uint64)
    where = first + np.arange(texts + 1)
    spaced[np.arange(len(hashes)) + np.repeat(np.arange(texts), np.diff(first))] = hashes | np.uint64(1)
    hit, met, longest = np.zeros(len(spaced) + 1, np.int64), [[] for _ in range(texts)], np.zeros(texts, np.int64)
    if len(test.start) and len(hashes):
        at, which = occurrences(spaced, test)
        np.add.at(hit, at, 1)
        np.add.at(hit, at + test.window[which], -1)
        owner = np.searchsorted(where, at, "right") - 1
        for pair in np.unique(owner * len(test.names) + test.item[which]).tolist():
            met[pair // len(test.names)].append(test.names[pair % len(test.names)])
        begins = (at == 0) | (test.start[which] == 0) | (spaced[at - 1] != test.words[test.start[which] - 1])
        at, which, owner = at[begins], which[begins], owner[begins]
        np.maximum.at(longest, owner, match_lengths(spaced, at, which, test))
    return np.diff(first), (np.cumsum(hit) > 0)[:-1], met, longest, where


def _matches(test: Suffixes, last: bool):
    """Add one benchmark block's matches to those of the blocks before it.

    Between blocks, the words hit travel as packed bits beside the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.blocks(batch.column("text"), SHARD_BYTES):
                count, hit, items, longest, where = scan(data, offsets, test)
                rows = batch.slice(row, end - row)
                if "bits" in batch.schema.names:
                    for i, (bits, names, length) in enumerate(zip(*(rows.column(c).to_pylist() for c in FOUND))):
                        hit[where[i]:where[i] + count[i]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=count[i]) > 0
                        items[i] = sorted({*names, *items[i]})
                        longest[i] = max(longest[i], length)
                total = np.concatenate([[0], np.cumsum(hit)])
                if last:
                    own = {"id": rows.column("id"), "n_words": pa.array(count),
                           "n_hit": pa.array(total[where[:-1] + count] - total[where[:-1]])}
                else:
                    own = {"id": rows.column("id"), "text": rows.column("text"), "bits": pa.array(
                        [np.packbits(hit[w:w + n]).tobytes() for w, n in zip(where, count)], pa.binary())}
                own |= {"items": pa.array(items, pa.list_(pa.string())), "longest": pa.array(longest)}
                yield pa.RecordBatch.from_arrays(list(own.values()), list(own))
    return run


def _clean(test: Suffixes, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.blocks(batch.column(column), SHARD_BYTES):
                met = scan(data, offsets, test)[2]
                yield batch.slice(row, end - row).filter(pa.array([not items for items in met], pa.bool_()))
    return run


def benchmark_parts(benchmark: DataFrame) -> int:
    """Into how many blocks of bounded size the benchmark is cut."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 if size <= BENCHMARK_BYTES else 2 * -(-size // BENCHMARK_BYTES)


def test_block(benchmark: DataFrame, item_column: str, part: int, parts: int, window: int) -> Suffixes:
    """One block of the benchmark, chosen by a hash of item and text."""
    items = benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).cast("string").alias("item"), "text")
    rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
    return benchmark_suffixes(rows["item"].to_pylist(), rows["text"].combine_chunks(), window)


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Where benchmark items occur in documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    with A-Z lower-cased. One row per row of ``docs``: the id column,
    ``n_words``, ``n_hit`` (words inside an occurring window), ``n_items``,
    ``items_sha256`` (of the item ids, sorted as strings and joined by commas),
    ``contaminated`` and ``longest_match`` (words of the longest verbatim
    match). Null and wordless texts have no words and no hits; items without an
    id or words are ignored; items that share an id count once.
    """
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind, work = found.schema["id"].dataType.simpleString(), Workspace(docs.sparkSession, "contamination")
    parts = benchmark_parts(benchmark)
    for part in range(parts):
        test, last = test_block(benchmark, item_column, part, parts, window), part == parts - 1
        own = "n_words long, n_hit long" if last else "text string, bits binary"
        found = found.mapInArrow(_matches(test, last), f"id {kind}, {own}, items array<string>, longest long")
        found = found if last else work.keep(found)
    return found.select(F.col("id").alias(id_column), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.col("longest").alias("longest_match"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                        item_column: str = "item_id", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, unchanged, in whose text no benchmark window occurs."""
    parts = benchmark_parts(benchmark)
    for part in range(parts):
        docs = docs.mapInArrow(_clean(test_block(benchmark, item_column, part, parts, window), text_column), docs.schema)
    return docs


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of the table ``benchmark`` in the table ``documents`` of the folder ``base``."""
    return contamination(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
