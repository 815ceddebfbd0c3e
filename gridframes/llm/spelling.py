"""Spelling variants: frequent words one edit away from a much more frequent one.

The vocabulary is compared as sorted lists. A word scans its list with an edit
matrix of which only the three cells around the diagonal matter; where two
neighbours of the list share a prefix, the rows of that prefix are used again,
and where a row exceeds one edit, all words sharing the prefix are skipped.

Two words one edit apart agree before the edit and behind it. So the vocabulary
is cut into lists of words that agree outside one span: for each word, the first
half and the second half of its letters. A list longer than ``LIST_CHARS`` is cut
again, its span halved; at a span of one letter, a list holds no more words than
there are letters. Every pair of near words meets in exactly one list where the
edit lies in the span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframes.plans.materialize import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "[a-zÀ-ÿ]{%d,}"
#: Letters of a list that one task holds at a time.
LIST_CHARS = 1 << 20
#: Cells of the letter matrix of one numpy step.
BLOCK_CELLS = 1 << 20
FOUND = "word string, n_near long, form_n long, form string"


def vocabulary(docs: DataFrame, text_column: str, min_length: int, min_count: int) -> DataFrame:
    """Words of at least ``min_length`` letters found ``min_count`` times or more, with their count."""
    lowered = F.translate(F.col(text_column), UPPER, LOWER)
    return (docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(WORD % min_length), F.lit(0))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def span(rows: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Words of ``rows`` with a free span; ``size`` is the length of the shorter words of the list."""
    return rows.withColumn("start", start).withColumn("stop", stop)


def listed(rows: DataFrame) -> DataFrame:
    """Add ``list``, which names the letters outside the free span, and ``free``, the letters inside."""
    behind = F.char_length("word") - F.col("size") + F.col("stop")
    word = F.col("word")
    return (rows.withColumn("free", F.substring(word, F.col("start") + 1, behind - F.col("start")))
            .withColumn("list", F.concat_ws(" ", "size", "start", "stop", F.substring(word, F.lit(1), F.col("start")),
                                            F.substring(word, behind + 1, F.col("size")))))


def sorted_lists(words: DataFrame, min_length: int, work: Workspace, list_chars: int) -> DataFrame:
    """Every word in the lists where it can meet its near words.

    A word stands among those of its own length and among the words one shorter.
    """
    size = F.char_length("word")
    sizes = F.filter(F.array(size, size - 1), lambda s: s >= min_length)
    halves = lambda start, stop: F.explode(F.array(
        F.struct(start.alias("start"), F.floor((start + stop) / 2).cast("int").alias("stop")),
        F.struct(F.floor((start + stop) / 2).cast("int").alias("start"), stop.alias("stop"))))
    rows = words.select("word", "n", F.explode(sizes).alias("size"))
    rows = rows.select("*", halves(F.lit(0), F.col("size")).alias("s")).select("word", "n", "size", "s.start", "s.stop")
    rows = work.keep(listed(rows))
    while True:
        long = rows.where("stop - start > 1").groupBy("list").agg(F.sum(F.char_length("free")).alias("chars"))
        long = work.keep(long.where(F.col("chars") > list_chars).select("list"))
        if long.isEmpty():
            return rows
        cut = rows.join(long, "list", "left_semi").select(
            "word", "n", "size", halves(F.col("start"), F.col("stop")).alias("s"))
        cut = listed(cut.select("word", "n", "size", "s.start", "s.stop"))
        rest = rows.join(long, "list", "left_anti")
        rows = work.keep(rest.unionByName(cut))


def scan(letters: np.ndarray, length: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, the first of each pair being of the shorter length.

    ``letters`` holds sorted lists one after the other, padded with 0 to one letter
    more than the shorter words have; ``first`` marks where a list begins.
    """
    rows, width = letters.shape
    size = width - 1
    # Shared letters with the row before; -1 ends a list. ``jump[i, d]`` is the next row from i on that shares d or fewer.
    shared = np.full(rows + 1, -1, np.int64)
    differs = letters[1:] != letters[:-1]
    shared[1:-1] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    shared[np.flatnonzero(first)] = -1
    jump = np.where(shared[:, None] <= np.arange(width + 1), np.arange(rows + 1)[:, None], rows).astype(np.int32)
    jump = np.minimum.accumulate(jump[::-1], axis=0)[::-1]
    begin = np.maximum.accumulate(np.where(first, np.arange(rows), 0))

    query = np.flatnonzero(length == size)
    at, depth = begin[query], np.zeros(len(query), np.int64)
    # Letters of each query, with one place before and two behind that no letter fits.
    own = np.zeros((len(query), width + 3), np.uint32)
    own[:, 1:size + 1] = letters[query, :size]
    cells = np.empty((len(query), width + 1, 3), np.uint8)
    cells[:, 0] = (2, 0, 1)
    live = np.arange(len(query))
    found = []
    while len(live):
        letter, above = letters[at, depth], cells[live, depth]
        miss = [own[live, depth + k] != letter for k in range(3)]
        left = np.minimum(above[:, 0] + miss[0], above[:, 1] + 1)
        middle = np.minimum(np.minimum(above[:, 1] + miss[1], above[:, 2] + 1), left + 1)
        right = np.minimum(above[:, 2] + miss[2], middle + 1)
        depth = depth + 1
        cells[live, depth, 0], cells[live, depth, 1], cells[live, depth, 2] = left, middle, right
        near = np.minimum(np.minimum(left, middle), right) <= 1
        whole = near & (depth == length[at])
        hit = whole & (np.where(length[at] == size, middle, left) == 1)
        found.append((query[live[hit]], at[hit]))
        move = whole | ~near
        then = jump[at[move] + 1, depth[move] - ~near[move]]
        at[move], depth[move] = then, shared[then]
        stay = depth >= 0
        live, at, depth = live[stay], at[stay], depth[stay]
    a, b = (np.concatenate(side) for side in zip(*found)) if found else (query, query)
    return a, b


def best_of(table: pa.Table) -> pa.RecordBatch:
    """Near words of one block of lists: per word their number and the most frequent of them."""
    width = table["stop"][0].as_py() - table["start"][0].as_py() + 1
    letters = np.array(table["free"].to_pylist(), f"U{width}").view(np.uint32).reshape(len(table), width)
    names = table["list"].combine_chunks()
    first = np.ones(len(table), bool)
    first[1:] = pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)
    a, b = scan(letters, pc.utf8_length(table["free"]).to_numpy(), first)
    # A letter added behind the span is also one added at the start of the next span, which counts the pair.
    inner = table["stop"].to_numpy()[a] < table["size"].to_numpy()[a]
    same = (letters[a, :-1] == letters[b, :-1]).all(axis=1)
    a, b = a[~(inner & same)], b[~(inner & same)]
    longer = letters[b, -1] != 0
    # Pairs of equal length were found from both sides already.
    word, other = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    rank = np.empty(len(table), np.int64)
    rank[pc.sort_indices(table["word"]).to_numpy()] = np.arange(len(table))
    n = table["n"].to_numpy()
    order = np.lexsort((rank[other], -n[other], word))
    word, other = word[order], other[order]
    starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(word) else word
    words = table["word"].combine_chunks()
    return pa.record_batch([words.take(pa.array(word[starts])), pa.array(np.diff(np.append(starts, len(word)))),
                            pa.array(n[other[starts]]), words.take(pa.array(other[starts]))],
                           ["word", "n_near", "form_n", "form"])


def near_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan lists that arrive sorted by the size of their span, name and free letters."""
    held = None

    def blocks(table: pa.Table, ended: bool) -> Iterator[pa.RecordBatch]:
        """Whole lists of one span size at a time; what may go on in the next batch is held."""
        nonlocal held
        names, wide = table["list"].combine_chunks(), table["stop"].to_numpy() - table["start"].to_numpy()
        begins = np.append(0, np.flatnonzero(pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)) + 1)
        begins = np.append(begins, len(table)) if ended else begins
        row = 0
        while row < begins[-1]:
            room = max(BLOCK_CELLS // int(wide[row] + 1), 1)
            end = min(row + room, int(np.searchsorted(wide, wide[row], "right")))
            end = max(begins[np.searchsorted(begins, end, "right") - 1], begins[np.searchsorted(begins, row, "right")])
            yield best_of(table.slice(row, end - row))
            row = int(end)
        held = table.slice(row)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if len(table):
            yield from blocks(pa.concat_tables([held, table]) if held else table, ended=False)
    if held:
        yield from blocks(held, ended=True)


def follow(forms: DataFrame, work: Workspace) -> DataFrame:
    """The last form of each word ``(word, root)``; each step doubles the distance covered."""
    while True:
        on = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = work.keep(forms.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        work.drop(forms)
        forms = moved
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")


def spelling_variants(docs: DataFrame, text_column: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5, list_chars: int = LIST_CHARS) -> DataFrame:
    """Frequent words of all texts, each with the more frequent word it may be a spelling of.

    Words are runs of Latin letters, A-Z in lower case. Two words are near if one
    inserted, deleted or replaced letter tells them apart. Returns ``word``, its count
    ``n``, ``n_near``, ``form`` (the most frequent near word, the first in code-point
    order among equals, if it is at least ``ratio`` times as frequent; else null) with
    its count ``form_n``, and ``root``, where following forms ends.

    A null or empty text has no words; repeated rows count each time; other columns
    are ignored; a table without rows gives none.
    """
    work = Workspace(docs.sparkSession, "spelling")
    words = work.keep(vocabulary(docs, text_column, min_length, min_count))
    lists = sorted_lists(words, min_length, work, list_chars)
    scanned = (lists.withColumn("span", F.expr("stop - start")).repartition("span", "list")
               .sortWithinPartitions("span", "list", "free").drop("span").mapInArrow(near_in_lists, FOUND))
    none = words.select("word", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"),
                        F.lit(None).cast("string").alias("form"), "n")
    best = F.min(F.when(F.col("form_n").isNotNull(), F.struct(-F.col("form_n"), F.col("form").alias("form"),
                                                             F.col("form_n").alias("form_n")))).alias("best")
    near = (scanned.withColumn("n", F.lit(None).cast("long")).unionByName(none).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best))
    often = F.col("best.form_n") >= ratio * F.col("n")
    near = work.keep(near.select("word", "n", "n_near", F.when(often, F.col("best.form")).alias("form"),
                                 F.when(often, F.col("best.form_n")).alias("form_n")))
    work.drop(lists, words)
    roots = follow(work.keep(near.where("form is not null").select("word", F.col("form").alias("root"))), work)
    return near.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
