"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles. Each shingle sends
points to random registers at random heights; a register keeps the lowest
height, stored as a truncated logarithm. Equal registers are likely for
similar sets, sketches of parts merge by taking the larger register, and two
sketches with known set sizes give a maximum-likelihood estimate of the
similarity.

Groups of registers (bands) act as join keys. Documents that share a band are
compared: first by the estimate, which only discards pairs far below the
threshold, then exactly on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.llm import text
from gridframes.llm.components import connected_components
from gridframes.plans.materialize import Workspace

SHINGLE_WORDS = 5
REGISTERS = 128
BAND = 4
#: Base of the register scale; close to 1, so that unrelated sets rarely agree.
SCALE = 1.001
#: Points per shingle expected below the first height level.
FIRST_LEVEL = 0.04
#: The estimate discards a pair only this far under the threshold (over six standard errors).
MARGIN = 0.25
#: Documents, and shingles, that one side of a tile holds on average at most.
TILE_DOCUMENTS = 512
TILE_SHINGLES = 400_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts of a block, and where each text's begin.

    A text of fewer words than ``size`` has its whole word sequence as its one shingle.
    """
    hashes, first = text.words(data, offsets, text.NON_SPACE)
    grams = text.shingles(hashes, size)
    parts = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            part = np.sort(grams[a:b - size + 1])
            keep = np.empty(len(part), bool)
            keep[0] = True
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            parts.append(part[keep])
        else:
            parts.append(text.shingles(hashes[a:b], b - a) if b > a else hashes[:0])
    where = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return np.concatenate(parts), where


def poisson_table(mean: float) -> np.ndarray:
    """Cumulative probabilities of a Poisson count."""
    top = int(mean + 12 * mean ** 0.5 + 12)
    return np.cumsum([exp(k * log(mean) - mean - lgamma(k + 1)) for k in range(top)])


def sketches(items: np.ndarray, where: np.ndarray) -> np.ndarray:
    """Registers (texts x REGISTERS, 16 bits) of the sets ``items[where[i]:where[i+1]]``.

    The points of an item form a Poisson process over height, drawn level by
    level (each level doubles the height reached). A set is complete once all
    its registers hold a point, so large sets stop after the first levels and
    the work per set hardly depends on its size.
    """
    sizes = np.diff(where)
    lowest = np.full((len(sizes), REGISTERS), np.inf)
    flat = lowest.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    low, high, level = 0.0, FIRST_LEVEL, 0
    while len(items):
        seed = text.mix(items + np.uint64((level * 2 + 1) * text.GOLDEN & text.MASK))
        count = np.searchsorted(poisson_table(high - low), (seed >> np.uint64(11)) * 2.0 ** -53, "right")
        hit = np.flatnonzero(count)
        count = count[hit]
        turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        draw = text.mix(np.repeat(seed[hit], count) + (turn.astype(np.uint64) + np.uint64(1)) * np.uint64(text.GOLDEN))
        height = low + (high - low) * ((draw >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0 ** -32
        register = (draw & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(flat, np.repeat(owner[hit], count) * REGISTERS + register, height)
        open_sets = np.isinf(lowest).any(axis=1)
        left = open_sets[owner]
        items, owner = items[left], owner[left]
        low, high, level = high, high * 2, level + 1
    with np.errstate(divide="ignore"):
        values = 30000 - np.floor(np.log(lowest) / log(SCALE))
    return np.clip(np.where(np.isinf(lowest), 0, values), 0, 65535).astype(np.uint16)


def estimate(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of pairs of sketches whose set sizes are known.

    The registers that are larger on either side and those that agree follow a
    multinomial law in the similarity; its likelihood is evaluated on a grid.
    """
    above = (first > second).sum(axis=1)[:, None]
    below = (first < second).sum(axis=1)[:, None]
    share = (n_first / (n_first + n_second))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)

    def larger(x):
        return -np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / log(SCALE)

    p_above, p_below = larger(share - (1 - share) * grid), larger(1 - share - share * grid)
    tiny = 1e-12
    likelihood = (above * np.log(p_above + tiny) + below * np.log(p_below + tiny)
                  + (REGISTERS - above - below) * np.log(np.clip(1 - p_above - p_below, tiny, 1)))
    return grid[np.arange(len(grid)), likelihood.argmax(axis=1)]


def _sketch_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.blocks(batch.column(1)):
                items, where = shingle_sets(data, offsets, size)
                sums = [np.concatenate([[0], np.cumsum(text.mix(items ^ np.uint64(k)))]).astype(np.uint64)
                        for k in (0, text.GOLDEN)]
                low, high = (s[where[1:]] - s[where[:-1]] for s in sums)
                registers = sketches(items, where)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(np.diff(where)),
                    pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                    pa.array([r.tobytes() for r in registers], pa.binary())],
                    ["id", "n", "low", "high", "sketch"])
    return run


def _set_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.blocks(batch.column(1)):
                items, where = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row),
                    pa.ListArray.from_arrays(pa.array(where.astype(np.int32)), pa.array(items.view(np.int64)))],
                    ["id", "items"])
    return run


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            first, second = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                             for c in ("sketch_a", "sketch_b"))
            similar = estimate(first, second, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(similar >= least))


def similar_pairs(pairs: DataFrame, heads: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity, decided on the full sets."""
    def side(table, column, *names):
        return table.select(F.col("id").alias(column), *[F.col(n).alias(f"{n}_{column}") for n in names])

    sketched = (pairs.join(side(heads, "a", "n", "sketch"), "a").join(side(heads, "b", "n", "sketch"), "b")
                .where(F.least("n_a", "n_b") >= min_similarity * F.greatest("n_a", "n_b")))
    least = min_similarity - MARGIN
    likely = sketched.mapInArrow(lambda batches: _likely(batches, least), pairs.schema)
    both = likely.join(side(sets, "a", "items"), "a").join(side(sets, "b", "items"), "b")
    common = F.size(F.array_intersect("items_a", "items_b"))
    percent = round(100 * min_similarity)
    return both.where(100 * common >= percent * (F.size("items_a") + F.size("items_b") - common)).select("a", "b")


def central_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's most central document with all its others.

    A document that keeps most of a group's common text lies in the largest
    buckets in nearly every band; such documents link with the most others.
    """
    centres = members.groupBy("key").agg(F.max_by("id", F.struct("centrality", "id")).alias("centre"))
    return (members.join(centres, "key").where("id <> centre")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


def _tile_links(min_similarity: float):
    """Links that join the components of a tile: documents of one block with those of the other.

    The sketches discard pairs far below the threshold; the rest are decided on
    the full sets. Documents that a link has joined are not compared again, so a
    tile returns fewer links than it has documents.
    """
    percent = round(100 * min_similarity)

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, block, first, second = (tile.column(c).to_numpy() for c in ("id", "block", "first", "second"))
        component = tile.column("component").to_numpy().copy()
        registers = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        n = tile.column("n").to_numpy()
        begin = np.cumsum(n) - n
        distinct, codes = np.unique(pc.list_flatten(tile.column("items")).to_numpy(), return_inverse=True)
        held = np.zeros(len(distinct), bool)
        others = np.flatnonzero(block == second[0])
        left, right = [], []
        for i in np.flatnonzero(block == first[0]).tolist():
            js = others[component[others] != component[i]]
            js = js[np.minimum(n[js], n[i]) >= min_similarity * np.maximum(n[js], n[i])]
            js = js[np.count_nonzero(registers[js] == registers[i], axis=1) >= (min_similarity - MARGIN) * REGISTERS]
            if not len(js):
                continue
            own = codes[begin[i]:begin[i] + n[i]]
            held[own] = True
            ends = np.cumsum(n[js])
            at = np.arange(ends[-1]) + np.repeat(begin[js] - ends + n[js], n[js])
            common = np.add.reduceat(held[codes[at]].astype(np.int64), ends - n[js])
            held[own] = False
            js = js[100 * common >= percent * (n[i] + n[js] - common)]
            if len(js):
                joined, one_each = np.unique(component[js], return_index=True)
                left.append(np.full(len(joined), ids[i]))
                right.append(ids[js[one_each]])
                component[np.isin(component, joined)] = component[i]
        none = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([none, *left]), "b": np.concatenate([none, *right])})
    return run


def remaining_links(members: DataFrame, heads: DataFrame, sets: DataFrame, labels: DataFrame,
                    min_similarity: float) -> DataFrame:
    """Links between the components that the central documents left apart.

    All documents of every bucket with several components are compared. A bucket
    is cut into blocks by a hash of the id, sized by documents and shingles, and
    each pair of blocks is one tile for a task. Buckets of two were compared before.
    """
    labelled = members.join(labels, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    mixed = (labelled.groupBy("key").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"),
                                         F.min("component").alias("x"), F.max("component").alias("y"))
             .where("size > 2 and x <> y")
             .select("key", F.ceil(F.greatest(F.col("size") / TILE_DOCUMENTS, F.col("shingles") / TILE_SHINGLES))
                     .cast("int").alias("blocks")))
    placed = (labelled.join(mixed, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "id", "n", "component", "block", F.least("block", "other").alias("first"),
                      F.greatest("block", "other").alias("second")))
    return (placed.join(heads.select("id", "sketch"), "id").join(sets, "id").groupBy("key", "first", "second")
            .applyInArrow(_tile_links(min_similarity), "a long, b long").distinct())


def repeats(docs: DataFrame, id_column: str) -> bool:
    """Whether several rows share an id."""
    return not docs.groupBy(id_column).count().where("count > 1").isEmpty()


def groups_of_rows(docs: DataFrame, id_column: str, text_column: str, **settings) -> DataFrame:
    """Groups of a table in which rows share ids: each distinct row (id, text) stands for itself.

    Returns ``row`` (a hash of both), ``id``, ``n_shingles``, ``group`` (one row of each
    group) and ``component_id`` (the smallest id of the group).
    """
    work = Workspace(docs.sparkSession, "repeated-ids")
    rows = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = work.keep(rows.dropDuplicates(["row"]))
    groups = work.keep(near_duplicates(rows.select("row", "text"), "row", "text", **settings)
                       .join(rows.select("row", "id"), "row")
                       .select("row", "id", "n_shingles", F.col("component_id").alias("group")))
    work.drop(rows)
    return groups.join(groups.groupBy("group").agg(F.min("id").alias("component_id")), "group")


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of every group of near-duplicates; rows equal in id and text count as copies."""
    if repeats(docs, id_column):
        row = F.xxhash64(id_column, text_column)
        kept = groups_of_rows(docs, id_column, text_column).where("row = group").select(F.col("row").alias("_row"))
        return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
    repeated = near_duplicates(docs, id_column, text_column).where("not kept").select(id_column)
    return docs.join(repeated, id_column, "left_anti").select(*docs.columns)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    min_similarity: float = 0.75, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents whose shingle sets have at least this Jaccard similarity.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    Returns one row per row of ``docs``: the id column, ``n_shingles`` (size of
    the set), ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (the row is that smallest id). Documents with equal sets count
    as linked and are compared with others once. Null and wordless texts have
    no shingles and link with nothing, as do rows without an id. Rows that
    repeat an id are each judged by their own text (``groups_of_rows``), and
    the smallest id of their group is their component. Other columns are ignored.

    Every bucket compares all its documents with its most central one. Then all
    pairs of a bucket that lie in different components are compared, in tiles.
    """
    if repeats(docs, id_column):
        groups = groups_of_rows(docs, id_column, text_column, min_similarity=min_similarity, shingle_words=shingle_words)
        rows = docs.select(F.xxhash64(id_column, text_column).alias("row"))
        component = F.when(F.col("id").isNotNull(), F.col("component_id"))
        return rows.join(groups, "row").select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                                               F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketched = work.keep(texts.mapInArrow(
        _sketch_rows(shingle_words), "id long, n long, low long, high long, sketch binary"))
    linked = sketched.where("n > 0 and id is not null")
    classes = linked.groupBy("low", "high").agg(F.min("id").alias("head"))
    heads = work.keep(linked.join(classes.withColumnRenamed("head", "id"), ["low", "high", "id"], "left_semi")
                      .dropDuplicates(["id"]).select("id", "n", "sketch"))

    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.col("sketch").substr(i * (2 * BAND) + 1, F.lit(2 * BAND))))).alias("key")
    in_band = heads.select("id", "n", band)
    shared = in_band.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = work.keep(in_band.join(shared, "key"))
    centrality = shared.groupBy("id").agg(F.sum("size").alias("centrality"))
    members = work.keep(shared.join(centrality, "id").select("key", "id", "n", "centrality"))
    work.drop(shared)
    sets = work.keep(texts.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(
        _set_rows(shingle_words), "id long, items array<long>"))

    links = work.keep(similar_pairs(central_pairs(members), heads, sets, min_similarity))
    labels = connected_components(links, work)
    rest = work.keep(remaining_links(members, heads, sets, labels, min_similarity))
    if not rest.isEmpty():
        labels = connected_components(links.union(rest), work)
    work.drop(members, sets, heads)

    labelled = (sketched.select("id", "n", "low", "high").join(classes, ["low", "high"], "left")
                .withColumn("head", F.when(F.col("n") > 0, F.col("head")))
                .join(labels.withColumnRenamed("id", "head"), "head", "left"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "head", "id"))
    return labelled.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                           component.alias("component_id"),
                           F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents`` in the folder ``base``."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
