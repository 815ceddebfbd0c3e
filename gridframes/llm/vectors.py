"""Near-duplicate vectors by exact cosine similarity over tiles.

Vectors are turned to their principal axes, so that the leading coordinates
carry most of a product. Tiles of vectors are compared with each other: the
product over the leading coordinates plus the largest value that the remaining
ones can add (the product of their norms) bounds the cosine, and pairs whose
bound falls under the threshold stop there. Pairs that stay to the end are
decided on the full vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.llm.components import connected_components
from gridframes.plans.materialize import Workspace

#: Vectors in a tile at least. Every tile travels once for each other tile, so large tables get
#: larger tiles instead of more than ``TILES``, as long as a tile stays under ``TILE_BYTES``.
TILE = 4096
TILES = 64
TILE_BYTES = 32 << 20
#: Products held at once.
STRIP_CELLS = 1 << 20
#: Shares of the coordinates after which the bound is tested.
LEADING = (0.25, 0.5)
#: Room for rounding in the bound, which only ever discards.
SLACK = 1e-5


def tile_count(vectors: int, size: int) -> int:
    """How many tiles hold ``vectors`` of ``size`` doubles."""
    rows = max(TILE, min(-(-vectors // TILES), TILE_BYTES // (8 * size)))
    return max(1, -(-vectors // rows))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of the unit vectors, largest spread first, from sums added up in tasks."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = unit(batch.column(0))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

    parts = vectors.select("vector").mapInArrow(moments, "row long, sums array<double>")
    rows = (parts.select("row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("sum")).toPandas())
    total = np.zeros((size, size))
    total[rows["row"], rows["pos"]] = rows["sum"]
    return np.linalg.eigh(total)[1][:, ::-1]


def unit(column: pa.Array) -> np.ndarray:
    """Rows of unit length from binary columns of doubles."""
    x = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with cosine at or over the threshold, strip by strip; within one tile only i < j.

    Both inputs are unit vectors on principal axes.
    """
    size = a.shape[1]
    cuts = sorted({min(size, max(1, round(size * share))) for share in LEADING})
    rest_a, rest_b = ([np.linalg.norm(x[:, c:], axis=1) for c in cuts] for x in (a, b))
    # The norm of what is left, as one more coordinate, makes a plain product the bound.
    head_a, head_b = (np.hstack([x[:, :cuts[0]], rest[0][:, None]]).astype(np.float32) for x, rest in ((a, rest_a), (b, rest_b)))
    strip = max(1, STRIP_CELLS // len(b))
    for begin in range(0, len(a), strip):
        flat = np.flatnonzero(head_a[begin:begin + strip] @ head_b.T >= threshold - SLACK)
        i, j = flat // len(b) + begin, flat % len(b)
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 16):
            p, q = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            so_far, done = np.zeros(len(p)), 0
            for cut, left_a, left_b in zip([*cuts[1:], size], [*rest_a[1:], np.zeros(len(a))], [*rest_b[1:], np.zeros(len(b))]):
                so_far = so_far + np.einsum("ij,ij->i", a[p, done:cut], b[q, done:cut])
                stays = so_far + left_a[p] * left_b[q] >= threshold - SLACK
                p, q, so_far, done = p[stays], q[stays], so_far[stays], cut
            yield p, q


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of linked entries in place; a group's label is its smallest entry."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def _compare(axes: np.ndarray, threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                same = row.i == row.j
                ids = [np.frombuffer(x, np.int64) for x in (row.ids_i, row.ids_j)]
                copies = [np.frombuffer(x, np.int64) for x in (row.copies_i, row.copies_j)]
                plain = [np.frombuffer(x, np.float64).reshape(len(n), -1) for x, n in zip((row.vectors_i, row.vectors_j), ids)]
                a, b = (x @ axes for x in plain)
                shift = 0 if same else len(a)
                links, label = np.zeros(shift + len(b), np.int64), np.arange(shift + len(b))
                for p, q in close_pairs(a, b, threshold, same):
                    exact = np.einsum("ij,ij->i", plain[0][p], plain[1][q]) >= threshold
                    p, q = p[exact], q[exact]
                    np.add.at(links, p, copies[1][q])
                    np.add.at(links, q + shift, copies[0][p])
                    join_labels(label, p, q + shift)
                name = ids[0] if same else np.concatenate(ids)
                met = np.flatnonzero(links)
                yield pd.DataFrame({"id": name[met], "links": links[met], "other": name[label[met]]})
    return run


def near_duplicate_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           threshold: float = 0.9) -> DataFrame:
    """All vectors with the number of others at a cosine of ``threshold`` or more.

    One row per row of ``table``: the id column, ``n_links``, ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (the row is
    that smallest id). Equal vectors are compared with the rest once. Vectors
    that are null, empty, zero or hold a null or non-finite component link with
    nothing, as do rows without an id and vectors of another length than most.
    """
    spark = table.sparkSession
    work = Workspace(spark, "vectors")
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    sound = (F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = work.keep(rows.select("id", F.when(sound, F.col("v")).alias("v")))
    lengths = rows.where("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = lengths["n"] if lengths else 1
    valid = rows.where(F.size("v") == size)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size) + 0.0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in x], pa.binary())], ["id", "vector"])

    vectors = valid.mapInArrow(packed, "id long, vector binary")
    keyed = work.keep(vectors.withColumn("key", F.sha2("vector", 256)))
    groups = keyed.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("copies"))
    heads = work.keep(keyed.join(groups.withColumnRenamed("head", "id"), ["key", "id"]).dropDuplicates(["key"])
                      .select("id", "vector", "copies"))
    axes = principal_axes(heads, size)
    tiles = tile_count(heads.count(), size)

    def tile(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        x = unit(pa.array(group["vector"]))
        return pd.DataFrame({"tile": [key[0]], "ids": [group["id"].to_numpy(np.int64).tobytes()],
                             "copies": [group["copies"].to_numpy(np.int64).tobytes()], "vectors": [x.tobytes()]})

    store = work.keep(heads.groupBy(F.pmod(F.xxhash64("id"), F.lit(tiles)).alias("tile"))
                      .applyInPandas(tile, "tile long, ids binary, copies binary, vectors binary"))

    def side(name):
        return store.select(F.col("tile").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("ids", "copies", "vectors")])

    pairs = (spark.range(tiles).select(F.col("id").alias("i"), F.explode(F.sequence("id", F.lit(tiles - 1))).alias("j"))
             .join(side("i"), "i").join(side("j"), "j").repartition(tiles * (tiles + 1) // 2, "i", "j"))
    found = work.keep(pairs.mapInPandas(_compare(axes, threshold), "id long, links long, other long"))
    labels = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")), work)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_head = (groups.join(links.withColumnRenamed("id", "head"), "head", "left").join(labels.withColumnRenamed("id", "head"), "head", "left")
                .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "head").alias("component_id")))
    linked = keyed.select("id", "key").join(per_head, "key").select("id", "n_links", "component_id")
    alone = rows.where(F.col("v").isNull() | (F.size("v") != size)).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_column), "n_links", "component_id",
                                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the table ``embeddings`` in the folder ``base``."""
    return near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
