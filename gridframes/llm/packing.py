"""Best-fit packing of documents into training sequences of fixed length.

A bin never holds two documents of one source or of one duplicate cluster. Bins
are kept in the order of their remaining room, each with a bitmap of its
sources and one of its clusters. The search starts at the fullest bin that has
room and moves on until a bin shares neither with the document.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 8192
#: Documents packed together in one task; more documents make more groups.
GROUP = 4096


def bits(values: pd.Series) -> list[int]:
    """One bit per repeated value; null and single values conflict with nothing."""
    counts, number = Counter(values.dropna()), {}
    return [0 if v is None or v != v or counts[v] < 2 else 1 << number.setdefault(v, len(number)) for v in values]


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, placed largest first into the tightest compatible bin."""
    placed, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    rooms: list[tuple[int, int]] = []
    held: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(rooms, (sizes[i], -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & sources[i] or held[rooms[at][1]][1] & clusters[i]):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(held)
            held.append([0, 0])
        held[number][0] |= sources[i]
        held[number][1] |= clusters[i]
        placed[i], offset[i] = number, capacity - room
        if room > sizes[i]:
            insort(rooms, (room - sizes[i], number))
    return placed, offset


def pack(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
         length: Column | None = None, cluster: Column | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Places all content of ``docs`` in bins of ``capacity`` tokens.

    ``length`` counts a document's tokens (UTF-8 bytes unless given, the tokens
    of a byte-level vocabulary); ``cluster`` names its duplicate cluster (exact
    copies unless given). A document longer than a bin is cut into full bins
    of its own and a rest, which is packed like any other document.

    One row per piece: the id column, ``piece`` (0, 1, ...), ``start`` and
    ``length`` within the document, ``bin`` and ``position`` within the bin.
    Documents without tokens get one row of length 0 without a bin. A null
    source or cluster conflicts with nothing. Rows that repeat an id are packed
    one by one.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(length if length is not None else F.octet_length(text_column), F.lit(0)).cast("long").alias("tokens"),
        (cluster.cast("string") if cluster is not None else F.xxhash64(text_column).cast("string")).alias("cluster"))
    groups = max(1, -(-docs.count() // GROUP))
    kind = rows.schema["id"].dataType.simpleString()

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rest = group["tokens"] % capacity
        packed = group[rest > 0].reset_index(drop=True)
        rest = rest[rest > 0].tolist()
        number, offset = best_fit(rest, bits(packed["source"]), bits(packed["cluster"]), capacity)
        parts = [pd.DataFrame({"id": packed["id"], "piece": packed["tokens"] // capacity,
                               "start": packed["tokens"] // capacity * capacity, "length": rest, "number": number,
                               "position": offset})]
        full = (group["tokens"] // capacity).to_numpy()
        owner = np.repeat(np.arange(len(group)), full)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
        bins = number.max(initial=-1) + 1
        parts.append(pd.DataFrame({"id": group["id"].take(owner).to_numpy(), "piece": piece, "start": piece * capacity,
                                   "length": capacity, "number": bins + np.arange(len(owner)), "position": 0}))
        out = pd.concat(parts, ignore_index=True)
        return out.assign(bin=[f"{key[0]}-{n}" for n in out.pop("number")])

    packed = (rows.where("tokens > 0").groupBy(F.pmod(F.xxhash64("id", "tokens"), F.lit(groups)).alias("part"))
              .applyInPandas(run, f"id {kind}, piece long, start long, length long, bin string, position long"))
    empty = rows.where("tokens = 0").select("id", *[F.lit(0).cast("long").alias(c) for c in ("piece", "start", "length")],
                                            F.lit(None).cast("string").alias("bin"), F.lit(None).cast("long").alias("position"))
    return packed.select(*empty.columns).union(empty).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Packing of the table ``documents`` in the folder ``base``."""
    return pack(spark.read.parquet(f"{base}/documents.parquet"))
