"""Draw the documents whose words are distributed most like a target's.

Features are runs of one to three words, hashed into ``BUCKETS`` buckets. The log
ratio of a bucket's share among the target's features to its share among all
documents is its gain, and a document's weight is the sum over its features.
Adding Gumbel noise to the weights and taking the highest scores draws documents
without replacement, in proportion to their importance.

Both passes over the texts hash every feature by ``checksums``; storing the
buckets between them would take more room than the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframes.llm import text
from gridframes.llm.checksums import crc32_of_spans
from gridframes.plans.materialize import Workspace

BUCKETS = 10000
WORDS = 3
#: Bytes of text whose features are hashed in one numpy step.
PIECE_BYTES = 1 << 15


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of each text, one space apart.

    Returns the bytes, each word's start and end in them, and per text the index
    of its first word (with the total at the end).
    """
    lowered = text.translate(data, text.lower_table())
    starts, ends = text.word_bounds(lowered, offsets, text.ALPHANUMERIC)
    first = np.searchsorted(starts, offsets)
    keep = text.translate(lowered, text.ALPHANUMERIC).view(bool).copy()
    # The byte behind a word is its space, unless the text ends there.
    behind = ends[(ends < len(lowered)) & ~np.isin(ends, offsets)]
    spaced = lowered.copy()
    spaced[behind] = 32
    keep[behind] = True
    at = np.cumsum(keep) - keep
    begin = at[starts]
    return spaced[keep], begin, begin + ends - starts, first


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Number of the text and bucket of every feature, in pieces of bounded size."""
    spaced, starts, ends, first = single_spaced(data, offsets)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for size in range(1, WORDS + 1):
        begin = np.flatnonzero(owner[size - 1:] == owner[:len(owner) - size + 1]) if len(owner) >= size else owner[:0]
        place = starts[begin]
        row = 0
        while row < len(begin):
            end = int(np.searchsorted(place, place[row] + PIECE_BYTES))
            of = begin[row:end]
            yield owner[of], crc32_of_spans(spaced, starts[of], ends[of + size - 1]) % BUCKETS
            row = end


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features per bucket over all texts of a task."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text.blocks(batch.column(0)):
            for _, buckets in features(data, offsets):
                total += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def bucket_counts(docs: DataFrame, text_column: str) -> np.ndarray:
    """Features per bucket of a table; ``BUCKETS`` numbers whatever its size."""
    counted = docs.select(text_column).mapInArrow(count_buckets, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t))) for a, b in zip(corpus, target)], np.int64)


def weigher(gain: np.ndarray, text_column: str):
    """Replaces each row's text by the number and the weight of its features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_features, weight = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, end, data, offsets in text.blocks(batch.column(text_column)):
                for owner, buckets in features(data, offsets):
                    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                    weight[row + owner[first]] += np.add.reduceat(gain[buckets], first)
                    n_features[row + owner[first]] += np.diff(np.append(first, len(owner)))
            others = batch.drop_columns([text_column])
            yield pa.record_batch([*others.columns, pa.array(n_features), pa.array(weight)],
                                  [*others.schema.names, "n_features", "weight"])
    return weigh


def ranked(rows: DataFrame, work: Workspace, share: tuple[int, int]) -> DataFrame:
    """Add ``rank`` to the highest scores among eligible rows.

    Rows are sorted by range over all tasks; the position in a task's range plus the
    sizes of the ranges before it is the rank, so no task sees more than its range.
    """
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    placed = work.keep(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible"))
    sizes = work.keep(sizes)
    drawn = share[0] * (sizes.agg(F.sum("eligible")).first()[0] or 0) // share[1]
    # One row per range: few enough for one window.
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = sizes.select("part", before.alias("base"))
    rank = F.col("base") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return (placed.withColumn("part", part).join(F.broadcast(bases), "part")
            .withColumn("rank", F.when(rank <= drawn, rank)).drop("part", "base", "at"))


def importance_resample(docs: DataFrame, target: DataFrame, text_column: str = "text", target_column: str = "text",
                        min_words: int = 20, share: tuple[int, int] = (5, 100), seed: str = "42") -> DataFrame:
    """Draw documents towards the distribution of ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` (the weight plus the
    document's noise, in thousandths) and ``rank``: 1, 2, 3 ... for the drawn ones,
    which are the highest scores among documents of at least ``min_words`` words,
    ties going to the smaller id; null for all others. ``share`` (a, b) draws a of b,
    rounded down.

    A null or empty text has no features and weight 0. Rows that share an id share
    its noise but are drawn each for itself; a null id counts as an empty one and
    comes first among ties. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "resampling")
    gain = gains(bucket_counts(docs, text_column), bucket_counts(target, target_column))
    rows = docs.select("doc_id", F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigher(gain, "text"), f"doc_id {kind}, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    least = sum(max(min_words - more, 0) for more in range(WORDS))  # features of a text of min_words words
    scored = work.keep(weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                      (F.col("n_features") >= least).alias("eligible")))
    out = ranked(scored, work, share).select("doc_id", "n_features", "weight", "score", "rank")
    work.drop(scored)
    return out


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents of the folder ``base`` drawn towards the words of its benchmark."""
    return importance_resample(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
