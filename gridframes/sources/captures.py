"""Readers for captured synchrophasor bytes, batch or streaming.

Three capture shapes feed the engine:

* ``pmu_frames``: one frame per row, as cut by a frame-aware collector;
* ``capture_chunks``: arbitrary byte ranges from a network tap;
* ``capture_files``: whole capture files in the shape of a binary-file listing;
* ``frame_topic``: records of a message topic (key = source, value = bytes).

Each is read with a declared schema (never inferred) so that batch and
streaming reads agree and a missing column fails early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAMES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("frame", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CHUNKS_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SCHEMAS = {
    "pmu_frames": FRAMES_SCHEMA,
    "capture_chunks": CHUNKS_SCHEMA,
    "capture_files": FILES_SCHEMA,
    "frame_topic": TOPIC_SCHEMA,
}


#: New files that one micro-batch of a stream takes together, in bytes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, base: str, name: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one capture table under ``base`` with its declared schema.

    A table is a Parquet file or a folder of them. Streams watch a folder:
    the table's own, or ``base`` filtered to the table's file name. A micro-batch
    costs seconds however little it holds, so it takes all files that have arrived,
    up to ``BATCH_BYTES``, unless ``max_files_per_trigger`` is given.
    """
    path = table_path(base, name)
    if not streaming:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base)


def with_arrival(stream: DataFrame) -> DataFrame:
    """Rows of a file stream with ``arrived``, text that sorts in the order in which they came:
    by the time and name of their file, then by their place in it."""
    at = F.format_string("%020d %s %012d", F.unix_micros("_metadata.file_modification_time"),
                         F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return stream.select("*", at.alias("arrived"))


def dedup_frames(frames: DataFrame) -> DataFrame:
    """One row per (source_id, pos): re-delivered copies collapse into one.

    Keeps the smallest frame bytes (copies are normally identical), the
    earliest non-null arrival time and the number of copies. The key includes
    the byte offset, so the shuffle spreads evenly even when one source holds
    a large share of all frames.
    """
    return frames.groupBy("source_id", "pos").agg(
        F.min("frame").alias("frame"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def chunk_ranges(chunks: DataFrame) -> DataFrame:
    """Distinct byte ranges of ``capture_chunks`` (retransmissions count once)."""
    return chunks.groupBy("source_id", "pos").agg(
        F.min("data").alias("data"), F.min("received_at").alias("received_at")
    )


def file_ranges(files: DataFrame) -> DataFrame:
    """Each non-empty capture file is one source whose stream starts at 0."""
    return files.where(F.length("content") > 0).select(
        F.col("path").alias("source_id"), F.lit(0).cast("long").alias("pos"),
        F.col("content").alias("data"),
    )


# Records per block of the two-level running sum in ``topic_ranges``.
TOPIC_BLOCK_RECORDS = 1 << 16


def topic_ranges(topic: DataFrame, block_records: int = TOPIC_BLOCK_RECORDS) -> DataFrame:
    """Topic records placed in their key's byte stream.

    A key's stream is its values in (partition, offset) order; ``pos`` is the
    total length of the earlier values. Retried records stay in the stream.

    The running sum is two-level so that one very busy key never lands in a
    single task: offsets are cut into blocks, each block's byte total is
    summed (one small row per block), a window over those small rows gives
    each block its base, and a window within the block adds the local offset.
    """
    keyed = topic.select(
        F.decode(F.col("key"), "UTF-8").alias("source_id"),
        "partition", "offset", F.col("value").alias("data"),
        F.length("value").cast("long").alias("nbytes"),
        F.floor(F.col("offset") / block_records).alias("block"),
    )
    totals = keyed.groupBy("source_id", "partition", "block").agg(F.sum("nbytes").alias("total"))
    before = (Window.partitionBy("source_id").orderBy("partition", "block")
              .rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select(
        "source_id", "partition", "block",
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"),
    )
    local = (Window.partitionBy("source_id", "partition", "block").orderBy("offset")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = keyed.withColumn("local", F.coalesce(F.sum("nbytes").over(local), F.lit(0)))
    return placed.join(bases, ["source_id", "partition", "block"]).select(
        "source_id", (F.col("base") + F.col("local")).cast("long").alias("pos"),
        "data", "partition", "offset",
    )


def read_captures(spark: SparkSession, base: str) -> DataFrame:
    """All capture tables as one byte-range table ``(origin, source_id, pos, data)``."""
    chunks = chunk_ranges(read_table(spark, base, "capture_chunks")).select(
        F.lit("chunks").alias("origin"), "source_id", "pos", "data")
    files = file_ranges(read_table(spark, base, "capture_files")).select(
        F.lit("files").alias("origin"), "source_id", "pos", "data")
    topic = topic_ranges(read_table(spark, base, "frame_topic")).select(
        F.lit("topic").alias("origin"), "source_id", "pos", "data")
    return chunks.unionByName(files).unionByName(topic).where(F.length("data") > 0)


# Reference SQL (DuckDB) for ``dedup_frames`` over a ``pmu_frames`` view.
DEDUP_FRAMES_SQL = """
SELECT source_id, pos, min(frame) AS frame, min(received_at) AS received_at,
       count(*) AS copies
FROM pmu_frames
GROUP BY source_id, pos
"""

# Reference SQL (DuckDB) for ``read_captures`` over views of the three tables.
READ_CAPTURES_SQL = """
SELECT 'chunks' AS origin, source_id, pos, min(data) AS data
FROM capture_chunks GROUP BY source_id, pos HAVING octet_length(min(data)) > 0
UNION ALL
SELECT 'files', path, 0, content FROM capture_files WHERE octet_length(content) > 0
UNION ALL
SELECT 'topic', source_id, pos, data FROM (
    SELECT decode(key) AS source_id, value AS data,
           coalesce(sum(octet_length(value)) OVER (
               PARTITION BY key ORDER BY "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos
    FROM frame_topic) WHERE octet_length(data) > 0
"""
