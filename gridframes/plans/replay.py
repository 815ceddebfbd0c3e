"""Replay files: a configuration frame, then only the data frames it describes.

A client that reads one configuration and takes all that follows as data can
read such a file like a live connection.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframes.plans import jobs as J
from gridframes.plans.sequences import with_running_count
from gridframes.sources.splitter import RUN_BUCKET

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAMES_PER_FILE = 3000
LISTING = "source_id string, config_pos long, file_no int, frames long, name string"


def replay_contents(data: DataFrame, configs: DataFrame, frames_per_file: int = FRAMES_PER_FILE) -> DataFrame:
    """File contents from data frames (source_id, pos, config_pos, frame) and configurations (source_id, pos, frame).

    The frames of one configuration are numbered in two levels, so a device that never
    changes its configuration doesn't end up in one task.
    """
    numbered = with_running_count(data.withColumn("one", F.lit(True)), ["source_id", "config_pos"], ["pos"], "one",
                                  F.floor(F.col("pos") / RUN_BUCKET), "n")
    file_no = (F.floor((F.col("n") - 1) / frames_per_file) + 1).cast("int")
    bodies = numbered.groupBy("source_id", "config_pos", file_no.alias("file_no")).agg(
        F.count(F.lit(1)).alias("frames"), F.expr("listagg(frame) within group (order by pos)").alias("body"))
    heads = configs.select("source_id", F.col("pos").alias("config_pos"), F.col("frame").alias("head"))
    return bodies.join(heads, ["source_id", "config_pos"]).select(
        "source_id", "config_pos", "file_no", "frames", F.concat("head", "body").alias("content"))


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            names = [f"{uuid.uuid4().hex}.c37" for _ in range(batch.num_rows)]
            for name, content in zip(names, batch.column("content")):
                with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                    out.write(content.as_buffer())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(names, pa.string())],
                                             ["source_id", "config_pos", "file_no", "frames", "name"])
    return run


def write_replay_files(contents: DataFrame, folder: str) -> DataFrame:
    """Write one binary file per row and return the files as read back.

    Every run writes to a folder of its own; the table ``files`` lists the current files,
    so a new run replaces them all at once, and files of tasks that failed are in no list.
    """
    spark = contents.sparkSession
    place = f"{folder}/run-{uuid.uuid4().hex}"
    uri = ("file://" if place.startswith("/") else "") + place
    store, path = pafs.FileSystem.from_uri(uri)
    store.create_dir(path)
    J.write_table(contents.mapInArrow(_write(uri), LISTING).withColumn("folder", F.lit(place)), f"{folder}/files")
    files = spark.read.schema(f"{LISTING}, folder string").parquet(f"{folder}/files")
    found = spark.read.format("binaryFile").load(place).select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    return files.join(found, "name").select("source_id", "config_pos", "file_no", "frames", "content")
