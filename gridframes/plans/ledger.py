"""Where every captured byte of a source went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframes.plans.sequences import with_earlier_max
from gridframes.sources.splitter import RUN_BUCKET

KEY = ["origin", "source_id"]
KINDS = ["data_bytes", "other_bytes", "rejected_bytes", "skipped_bytes"]


def missing_bytes(spans: DataFrame) -> DataFrame:
    """Bytes per source between the first and the last captured one that no span (pos, n) covers."""
    spans = spans.withColumn("end", F.col("pos") + F.col("n"))
    placed = with_earlier_max(spans, KEY, ["pos", "end"], "end", F.floor(F.col("pos") / RUN_BUCKET), "reached")
    gap = F.greatest(F.col("pos") - F.coalesce("reached", "pos"), F.lit(0))
    return placed.groupBy(*KEY).agg(F.sum(gap).alias("missing_bytes"))


def capture_ledger(spans: DataFrame, received: DataFrame, frames: DataFrame, skipped: DataFrame) -> DataFrame:
    """One row per source with its bytes by what became of them.

    ``spans`` are the distinct captured ranges (origin, source_id, pos, n), ``received`` the
    sizes ``n`` of everything received, copies included. ``frames`` (frame_type, reason, n) and
    ``skipped`` (n) are what the ranges were cut into. Reading a row whose bytes don't add up
    raises an error.
    """
    data = F.col("frame_type") == "Data"
    kind = F.when(F.col("reason").isNotNull(), "rejected_bytes").when(data, "data_bytes").otherwise("other_bytes")
    parts = frames.select(*KEY, kind.alias("kind"), "n").unionByName(skipped.select(*KEY, F.lit("skipped_bytes").alias("kind"), "n"))
    by_kind = parts.groupBy(*KEY).agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in KINDS])
    captured = spans.groupBy(*KEY).agg(F.sum("n").alias("captured_bytes"))
    total = received.groupBy(*KEY).agg(F.sum("n").alias("received_bytes"))
    rows = captured.join(by_kind, KEY, "left").join(total, KEY).join(missing_bytes(spans), KEY)
    accounted = sum(F.coalesce(k, F.lit(0)) for k in KINDS)
    checked = F.when(accounted == F.col("captured_bytes"), F.col("captured_bytes")).otherwise(
        F.raise_error(F.concat(F.lit("bytes don't add up: "), *KEY)).cast("long"))
    return rows.select(*KEY, checked.alias("captured_bytes"), *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in KINDS],
                       (F.col("received_bytes") - F.col("captured_bytes")).alias("repeated_bytes"), "missing_bytes")
