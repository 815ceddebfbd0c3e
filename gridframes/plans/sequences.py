"""Ordered-series helpers that stay parallel when one key is very large.

A plain ``Window.partitionBy(key)`` puts all rows of a key in one task. A
single busy device can hold a large share of all readings, so ``lag`` and
running counts here are computed in two levels instead:

1. rows are windowed per (key, bucket), where the bucket is a coarse slice of
   the ordering (an hour of time, or a range of byte offsets);
2. one summary row per (key, bucket) carries the bucket's last row or its
   count across bucket boundaries, through a window over the summaries,
   which are few;
3. the carried values are joined back on (key, bucket).

The result is exact: the same as a single window over each whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def time_bucket(ts: Column, micros: int = HOUR_MICROS) -> Column:
    """Coarse slice of event time, for the two-level windows."""
    return F.floor(F.unix_micros(ts) / micros)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  cols: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: the value in the previous row by
    ``order`` within ``keys`` (null for a key's first row)."""
    keys, order, cols = list(keys), list(order), list(cols)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
                 (F.row_number().over(w) == 1).alias("_first"))
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    carry = last.select(*keys, "_bucket", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry"))
    out = b.join(carry, [*keys, "_bucket"], "left")
    for c in cols:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_bucket", "_first", "_carry")


def with_running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       flag: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: how many rows up to and including this one (by ``order``
    within ``keys``) have ``flag`` true."""
    keys, order = list(keys), list(order)
    b = df.withColumn("_bucket", bucket).withColumn("_one", F.col(flag).cast("long"))
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_local", F.sum("_one").over(w))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum("_one").alias("_total"))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select(*keys, "_bucket",
                          F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    out = b.join(bases, [*keys, "_bucket"], "left")
    return out.withColumn(name, F.col("_base") + F.col("_local")).drop(
        "_bucket", "_one", "_local", "_base")


def with_earlier_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, bucket: Column,
                     name: str) -> DataFrame:
    """Add ``name``: the largest ``col`` among the rows before this one, by ``order`` within ``keys``."""
    keys, order = list(keys), list(order)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_local", F.max(col).over(w))
    tops = b.groupBy(*keys, "_bucket").agg(F.max(col).alias("_top"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*keys, "_bucket", F.max("_top").over(before).alias("_carried"))
    # greatest() skips nulls, so the first row of a bucket gets what was carried.
    return b.join(carried, [*keys, "_bucket"], "left").withColumn(name, F.greatest("_local", "_carried")).drop(
        "_bucket", "_local", "_carried")


def runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], inside: str,
         bucket: Column) -> DataFrame:
    """Label maximal runs of consecutive rows with ``inside`` true.

    Adds ``run_id`` (per key, counting from 1) on rows inside a run, null on
    the others; a run starts where the previous row is outside or missing.
    """
    prev = with_previous(df, keys, order, [inside], bucket)
    starts = prev.withColumn(
        "_start", F.col(inside) & ~F.coalesce(F.col(f"prev_{inside}"), F.lit(False)))
    counted = with_running_count(starts, keys, order, "_start", bucket, "_run")
    return counted.withColumn("run_id", F.when(F.col(inside), F.col("_run"))).drop(
        "_start", "_run", f"prev_{inside}")
