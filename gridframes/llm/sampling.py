"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """True for ids whose checksum falls in the given fold; such rows never teach a model."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


#: Places that the hash of an id can fall on; fine enough for a small sample of a very large table.
PLACES = 10 ** 15


def sample_per_label(rows: DataFrame, label: str, per_label: int, id_column: str) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of their id, so the same table gives the same sample.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    place = (F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(10 ** 6)) * 10 ** 9
             + F.pmod(F.xxhash64(F.lit("finer"), id_column), F.lit(10 ** 9)))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == value) & (place < min(PLACES, PLACES * per_label // count)))
    return rows.where(chosen)
