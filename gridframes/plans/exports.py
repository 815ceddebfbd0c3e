"""The original receiver's records as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframes.operators.measurements import fracsec_high, reading, stat_labels

RECORDS = (
    "source_id string, pos long, pmu_pos int, framesize int, idcode int, soc long, fracsec_low int, fracsec_high int, "
    "stat array<string>, phasors array<struct<a:double,b:double>>, freq double, dfreq double, analogs array<double>, "
    "digitals array<int>")
LISTS = {"stat": "array<string>", "phasors": "array<struct<a:double,b:double>>", "analogs": "array<double>", "digitals": "array<int>"}
#: Every value is quoted, so that outer spaces, quotes and line breaks stay as they are.
#: A control character stands for null, since any readable text may be a source's name.
FORMAT = {"header": "true", "quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": "\x01"}
#: A quoted line break keeps a file from being split, so files are kept small.
ROWS_PER_FILE = 1_000_000


def records(measurements: DataFrame) -> DataFrame:
    """One row per frame and PMU with the receiver's conventions: unsigned 16-bit
    readings, FRACSEC in two parts, and the status as text."""
    return measurements.select(
        "source_id", "pos", "pmu_pos", "framesize", "idcode", "soc",
        F.col("fraction").bitwiseAND(255).alias("fracsec_low"), fracsec_high().alias("fracsec_high"),
        stat_labels().alias("stat"),
        F.transform("phasors", lambda p: F.struct(reading(p["a"], 1).alias("a"), reading(p["b"], 1).alias("b"))).alias("phasors"),
        reading(F.col("freq"), 3).alias("freq"), reading(F.col("dfreq"), 3).alias("dfreq"),
        F.transform("analogs", lambda v: reading(v, 2)).alias("analogs"), "digitals")


def _as_text(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.to_json(c) for c in LISTS})


def write_csv(rows: DataFrame, path: str) -> None:
    """Replace the CSV files at ``path`` by ``rows``; lists are written as JSON text."""
    (_as_text(rows).write.mode("overwrite").options(**FORMAT).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_csv`` wrote, value for value."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = ", ".join(f"{n} string" if n in LISTS else f for n, f in zip(names, RECORDS.split(", ")))
    rows = spark.read.schema(schema).options(**FORMAT).option("multiLine", "true").csv(path)
    return rows.withColumns({c: F.from_json(c, kind) for c, kind in LISTS.items()})


def print_records(rows: DataFrame, n: int = 20) -> None:
    """The same rows on the console."""
    _as_text(rows).write.format("console").mode("append").option("numRows", n).option("truncate", "false").save()
