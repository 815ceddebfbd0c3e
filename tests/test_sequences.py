"""Two-level ordered-series helpers equal a plain window over each whole key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridframes.plans.sequences import runs, with_previous, with_running_count


def _series(spark):
    rng = random.Random(5)
    rows = []
    for key in ["a", "b", "c"]:
        t = 0
        for _ in range(300):
            t += rng.choice([1, 1, 2, 7, 40])
            rows.append((key, t, rng.random() < 0.4, rng.randrange(100)))
    return spark.createDataFrame(rows, "k string, t long, flag boolean, v int")


def test_with_previous_matches_lag(spark):
    df = _series(spark)
    got = with_previous(df, ["k"], ["t"], ["v"], F.floor(F.col("t") / 25))
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    cols = ["k", "t", "prev_v"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_running_count_matches_cumulative_sum(spark):
    df = _series(spark)
    got = with_running_count(df, ["k"], ["t"], "flag", F.floor(F.col("t") / 25), "n")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.sum(F.col("flag").cast("long")).over(w))
    cols = ["k", "t", "n"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_runs_label_maximal_stretches(spark):
    df = _series(spark)
    got = {(r.k, r.t): r.run_id for r in
           runs(df, ["k"], ["t"], "flag", F.floor(F.col("t") / 25)).collect()}
    rows = sorted(df.collect(), key=lambda r: (r.k, r.t))
    run, prev_key, prev_flag = 0, None, False
    for r in rows:
        if r.k != prev_key:
            run, prev_flag = 0, False
        if r.flag and not prev_flag:
            run += 1
        assert got[(r.k, r.t)] == (run if r.flag else None)
        prev_key, prev_flag = r.k, r.flag
