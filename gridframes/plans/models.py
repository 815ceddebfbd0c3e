"""Statistical models over per-second frequency series, as Spark aggregations.

Every model here is fitted from sufficient statistics: per-second means are a
``groupBy``; lagged values come from equi-joins on (PMU, second - k), never
from windows over a whole device; fits are sums per group followed by
closed-form solutions in column expressions. Nothing is collected to the
driver and no pairs of devices are formed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframes.plans.analytics import HOUR, SECOND, finite, floor_time
from gridframes.plans.materialize import materialize

PMU = ["source_id", "pmu_id"]


def second_means(eu: DataFrame) -> DataFrame:
    """Mean frequency in Hz per PMU and UTC second, with the second as a long.

    Materialized: the fits read it several times, and it is far smaller than
    the readings it summarizes.
    """
    df = eu.where(finite(F.col("freq_hz")) & F.col("ts").isNotNull())
    return materialize(df.groupBy(*PMU, F.floor(F.unix_micros("ts") / SECOND).alias("s")).agg(
        F.avg("freq_hz").alias("x"), F.min("fnom_hz").alias("fnom_hz")))


def with_lags(series: DataFrame, keys: list[str], lags: int = 2) -> DataFrame:
    """Rows (keys, s, x) with x1..x<lags> = x at s-1..s-lags, where all exist."""
    out = series
    for k in range(1, lags + 1):
        lagged = series.select(*keys, (F.col("s") + k).alias("s"), F.col("x").alias(f"x{k}"))
        out = out.join(lagged, [*keys, "s"])
    return out


def frequency_ar_model(eu: DataFrame, min_rows: int = 10) -> DataFrame:
    """x(s) = c + a1 x(s-1) + a2 x(s-2) per PMU by ordinary least squares.

    Centered sums give the 2x2 normal equations for (a1, a2); c follows from
    the means. A second pass computes the residuals for the RMSE.
    """
    rows = with_lags(second_means(eu).select(*PMU, "s", "x"), PMU)
    means = rows.groupBy(*PMU).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("my"), F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"))
    centered = rows.join(means, PMU).select(
        *PMU, "n", "my", "m1", "m2", (F.col("x") - F.col("my")).alias("y"),
        (F.col("x1") - F.col("m1")).alias("u"), (F.col("x2") - F.col("m2")).alias("v"))
    sums = centered.groupBy(*PMU, "n", "my", "m1", "m2").agg(
        F.sum(F.col("u") * F.col("u")).alias("suu"), F.sum(F.col("v") * F.col("v")).alias("svv"),
        F.sum(F.col("u") * F.col("v")).alias("suv"), F.sum(F.col("u") * F.col("y")).alias("suy"),
        F.sum(F.col("v") * F.col("y")).alias("svy"))
    det = F.col("suu") * F.col("svv") - F.col("suv") * F.col("suv")
    solvable = (F.col("n") >= min_rows) & (F.abs(det) > 1e-12 * F.col("suu") * F.col("svv")) & (
        det != 0)
    a1 = (F.col("svv") * F.col("suy") - F.col("suv") * F.col("svy")) / det
    a2 = (F.col("suu") * F.col("svy") - F.col("suv") * F.col("suy")) / det
    coef = sums.where(solvable).select(
        *PMU, "n", a1.alias("a1"), a2.alias("a2"),
        (F.col("my") - a1 * F.col("m1") - a2 * F.col("m2")).alias("c"))
    resid = rows.join(coef, PMU).select(
        *PMU, (F.col("x") - F.col("c") - F.col("a1") * F.col("x1") - F.col("a2") * F.col("x2"))
        .alias("e"))
    rmse = resid.groupBy(*PMU).agg(F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))
    return coef.join(rmse, PMU).select(*PMU, "n", "c", "a1", "a2", "rmse")


def oscillation_modes(eu: DataFrame, window_seconds: int = 600, min_rows: int = 30) -> DataFrame:
    """Dominant electromechanical mode per source and window (ambient data).

    The source's per-second mean frequency series is detrended per window,
    its lag-1 and lag-2 autocorrelations give an AR(2) model by Yule-Walker,
    and a complex root pair r e^(±iθ) of that model is a damped oscillation:
    frequency θ / 2π Hz (seconds as the time step) and damping ratio
    -ln r / sqrt(ln² r + θ²). Every window gives a row;
    ``mode_hz`` and ``damping_ratio`` are null when the fitted model has no
    oscillatory (complex) root pair, has under ``min_rows`` seconds to fit or
    no variation at all.
    """
    keys = ["source_id", "window_start"]
    per_second = second_means(eu).groupBy("source_id", "s").agg(F.avg("x").alias("x"))
    per_second = per_second.withColumn(
        "window_start", F.timestamp_seconds(F.col("s") - F.pmod(F.col("s"), F.lit(window_seconds))))
    stats = per_second.groupBy(*keys).agg(F.avg("x").alias("mx"), F.count(F.lit(1)).alias("n"))
    centered = per_second.join(stats, keys).select(
        *keys, "s", "n", (F.col("x") - F.col("mx")).alias("x"))
    lagged = centered.select(*keys, "s", "x")
    pairs = centered.join(
        lagged.select(*keys, (F.col("s") + 1).alias("s"), F.col("x").alias("x1")), [*keys, "s"],
        "left").join(
        lagged.select(*keys, (F.col("s") + 2).alias("s"), F.col("x").alias("x2")), [*keys, "s"],
        "left")
    acf = pairs.groupBy(*keys, "n").agg(
        F.sum(F.col("x") * F.col("x")).alias("c0"),
        F.sum(F.col("x") * F.col("x1")).alias("c1"),
        F.sum(F.col("x") * F.col("x2")).alias("c2"))
    r1, r2 = F.col("c1") / F.col("c0"), F.col("c2") / F.col("c0")
    phi1 = r1 * (1 - r2) / (1 - r1 * r1)
    phi2 = (r2 - r1 * r1) / (1 - r1 * r1)
    fits = (F.col("n") >= min_rows) & (F.col("c0") > 0) & (F.abs("c1") < F.col("c0"))
    model = acf.select(*keys, "n", F.when(fits, phi1).alias("phi1"), F.when(fits, phi2).alias("phi2"))
    complex_pair = (F.col("phi1") * F.col("phi1") + 4 * F.col("phi2")) < 0
    r = F.sqrt(-F.col("phi2"))
    theta = F.acos(F.col("phi1") / (2 * r))
    damping = -F.log(r) / F.sqrt(F.log(r) * F.log(r) + theta * theta)
    oscillatory = complex_pair & (F.col("phi2") < 0)
    return model.select(
        "source_id", "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + window_seconds).alias("window_end"),
        F.col("n").alias("seconds"),
        F.when(oscillatory, theta / (2 * math.pi)).alias("mode_hz"),
        F.when(oscillatory, damping).alias("damping_ratio"), "phi1", "phi2")


def frequency_anomaly_scores(eu: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Robust z-score of each PMU's per-second mean frequency within its hour.

    score = (x - median) / (1.4826 * MAD), median and median absolute
    deviation of the PMU's per-second means in that UTC hour; two grouped
    passes with quantile sketches. Where more than half of the seconds equal the
    median, the mean absolute deviation takes its place (x 1.2533); a series
    without any deviation scores zero.
    """
    sec = second_means(eu).withColumn("second", F.timestamp_seconds("s")).withColumn(
        "hour", floor_time(F.col("second"), HOUR))
    med = sec.groupBy(*PMU, "hour").agg(
        F.percentile_approx("x", 0.5, accuracy).alias("median_hz"), F.count(F.lit(1)).alias("n"))
    dev = sec.join(med, [*PMU, "hour"]).withColumn("dev", F.abs(F.col("x") - F.col("median_hz")))
    mad = dev.groupBy(*PMU, "hour").agg(F.percentile_approx("dev", 0.5, accuracy).alias("mad_hz"), F.avg("dev").alias("mean_dev"))
    scored = dev.join(mad, [*PMU, "hour"])
    off = F.col("x") - F.col("median_hz")
    score = (F.when(F.col("mad_hz") > 0, off / (1.4826 * F.col("mad_hz")))
             .when(F.col("mean_dev") > 0, off / (1.2533 * F.col("mean_dev"))).otherwise(0.0))
    return scored.select(*PMU, "second", F.col("x").alias("mean_hz"), "median_hz", "mad_hz",
                         score.alias("score"))


def pmu_frequency_clusters(eu: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """k-means clusters of PMUs by the shape of their frequency behaviour.

    Features per PMU, from its per-second means: mean and standard deviation
    of the deviation from nominal, its 5th and 95th percentiles, and the
    standard deviation of the second-to-second change. Features are
    standardized; Spark ML's k-means groups the PMUs. Without readings there are
    no rows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    sec = second_means(eu).withColumn("d", F.col("x") - F.col("fnom_hz"))
    step = with_lags(sec.select(*PMU, "s", F.col("d").alias("x")), PMU, lags=1).groupBy(*PMU).agg(
        F.stddev_pop(F.col("x") - F.col("x1")).alias("step_sd"))
    feats = sec.groupBy(*PMU).agg(
        F.avg("d").alias("mean_dev"), F.stddev_pop("d").alias("sd_dev"),
        F.percentile_approx("d", 0.05, 1000).alias("p05"),
        F.percentile_approx("d", 0.95, 1000).alias("p95"),
        F.count(F.lit(1)).alias("seconds"),
    ).join(step, PMU, "left").na.fill(0.0, ["step_sd", "sd_dev"])
    names = ["mean_dev", "sd_dev", "p05", "p95", "step_sd"]
    n = feats.count()
    if not n:
        return feats.select(*PMU, F.lit(0).alias("cluster"), "seconds", *names)
    vec = VectorAssembler(inputCols=names, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(*PMU, "cluster", "seconds", *names)
