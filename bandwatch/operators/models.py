"""Models learned from the readings: per-sensor hour-of-day baselines, sensor profile clusters, alert forecasts.

Training data is built with aggregates and joins, and the learners are Spark
MLlib's, so both scale with the cluster. Time splits are event-time cut points
computed by Spark (an approximate percentile), so a model is always scored on
readings or windows later than those it learned from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div


def hour_of_day(ts: str = "event_time"):
    """UTC hour of day, 0 to 23."""
    return F.pmod(floor_div(F.unix_micros(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def time_cut(df: DataFrame, fraction: float, ts: str = "event_time", accuracy: int = 10_000) -> int:
    """Epoch microseconds below which about ``fraction`` of the rows' times fall."""
    return df.agg(F.percentile_approx(F.unix_micros(ts), fraction, accuracy)).first()[0]


def hourly_baseline(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour of day: count, mean and population deviation of both metrics."""
    return readings.groupBy("sensor_id", hour_of_day().alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("temperature").alias("t_mean"),
        F.stddev_pop("temperature").alias("t_std"),
        F.avg("humidity").alias("h_mean"),
        F.stddev_pop("humidity").alias("h_std"),
    )


def score_readings(readings: DataFrame, baseline: DataFrame, min_n: int = 5, threshold: float = 4.0) -> DataFrame:
    """Each reading's distance from its sensor's usual value at that hour of day.

    t_z and h_z are standard scores against the baseline (null when the baseline
    has fewer than ``min_n`` readings or no spread); score is the larger of their
    absolute values, and is_anomaly flags scores above ``threshold``.
    """
    b = baseline.where(F.col("n") >= min_n)
    j = readings.withColumn("hour_of_day", hour_of_day()).join(b, ["sensor_id", "hour_of_day"], "left")
    t_z = F.when(F.col("t_std") > 0, (F.col("temperature") - F.col("t_mean")) / F.col("t_std"))
    h_z = F.when(F.col("h_std") > 0, (F.col("humidity") - F.col("h_mean")) / F.col("h_std"))
    scored = j.select(
        "partition", "offset", "sensor_id", "event_time", "temperature", "humidity", "hour_of_day",
        t_z.alias("t_z"), h_z.alias("h_z"),
    )
    score = F.greatest(F.abs("t_z"), F.abs("h_z"))
    return scored.withColumn("score", score).withColumn("is_anomaly", F.coalesce(score > threshold, F.lit(False)))


def sensor_profiles(readings: DataFrame) -> DataFrame:
    """Per sensor: mean temperature and humidity for each UTC hour of day (48 columns), gaps filled
    with the sensor's overall mean, plus its reading count and overall means."""
    hours = list(range(24))
    per_hour = (
        readings.select("sensor_id", hour_of_day().alias("hour"), "temperature", "humidity")
        .groupBy("sensor_id")
        .pivot("hour", hours)
        .agg(F.avg("temperature").alias("t"), F.avg("humidity").alias("h"))
    )
    overall = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("t_mean"), F.avg("humidity").alias("h_mean")
    )
    j = overall.join(per_hour, "sensor_id")
    filled = [F.coalesce(F.col(f"{h}_t"), F.col("t_mean")).alias(f"t{h}") for h in hours] + [
        F.coalesce(F.col(f"{h}_h"), F.col("h_mean")).alias(f"h{h}") for h in hours
    ]
    return j.where(F.col("t_mean").isNotNull() & F.col("h_mean").isNotNull()).select(
        "sensor_id", "readings", "t_mean", "h_mean", *filled
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means on standardized daily profiles: sensor_id, cluster, readings, t_mean, h_mean."""
    features = [c for c in profiles.columns if c[0] in "th" and c[1:].isdigit()]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("sensor_id", F.col("cluster").cast("int").alias("cluster"), "readings", "t_mean", "h_mean")


def forecast_examples(means: DataFrame, bands: DataFrame, slide_seconds: int = 30) -> DataFrame:
    """One row per (complete window, band): the band's metric now and one and two slides back,
    its distance to the band edges, and label, whether the next window's mean falls in the band
    (null for the newest windows, which are there to be predicted).

    Neighbouring windows are found by equi-joins on the shifted window start, and
    each window's metrics are unpivoted and joined to the bands on the metric, so
    no step pairs everything with everything. Pass bands through
    ``bands.bands_for_join`` to broadcast them once their size is checked.
    """
    step = slide_seconds * MICROS_PER_SECOND
    m = means.where(F.col("t_avg").isNotNull() & F.col("h_avg").isNotNull()).select(
        F.unix_micros("start").alias("s"), "start", "t_avg", "h_avg"
    )
    shifted = {
        k: m.select((F.col("s") + F.lit(k * step)).alias("s"), F.col("t_avg").alias(f"t{k}"), F.col("h_avg").alias(f"h{k}"))
        for k in (1, 2)
    }
    nxt = m.select((F.col("s") - F.lit(step)).alias("s"), F.col("t_avg").alias("t_next"), F.col("h_avg").alias("h_next"))
    series = m.join(shifted[1], "s", "left").join(shifted[2], "s", "left").join(nxt, "s", "left")
    per_metric = F.array(
        F.struct(F.lit("temperature").alias("metric"), F.col("t_avg").alias("now"), F.col("t1").alias("p1"), F.col("t2").alias("p2"), F.col("t_next").alias("next")),
        F.struct(F.lit("humidity").alias("metric"), F.col("h_avg").alias("now"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("h_next").alias("next")),
    )
    long = series.select("s", "start", F.explode(per_metric).alias("x")).select("s", "start", "x.*")
    rows = long.join(bands.select("code", "message", "metric", "lo", "hi"), "metric")
    now = F.col("now")
    p1 = F.coalesce(F.col("p1"), now)
    p2 = F.coalesce(F.col("p2"), F.col("p1"), now)
    return rows.select(
        "s", "start", "code", "message", "metric",
        (now - F.col("lo")).alias("above_lo"),
        (F.col("hi") - now).alias("below_hi"),
        (now - p1).alias("d1"),
        (p1 - p2).alias("d2"),
        F.when(now.between(F.col("lo"), F.col("hi")), 1.0).otherwise(0.0).alias("in_band"),
        F.when(F.col("next").isNull(), F.lit(None)).when(F.col("next").between(F.col("lo"), F.col("hi")), 1.0).otherwise(0.0).alias("label"),
    )


FORECAST_FEATURES = ["above_lo", "below_hi", "d1", "d2", "in_band"]


def fit_forecast(train: DataFrame):
    """Logistic regression of 'the next window alerts' on the band-relative features."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)
