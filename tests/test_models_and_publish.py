"""Learning jobs against held-out data and brute force; the wire format against an exact round trip."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F
from bandwatch.operators import models as M
from bandwatch.operators import readings as R
from bandwatch.plans import model_queries as mq
from bandwatch.plans import record_queries as rq
from bandwatch.sources import tables as T


def test_forecast_beats_the_majority_guess_on_later_windows(spark, sf001):
    every = mq.alert_forecast(spark, sf001)
    newest = every.agg(F.max("start")).first()[0]
    assert every.where(F.col("start") == F.lit(newest)).where("predicted is not null and actual is null").count() > 0
    scored = every.where("actual is not null")
    n = scored.count()
    correct = scored.where(F.col("predicted") == F.col("actual")).count()
    positives = scored.where("actual").count()
    majority = max(positives, n - positives)
    assert n > 0 and correct > majority
    # Ranking quality: a firing next window gets a higher probability than a quiet one more often than not.
    pos = scored.where("actual").agg(F.avg("probability")).first()[0]
    neg = scored.where(~F.col("actual")).agg(F.avg("probability")).first()[0]
    assert pos > neg + 0.3


def test_anomaly_scores_match_brute_force(spark, sf001):
    readings = mq._timed_readings(spark, sf001)
    cut = M.time_cut(readings, 0.7)
    train = readings.where(F.unix_micros("event_time") < F.lit(cut)).select(
        "sensor_id", M.hour_of_day().alias("hod"), "temperature", "humidity"
    ).toPandas()
    stats = train.groupby(["sensor_id", "hod"]).agg(
        n=("temperature", "size"), t_mean=("temperature", "mean"), t_std=("temperature", lambda s: s.std(ddof=0))
    )
    scored = mq.sensor_anomaly_model(spark, sf001).where(F.col("t_z").isNotNull()).select(
        "sensor_id", "hour_of_day", "temperature", "t_z"
    ).toPandas()
    assert len(scored) > 100
    for row in scored.sample(200, random_state=1).itertuples():
        s = stats.loc[(row.sensor_id, row.hour_of_day)]
        assert s.n >= 5 and abs((row.temperature - s.t_mean) / s.t_std - row.t_z) < 1e-9


def test_profile_clusters_cover_each_sensor_once_and_repeat(spark, sf001):
    a = mq.sensor_profile_clusters(spark, sf001)
    b = mq.sensor_profile_clusters(spark, sf001)
    rows = {r.sensor_id: r.cluster for r in a.collect()}
    assert len(rows) == a.count() and set(rows.values()) <= {0, 1, 2, 3} and len(set(rows.values())) > 1
    assert rows == {r.sensor_id: r.cluster for r in b.collect()}


def test_published_readings_round_trip(spark, sf001):
    published = rq.readings_publish(spark, sf001)
    lines = R.lines_to_readings(T.read_landed_lines(spark, sf001))
    expected = lines.where(F.col("sensor_id").isNotNull() | F.col("ts_seconds").isNotNull()).select(
        "sensor_id", F.col("ts_seconds").alias("timestamp"), "temperature", "humidity"
    )
    got = published.select("sensor_id", "timestamp", "temperature", "humidity")
    # NaN never equals itself in a comparison, so compare NaN-free rows exactly and count the NaN ones.
    finite = F.col("timestamp").isNull() | ~F.isnan("timestamp")
    assert got.where(finite).exceptAll(expected.where(finite)).count() == 0
    assert expected.where(finite).exceptAll(got.where(finite)).count() == 0
    assert got.where(~finite).count() == expected.where(~finite).count()
    keys = [bytes(r.key) for r in published.select("key").collect()]
    assert len(keys) == len(set(keys)) and all(len(k) == 38 for k in keys)
    assert all(re.fullmatch(rb'"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"', k) for k in keys[:1000])
    first = json.loads(bytes(published.where(F.col("timestamp").isNotNull() & ~F.isnan("timestamp")).first().value))
    assert list(first) == ["sensor_id", "timestamp", "temperature", "humidity"]
