"""Rule reshaping and band matching on hand-made rules and window means."""

from __future__ import annotations

from pyspark.sql import functions as F

from bandwatch.operators.bands import band_sweep, match_bands, rule_bands, rule_validation

RULE_SCHEMA = "id STRING, humidity_min STRING, humidity_max STRING, temperature_min STRING, temperature_max STRING, code STRING, message STRING"

RULES = [
    ("1", "0", "40", "-999", "-999", "101", "dry"),
    ("2", "60", "100", "n/a", "n/a", "102", "wet"),
    ("3", "-", "-", "-300", "30", "103", "cold"),
    ("4", "x", "y", " 4e1 ", "300", "104", "hot"),
    ("4", "x", "y", " 4e1 ", "300", "104", "hot"),
    ("5", "0", "40", "n/a", "n/a", "105", "unknown code"),
    ("6", "0", "40", "n/a", "n/a", "101 ", "code with a space"),
    ("7", None, "40", "n/a", "n/a", "101", "blank cell"),
    ("8", "n/a", "n/a", "thirty", "5", "103", "bad bound"),
    ("9", "n/a", "n/a", "10", "5", "103", "inverted band"),
]

MEANS = [
    ("w1", 35.0, 50.0),
    ("w2", 30.0, 40.0),
    ("w3", 40.0, 60.0),
    ("w4", 30.001, 40.001),
    ("w5", 39.999, 59.999),
    ("w6", -300.0, 0.0),
    ("w7", 300.0, 100.0),
    ("w8", 301.0, 101.0),
    ("w9", 9.0, 50.0),
    ("w10", 45.0, None),
    ("w11", None, 30.0),
]

EXPECTED = {
    "w2": ["101", "103"],
    "w3": ["102", "104", "104"],
    "w6": ["101", "103"],
    "w7": ["102", "104", "104"],
    "w9": ["103"],
}


def test_bands_and_matching(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    bands = rule_bands(rules)
    assert sorted(r.id for r in bands.collect()) == ["1", "2", "3", "4", "4", "9"]
    means = spark.createDataFrame(MEANS, "start STRING, t_avg DOUBLE, h_avg DOUBLE").withColumn("end", F.lit("e"))
    got: dict[str, list[str]] = {}
    for r in match_bands(means, bands).collect():
        got.setdefault(r.start, []).append(r.code)
    assert {k: sorted(v) for k, v in got.items()} == EXPECTED


def test_validation_statuses(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    status = sorted((r.id, r.status) for r in rule_validation(rules).collect())
    assert status == sorted(
        [
            ("1", "ok"), ("2", "ok"), ("3", "ok"), ("4", "ok"), ("4", "duplicate"), ("5", "unknown_code"),
            ("6", "unknown_code"), ("7", "blank_cell"), ("8", "bad_bound"), ("9", "empty_band"),
        ]
    )


def test_sweep_counts_match_brute_force(spark):
    values = [(float(t) / 3, float(h) / 7) for t, h in zip(range(-40, 170, 7), range(0, 700, 23))]
    means = spark.createDataFrame(values, "t_avg DOUBLE, h_avg DOUBLE")
    rows = {(r.metric, r.b): r for r in band_sweep(means).collect()}
    assert len(rows) == 61 + 101
    for (metric, b), r in rows.items():
        vs = [t if metric == "temperature" else h for t, h in values]
        assert r.at_most == sum(v <= b for v in vs) and r.at_least == sum(v >= b for v in vs), (metric, b)
        assert abs(r.share_at_most - r.at_most / len(values)) < 1e-12


def test_bands_too_many_to_broadcast_match_alike(spark):
    edges = [(0.0, 0.0), (5.5, 5.5), (-3.0, 2.0), (-1e9, 1e12), (float("-inf"), 20.0), (7.0, 6.0), (15.9, 16.1), (-64.0, 64.0), (31.0, 33.0)]
    bands = [(metric, lo, hi, f"{i}", "m") for i, (lo, hi) in enumerate(edges) for metric in ("temperature", "humidity")]
    bands = spark.createDataFrame(bands, "metric string, lo double, hi double, code string, message string")
    means = [(i, t, 1.0 if t is None else 100.0 - t) for i, t in enumerate([0.0, -0.0, 5.5, 16.0, 15.9, 2.0, 2.0000001, -64.0, 64.0, 33.0, 1e9, -1e9, None])]
    means = spark.createDataFrame(means, "start int, t_avg double, h_avg double")
    match = lambda most: sorted(map(tuple, match_bands(means, bands, keep=["start"], max_broadcast_bands=most).collect()))
    assert match(0) == match(1000) and len(match(0)) > 40
