"""Payload parsing and event time on hand-made records, the odd cases included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bandwatch.functions.payload import event_time, is_json_object, parse_payload
from bandwatch.operators.readings import decode_records, flatten_readings

# Each case: payload text, then the expected sensor_id, timestamp, temperature, humidity.
CASES = [
    ('{"sensor_id": "a", "timestamp": 1.5, "temperature": 20, "humidity": 50}', ("a", 1.5, 20, 50)),
    ('{"sensor_id": "a", "timestamp": 1.5, "humidity": 50}', ("a", 1.5, None, 50)),
    ('{"sensor_id": "a", "timestamp": 1.5, "temperature": 20.5, "humidity": 50}', ("a", 1.5, None, 50)),
    ('{"sensor_id": "a", "timestamp": 1.5, "temperature": "20", "humidity": 50}', ("a", 1.5, None, 50)),
    ('{"sensor_id": "a", "timestamp": 1.5, "temperature": 3000000000, "humidity": 50}', ("a", 1.5, None, 50)),
    ('{"sensor_id": 7, "timestamp": 1, "temperature": 20, "humidity": 50, "extra": 1}', ("7", 1.0, 20, 50)),
    ('{"sensor_id": "a", "timestamp": "2024-01-01", "temperature": 20, "humidity": 50}', ("a", None, 20, 50)),
    ('{"sensor_id": "a", "timestamp": "NaN", "temperature": 20, "humidity": 50}', ("a", None, 20, 50)),
    ('{"sensor_id": null, "timestamp": null, "temperature": null, "humidity": null}', (None, None, None, None)),
    ('{"humidity": 50, "temperature": 20, "timestamp": 2.0, "sensor_id": " Küche "}', (" Küche ", 2.0, 20, 50)),
    ('  {"sensor_id": "a", "timestamp": 3.0, "temperature": -127, "humidity": 255}\r', ("a", 3.0, -127, 255)),
    ('{"sensor_id": 7.50, "timestamp": 1, "temperature": 20, "humidity": 50}', ("7.50", 1.0, 20, 50)),
    ('{"sensor_id": true, "timestamp": 1, "temperature": 20, "humidity": 50}', (None, 1.0, 20, 50)),
    ('{"sensor_id": {"room": "a"}, "timestamp": 1, "temperature": 20, "humidity": 50}', (None, 1.0, 20, 50)),
    ('{"sensor_id": "true", "timestamp": 1, "temperature": 20, "humidity": 50}', ("true", 1.0, 20, 50)),
    ('{"sensor_id": "123", "timestamp": 1, "temperature": 20, "humidity": 50}', ("123", 1.0, 20, 50)),
    ("{}", (None, None, None, None)),
    ("not json", (None, None, None, None)),
    ('{"sensor_id": "a", "timest', (None, None, None, None)),
    ("[1, 2]", (None, None, None, None)),
    ("", (None, None, None, None)),
    ("# comment line", (None, None, None, None)),
]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i INT, text STRING")
    rows = df.select("i", parse_payload("text").alias("p")).select("i", "p.*").orderBy("i").collect()
    for row, (text, expected) in zip(rows, CASES):
        got = (row.sensor_id, row.timestamp, row.temperature, row.humidity)
        assert all(_same(g, e) for g, e in zip(got, expected)), (text, got, expected)


def test_bare_nan_is_a_number_and_has_no_event_time(spark):
    df = spark.createDataFrame([('{"sensor_id": "a", "timestamp": NaN, "temperature": 1, "humidity": 2}',)], "text STRING")
    row = df.select(parse_payload("text").alias("p")).select("p.timestamp", event_time(F.col("p.timestamp")).alias("t")).first()
    assert math.isnan(row.timestamp) and row.t is None


def test_event_time_cuts_toward_zero_and_keeps_far_future(spark):
    df = spark.createDataFrame([(1717286400.1234567,), (1717286400123.0,), (None,)], "s DOUBLE")
    rows = df.select(F.unix_micros(event_time("s")).alias("us")).collect()
    assert abs(rows[0].us - 1717286400123456) <= 1
    assert rows[1].us == 1717286400123 * 1_000_000
    assert rows[2].us is None


def test_record_time_is_never_event_time(spark):
    # Made-up records: the envelope time differs from the payload time, and one payload has no time.
    rows = [
        (b'"k1"', b'{"sensor_id": "a", "timestamp": 100.0, "temperature": 1, "humidity": 2}', "t", 0, 1, 0),
        (None, b'{"sensor_id": "a", "temperature": 1, "humidity": 2}', "t", 0, 2, 0),
        (b'"k3"', None, "t", 1, 3, 0),
        (b'"k4"', b"\xff\xfe binary junk", "t", 1, 4, 0),
    ]
    df = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestampType INT")
    df = df.withColumn("timestamp", F.lit("2030-01-01 00:00:00").cast("timestamp"))
    out = {r.offset: r for r in flatten_readings(df).collect()}
    assert out[1].event_time is not None and out[1].event_time.year == 1970
    assert out[2].event_time is None and out[2].record_time.year == 2030
    assert out[3].sensor_id is None and out[4].sensor_id is None
    decoded = {r.offset: r for r in decode_records(df).collect()}
    assert decoded[1].key_text == '"k1"' and decoded[2].key_text is None and decoded[3].value_text is None
    assert "�" in decoded[4].value_text


ODD_PAYLOADS = {  # made up for the test
    '{"sensor_id":"th-1","meta":{"sensor_id":5}}': ("th-1", None),
    '{"sensor_id":7,"timestamp":1.5}': ("7", 1.5),
    '{"sensor_id":"a","timestamp":1.5} trailing': (None, None),
    '{"sensor_id":"a"}{"sensor_id":"b"}': (None, None),
    '{"sensor_id":"a}{","timestamp":2.0}': ("a}{", 2.0),
    '{"sensor_id":"a"}, {"sensor_id":"b"}': (None, None),
    '{"sensor_id":"a","list":[{"x":1},{"x":2}],"timestamp":3.0}': ("a", 3.0),
    "{'sensor_id':'a'}": (None, None),
    '{"meta":{"sensor_id":7},"sensor_id":5}': ("5", None),
    '{"sensor_id":5,"meta":{"sensor_id":7}}': ("5", None),
    '{"meta":{"sensor_id":7},"sensor_id":"7"}': ("7", None),
    '{"meta":{"sensor_id":"x"},"sensor_id":true,"timestamp":1.0}': (None, 1.0),
    '{"sensor_id":"a","timestamp":4.0}}': (None, None),
    '{"sensor_id":"a","timestamp":4.0} x }': (None, None),
    '{"timestamp":NaN,"meta":{"timestamp":"x"}}': (None, "nan"),
    '{"meta":{"timestamp":"x"},"timestamp":-Infinity}': (None, "-inf"),
    '{"meta":{"timestamp":1},"timestamp":"NaN"}': (None, None),
    '{"timestamp":"NaN"}': (None, None),
    '{"timestamp":NaN}': (None, "nan"),
    ' \t{"sensor_id":"a","timestamp":5}\r': ("a", 5.0),
}


def test_only_one_whole_object_counts(spark):
    rows = spark.createDataFrame([(t,) for t in ODD_PAYLOADS], "t string")
    finite = lambda x: x if x is None or abs(x) < float("inf") else str(x)
    found = rows.select("t", parse_payload("t").alias("p"), is_json_object("t").alias("one")).collect()
    assert {r.t: (r.p.sensor_id, finite(r.p.timestamp)) for r in found} == ODD_PAYLOADS
    assert all(r.one for r in found if any(x is not None for x in r.p))
    assert not any(r.one for r in found if r.t.startswith("{'") or r.t.endswith(("}}", "x }")) and "meta" not in r.t)


def test_times_at_and_beyond_the_range_never_stop_a_windowed_job(spark):
    from bandwatch.operators.windows import assign_windows, window_means

    seconds = [1e26, -1e26, 1e27, -1e27, 9223372036854.0, 1748822400.0]
    rows = spark.createDataFrame([(s, 20, 40) for s in seconds], "s double, temperature int, humidity int")
    rows = rows.select(event_time("s").alias("event_time"), "temperature", "humidity")
    assert rows.where("event_time is null").count() == 4
    assert window_means(rows).where("start is not null").count() == 2
    assert assign_windows(rows).where("start is not null").count() == 2
