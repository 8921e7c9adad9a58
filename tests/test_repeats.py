"""Retries and resends: which records are flagged, and how little of them crosses the network or stays in memory."""

from __future__ import annotations

import datetime as dt
import os
import random

from bandwatch.operators.duplicates import classify_repeats

SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def _records(n: int) -> list[tuple]:
    """Made-up records with few keys and values, so that many repeat; some lack a key."""
    rng = random.Random(5)
    sent = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    return [(rng.choice([b"a", b"b", None]), rng.choice([b"v%d" % v for v in range(n // 3)]), "t", rng.randrange(2), i, sent, 0) for i in range(n)]


def test_repeats_follow_their_definition(spark):
    rows = _records(120)
    flags = classify_repeats(spark.createDataFrame(rows, SCHEMA))
    got = {(r.partition, r.offset): (r.is_retry, r.is_resend) for r in flags.collect()}
    for key, value, _, *at in (r[:5] for r in rows):
        earlier = [r[0] for r in rows if r[1] == value and (r[3], r[4]) < tuple(at)]
        retry = key is not None and key in earlier
        assert got[tuple(at)] == (retry, bool(earlier) and not retry)


def test_records_sent_once_are_not_joined_with_their_keys(spark):
    plan = classify_repeats(spark.createDataFrame(_records(60), SCHEMA))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("LeftAnti") == 1
