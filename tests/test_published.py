"""The published jobs read the rule CSV by header and the landing folder as JSON lines."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from bandwatch.operators import alerts as A
from bandwatch.operators import readings as R
from bandwatch.plans import alert_queries as aq
from bandwatch.sources import tables as T

T0 = 1_704_067_200

# Columns deliberately out of file order; a quoted message with a comma and quotes.
RULES_CSV = (
    'message,code,temperature_max,temperature_min,humidity_max,humidity_min,id\n'
    '"dry, very",101,-999,-999,40,0,1\n'
    'wet,102,-999,-999,100,60,2\n'
    '"cold ""inside""",103,30,-300,x,y,3\n'
    'hot,104,300,40,n/a,n/a,4\n'
)


def _line(s, t, h, sensor="s1"):
    return json.dumps({"sensor_id": sensor, "timestamp": T0 + s, "temperature": t, "humidity": h}, separators=(",", ":"))


def test_landing_folder_alerts_depend_only_on_line_texts(spark, scratch):
    # Made-up landed files: padding, a comment, a blank line, a CRLF ending, a repeated line and a second landing.
    files = {
        "gw-1/2024-01-01/readings-0000.jsonl": [_line(5, 10, 20), "  " + _line(20, 12, 30) + "\t", "# comment", ""],
        "gw-1/2024-01-01/readings-0000-retry1.jsonl": [_line(5, 10, 20), _line(20, 12, 30)],
        "gw-2/2024-01-01/readings-0000.jsonl": [_line(7, 45, 70, "s2") + "\r", _line(7, 45, 70, "s2"), _line(400, 20, 50)],
    }
    landing = os.path.join(scratch, "landing")
    for path, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(landing, path)), exist_ok=True)
        with open(os.path.join(landing, path), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    rules = os.path.join(scratch, "rules.csv")
    with open(rules, "w", encoding="utf-8") as f:
        f.write(RULES_CSV)
    got = aq.publish_landed_alerts(spark, landing, rules, os.path.join(scratch, "alerts"))
    texts = [line for lines in files.values() for line in lines]
    lines = spark.createDataFrame([(t,) for t in texts], "value STRING").select(F.lit("p").alias("file_path"), F.lit(None).cast("timestamp").alias("file_mtime"), "value")
    rule_rows = spark.read.option("header", True).option("escape", '"').csv(rules)
    want = A.threshold_alerts(R.lines_to_readings(lines), rule_rows)
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in want.select(*A.ALERT_COLUMNS).collect())
    assert a == b and a
    assert {r.message for r in got.collect()} >= {"dry, very", 'cold "inside"'}


def test_publish_alerts_loads_rules_by_header(spark, sf001, scratch):
    rules = os.path.join(scratch, "rules.csv")
    with open(rules, "w", encoding="utf-8") as f:
        f.write(RULES_CSV)
    records = T.read_records(spark, sf001)
    got = aq.publish_alerts(records, rules, os.path.join(scratch, "alerts"))
    assert got.columns == A.PUBLISHED_COLUMNS
    rule_rows = spark.read.option("header", True).option("escape", '"').csv(rules)
    want = A.threshold_alerts(R.flatten_readings(records), rule_rows)
    assert got.select(*A.ALERT_COLUMNS).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*A.ALERT_COLUMNS)).count() == 0
