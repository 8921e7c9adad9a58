"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant reads the input tables registered as views under their own names
(sensor_records, reading_files, alert_rules, devices) and computes, by a different route,
the same rows as the Spark job of the same name; tests compare the two. Times
are plain UTC timestamps.
"""

from __future__ import annotations

# The payload rules in SQL: an integer field must be a JSON integer within 32
# bits; the timestamp any JSON number; the sensor id a JSON string, or a number
# taken as its text. Text that is not one JSON object gives all fields null.
_PARSED_FIELDS = """
    CASE json_type(j, '$.sensor_id')
        WHEN 'VARCHAR' THEN json_extract_string(j, '$.sensor_id')
        WHEN 'BIGINT' THEN json_extract(j, '$.sensor_id')::VARCHAR
        WHEN 'UBIGINT' THEN json_extract(j, '$.sensor_id')::VARCHAR
        WHEN 'DOUBLE' THEN json_extract(j, '$.sensor_id')::VARCHAR
    END AS sensor_id,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract(j, '$.timestamp')::DOUBLE END AS ts_seconds,
    CASE WHEN json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract(j, '$.temperature')::VARCHAR AS INTEGER) END AS temperature,
    CASE WHEN json_type(j, '$.humidity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract(j, '$.humidity')::VARCHAR AS INTEGER) END AS humidity
"""

# Epoch seconds to a timestamp, cut toward zero to whole microseconds: the double product for ordinary times, the
# shortest decimal text of the double (what the device wrote) for far-future ones, so those stay exact too.
_EVENT_TIME = (
    "CASE WHEN NOT isfinite(ts_seconds) THEN NULL "
    "WHEN abs(ts_seconds) < 9007199254.740992 THEN make_timestamp(trunc(ts_seconds * 1000000)::BIGINT) "
    "ELSE make_timestamp(trunc(TRY_CAST(ts_seconds::VARCHAR AS DECIMAL(38, 9)) * 1000000)::BIGINT) END"
)

READINGS_FLATTEN_SQL = f"""
WITH src AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS record_time, try(decode(value)) AS txt
    FROM sensor_records
), obj AS (
    SELECT *, CASE WHEN try(json_type(txt)) = 'OBJECT' THEN txt::JSON END AS j FROM src
), parsed AS (
    SELECT "partition", "offset", record_time, {_PARSED_FIELDS} FROM obj
)
SELECT "partition", "offset", sensor_id, ts_seconds, {_EVENT_TIME} AS event_time, temperature, humidity, record_time
FROM parsed
"""

PAYLOAD_PARSE_SQL = f"""
SELECT "partition", "offset", sensor_id, ts_seconds AS "timestamp", temperature, humidity
FROM ({READINGS_FLATTEN_SQL})
"""

RECORDS_DECODE_SQL = """
SELECT decode(key) AS key_text, decode(value) AS value_text, topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM sensor_records
"""

_LANDED_READINGS = f"""
SELECT file_path, {_PARSED_FIELDS}
FROM (SELECT file_path, CASE WHEN try(json_type(value)) = 'OBJECT' THEN value::JSON END AS j FROM reading_files)
"""

LANDED_READINGS_SQL = f"""
SELECT file_path, sensor_id, ts_seconds, {_EVENT_TIME} AS event_time, temperature, humidity
FROM ({_LANDED_READINGS})
"""

# Window starts: the 30 s boundary at or before the event time, and the one before it.
_FLOOR_30S = "((epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) // 30000000)"


def _assigned(readings_sql: str) -> str:
    return f"""
    SELECT r.*, make_timestamp(({_FLOOR_30S} - k) * 30000000) AS "start",
           make_timestamp(({_FLOOR_30S} - k) * 30000000 + 60000000) AS "end"
    FROM ({readings_sql}) r, range(2) g(k)
    WHERE event_time IS NOT NULL
    """


SLIDING_WINDOW_ASSIGN_SQL = f"""
SELECT "partition", "offset", event_time, "start", "end" FROM ({_assigned(READINGS_FLATTEN_SQL)})
"""


def _means(readings_sql: str) -> str:
    return f"""
    SELECT "start", "end", avg(temperature)::DOUBLE AS t_avg, avg(humidity)::DOUBLE AS h_avg
    FROM ({_assigned(readings_sql)}) GROUP BY "start", "end"
    """


WINDOW_MEANS_SQL = _means(READINGS_FLATTEN_SQL)

_DECIMAL = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"

RULE_BANDS_SQL = f"""
WITH r AS (
    SELECT *, CASE code WHEN '101' THEN 'humidity' WHEN '102' THEN 'humidity'
                        WHEN '103' THEN 'temperature' WHEN '104' THEN 'temperature' END AS metric
    FROM alert_rules
    WHERE id IS NOT NULL AND humidity_min IS NOT NULL AND humidity_max IS NOT NULL AND temperature_min IS NOT NULL
      AND temperature_max IS NOT NULL AND code IS NOT NULL AND message IS NOT NULL
), b AS (
    SELECT id, code, message, metric,
           CASE WHEN metric = 'humidity' THEN humidity_min ELSE temperature_min END AS lo_text,
           CASE WHEN metric = 'humidity' THEN humidity_max ELSE temperature_max END AS hi_text
    FROM r WHERE metric IS NOT NULL
)
SELECT id, code, message, metric, trim(lo_text)::DOUBLE AS lo, trim(hi_text)::DOUBLE AS hi
FROM b
WHERE regexp_full_match(lo_text, {_DECIMAL}) AND regexp_full_match(hi_text, {_DECIMAL})
"""


def _alerts(means_sql: str) -> str:
    return f"""
    SELECT m."start", m."end", m.t_avg, m.h_avg, b.code, b.message
    FROM ({means_sql}) m JOIN ({RULE_BANDS_SQL}) b
      ON (CASE b.metric WHEN 'temperature' THEN m.t_avg ELSE m.h_avg END) BETWEEN b.lo AND b.hi
    WHERE m.t_avg IS NOT NULL AND m.h_avg IS NOT NULL
    """


THRESHOLD_ALERTS_SQL = _alerts(WINDOW_MEANS_SQL)

TEMPERATURE_BAND_ALERTS_SQL = f"SELECT * FROM ({THRESHOLD_ALERTS_SQL}) WHERE code IN ('103', '104')"

HUMIDITY_BAND_ALERTS_SQL = f"SELECT * FROM ({THRESHOLD_ALERTS_SQL}) WHERE code IN ('101', '102')"

FILE_SENSOR_ALERTS_SQL = _alerts(_means(LANDED_READINGS_SQL))

ALL_SOURCES_ALERTS_SQL = _alerts(
    _means(
        f"""SELECT sensor_id, event_time, temperature, humidity FROM ({READINGS_FLATTEN_SQL})
            UNION ALL SELECT sensor_id, event_time, temperature, humidity FROM ({LANDED_READINGS_SQL})"""
    )
)

WINDOW_RULE_PAIRS_SQL = f"""
SELECT m."start", m."end", m.t_avg, m.h_avg, r.id, r.humidity_min, r.humidity_max, r.temperature_min,
       r.temperature_max, r.code, r.message
FROM ({WINDOW_MEANS_SQL}) m, alert_rules r
"""

COMPLETE_WINDOW_RULE_PAIRS_SQL = f"""
SELECT * FROM ({WINDOW_RULE_PAIRS_SQL}) p
WHERE t_avg IS NOT NULL AND h_avg IS NOT NULL AND id IS NOT NULL AND humidity_min IS NOT NULL
  AND humidity_max IS NOT NULL AND temperature_min IS NOT NULL AND temperature_max IS NOT NULL
  AND code IS NOT NULL AND message IS NOT NULL
"""

TUMBLING_MINUTE_MEANS_SQL = f"""
SELECT date_trunc('minute', event_time) AS minute, avg(temperature)::DOUBLE AS t_avg,
       avg(humidity)::DOUBLE AS h_avg, count(*) AS readings
FROM ({READINGS_FLATTEN_SQL}) WHERE event_time IS NOT NULL GROUP BY 1
"""

WINDOW_COVERAGE_SQL = f"""
SELECT "start", count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       count(temperature) AS temperature_values, count(humidity) AS humidity_values
FROM ({_assigned(READINGS_FLATTEN_SQL)}) GROUP BY "start"
"""

DAILY_ALERT_COUNTS_SQL = f"""
SELECT CAST("start" AS DATE) AS day, code, message, count(*) AS alerts, count(DISTINCT "start") AS windows
FROM ({THRESHOLD_ALERTS_SQL}) GROUP BY 1, 2, 3
"""

PER_SENSOR_WINDOW_MEANS_SQL = f"""
SELECT sensor_id, "start", "end", avg(temperature)::DOUBLE AS t_avg, avg(humidity)::DOUBLE AS h_avg,
       count(*) AS readings
FROM ({_assigned(READINGS_FLATTEN_SQL)}) WHERE sensor_id IS NOT NULL GROUP BY 1, 2, 3
"""

PER_SENSOR_ALERTS_SQL = f"""
SELECT m.sensor_id, m."start", m."end", m.t_avg, m.h_avg, b.code, b.message
FROM ({PER_SENSOR_WINDOW_MEANS_SQL}) m JOIN ({RULE_BANDS_SQL}) b
  ON (CASE b.metric WHEN 'temperature' THEN m.t_avg ELSE m.h_avg END) BETWEEN b.lo AND b.hi
WHERE m.t_avg IS NOT NULL AND m.h_avg IS NOT NULL
"""

BAND_THRESHOLD_SWEEP_SQL = f"""
WITH m AS (SELECT * FROM ({WINDOW_MEANS_SQL}) WHERE t_avg IS NOT NULL AND h_avg IS NOT NULL),
grid AS (
    SELECT 'temperature' AS metric, b::INTEGER AS b FROM range(-10, 51) t(b)
    UNION ALL SELECT 'humidity', b::INTEGER FROM range(0, 101) t(b)
)
SELECT g.metric, g.b,
       count(*) FILTER (WHERE (CASE g.metric WHEN 'temperature' THEN m.t_avg ELSE m.h_avg END) <= g.b) AS at_most,
       count(*) FILTER (WHERE (CASE g.metric WHEN 'temperature' THEN m.t_avg ELSE m.h_avg END) >= g.b) AS at_least,
       at_most / count(*) AS share_at_most, at_least / count(*) AS share_at_least
FROM grid g, m GROUP BY g.metric, g.b
"""

_CHECKED_RECORDS = """
SELECT "partition", "offset", timezone('UTC', "timestamp") AS record_time, value, txt,
       value IS NOT NULL AND octet_length(value) > 0 AS has_value,
       coalesce(try(json_type(txt)) = 'OBJECT', false) AS is_object
FROM (SELECT *, try(decode(value)) AS txt FROM sensor_records)
"""

PAYLOAD_QUARANTINE_SQL = f"""
WITH c AS ({_CHECKED_RECORDS}), r AS ({READINGS_FLATTEN_SQL})
SELECT c."partition", c."offset", c.txt AS value_text,
       CASE WHEN NOT c.has_value THEN 'no_value'
            WHEN NOT c.is_object THEN 'not_json'
            WHEN r.event_time IS NULL THEN 'no_event_time'
            WHEN r.sensor_id IS NULL THEN 'no_sensor'
            WHEN r.temperature IS NULL AND r.humidity IS NULL THEN 'no_metrics' END AS reason
FROM c JOIN r USING ("partition", "offset")
WHERE reason IS NOT NULL
"""

PAYLOAD_QUALITY_DAILY_SQL = f"""
WITH c AS ({_CHECKED_RECORDS}), r AS ({READINGS_FLATTEN_SQL})
SELECT CAST(c.record_time AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE NOT c.is_object) AS unparsed,
       count(*) FILTER (WHERE c.is_object AND r.sensor_id IS NULL) AS null_sensor,
       count(*) FILTER (WHERE c.is_object AND r.ts_seconds IS NULL) AS null_time,
       count(*) FILTER (WHERE c.is_object AND isnan(r.ts_seconds)) AS nan_time,
       count(*) FILTER (WHERE c.is_object AND r.temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE c.is_object AND r.humidity IS NULL) AS null_humidity
FROM c JOIN r USING ("partition", "offset") GROUP BY 1
"""

PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH c AS ({_CHECKED_RECORDS}),
k AS (SELECT DISTINCT "partition", "offset", unnest(json_keys(txt)) AS field FROM c WHERE is_object)
SELECT field, count(*) AS records, field IN ('sensor_id', 'timestamp', 'temperature', 'humidity') AS in_schema
FROM k GROUP BY field
"""

SENSOR_ID_CONFLICTS_SQL = f"""
WITH ids AS (
    SELECT lower(regexp_replace(sensor_id, '^\\s+|\\s+$', '', 'g')) AS folded, sensor_id, count(*) AS n
    FROM ({READINGS_FLATTEN_SQL}) WHERE sensor_id IS NOT NULL GROUP BY sensor_id
)
SELECT folded, list_sort(list(sensor_id)) AS variants, sum(n)::BIGINT AS readings
FROM ids GROUP BY folded HAVING count(*) >= 2
"""

READINGS_DEDUP_SQL = f"""
SELECT sensor_id, event_time, temperature, humidity,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset, count(*) AS copies
FROM ({READINGS_FLATTEN_SQL})
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY sensor_id, event_time, temperature, humidity
"""

DEDUPED_SENSOR_ALERTS_SQL = _alerts(
    _means(
        f"""SELECT sensor_id, event_time, temperature, humidity FROM ({READINGS_DEDUP_SQL})
            UNION ALL SELECT sensor_id, event_time, temperature, humidity FROM ({READINGS_FLATTEN_SQL})
            WHERE sensor_id IS NULL AND event_time IS NOT NULL"""
    )
)

DUPLICATE_RECORDS_DAILY_SQL = """
WITH r AS (
    SELECT "partition" AS p, "offset" AS o, key, value, CAST(timezone('UTC', "timestamp") AS DATE) AS day
    FROM sensor_records WHERE value IS NOT NULL
), flagged AS (
    SELECT day,
           key IS NOT NULL AND EXISTS (
               SELECT 1 FROM r x WHERE x.key = r.key AND x.value = r.value AND (x.p, x.o) < (r.p, r.o)) AS is_retry,
           EXISTS (
               SELECT 1 FROM r x WHERE x.value = r.value AND (x.p, x.o) < (r.p, r.o)
                 AND (x.key IS NULL OR r.key IS NULL OR x.key <> r.key)) AS earlier_other
    FROM r
)
SELECT day, count(*) AS records, count(*) FILTER (WHERE is_retry) AS retries,
       count(*) FILTER (WHERE NOT is_retry AND earlier_other) AS resends
FROM flagged GROUP BY day
"""

IMPLAUSIBLE_TIME_READINGS_SQL = f"""
SELECT "partition", "offset", sensor_id, ts_seconds, event_time, record_time,
       CASE WHEN ts_seconds IS NULL THEN 'missing' WHEN isnan(ts_seconds) THEN 'nan' ELSE 'future' END AS problem
FROM ({READINGS_FLATTEN_SQL})
WHERE NOT (sensor_id IS NULL AND ts_seconds IS NULL AND temperature IS NULL AND humidity IS NULL)
  AND (event_time IS NULL OR event_time > record_time + INTERVAL 1 HOUR)
"""

_PLAUSIBLE_READINGS = f"""
SELECT * FROM ({READINGS_FLATTEN_SQL})
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND event_time <= record_time + INTERVAL 1 HOUR
"""

ARRIVAL_DELAY_BY_SENSOR_SQL = f"""
WITH d AS (SELECT sensor_id, (epoch_us(record_time) - epoch_us(event_time)) / 1e6 AS delay FROM ({_PLAUSIBLE_READINGS}))
SELECT sensor_id, count(*) AS readings, avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 10) AS late_10s, late_10s / count(*) AS late_share
FROM d GROUP BY sensor_id
"""

FILE_LANDING_LAG_SQL = f"""
WITH l AS (
    SELECT f.file_path, timezone('UTC', f.file_mtime) AS file_mtime, r.event_time
    FROM reading_files f POSITIONAL JOIN ({LANDED_READINGS_SQL}) r
)
SELECT file_path, max(file_mtime) AS file_mtime, count(*) AS lines, count(event_time) AS readings,
       max(event_time) AS max_event_time,
       (epoch_us(max(file_mtime)) - epoch_us(max(event_time))) / 1e6 AS lag_seconds,
       ends_with(file_path, '-retry1.jsonl') AS is_copy
FROM l GROUP BY file_path
"""

LANDED_FILE_DEDUP_SQL = """
WITH paths AS (SELECT DISTINCT file_path FROM reading_files),
copies AS (
    SELECT c.file_path FROM paths c JOIN paths o
      ON ends_with(c.file_path, '-retry1.jsonl')
     AND o.file_path = left(c.file_path, length(c.file_path) - length('-retry1.jsonl')) || '.jsonl'
)
SELECT file_path, timezone('UTC', file_mtime) AS file_mtime, value
FROM reading_files WHERE file_path NOT IN (SELECT file_path FROM copies)
"""

HOURLY_SENSOR_ROLLUP_SQL = f"""
SELECT sensor_id, date_trunc('hour', event_time) AS hour, count(*) AS readings,
       min(temperature) AS t_min, max(temperature) AS t_max, avg(temperature)::DOUBLE AS t_avg,
       min(humidity) AS h_min, max(humidity) AS h_max, avg(humidity)::DOUBLE AS h_avg
FROM ({READINGS_FLATTEN_SQL}) WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

SENSOR_SESSIONS_SQL = f"""
WITH r AS (SELECT sensor_id, event_time FROM ({_PLAUSIBLE_READINGS})),
f AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time - lag(event_time) OVER w >= INTERVAL 300 SECOND THEN 1 ELSE 0 END AS new_session
    FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time)
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) + INTERVAL 300 SECOND AS session_end, count(*) AS readings
FROM s GROUP BY sensor_id, sid
"""

SILENT_SENSOR_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT sensor_id, event_time FROM ({_PLAUSIBLE_READINGS})),
p AS (SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start, event_time AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 600 SECOND
"""

SENSOR_INVENTORY_SQL = f"""
SELECT sensor_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS readings,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE humidity IS NULL) AS null_humidity
FROM ({_PLAUSIBLE_READINGS}) GROUP BY sensor_id
"""

TOP_HOT_SENSORS_DAILY_SQL = f"""
WITH d AS (
    SELECT CAST(event_time AS DATE) AS day, sensor_id, avg(temperature)::DOUBLE AS t_avg, count(*) AS readings
    FROM ({READINGS_FLATTEN_SQL})
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY t_avg DESC, sensor_id) AS rank FROM d
)
SELECT day, rank::INTEGER AS rank, sensor_id, t_avg, readings FROM r WHERE rank <= 10
"""

SENSOR_TEMPERATURE_OUTLIERS_SQL = f"""
WITH r AS (
    SELECT * FROM ({READINGS_FLATTEN_SQL})
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
), s AS (
    SELECT *, avg(temperature) OVER (PARTITION BY sensor_id) AS mu,
              stddev_pop(temperature) OVER (PARTITION BY sensor_id) AS sigma FROM r
)
SELECT "partition", "offset", sensor_id, event_time, temperature, mu, sigma, (temperature - mu) / sigma AS z
FROM s WHERE sigma > 0 AND abs(temperature - mu) > 3 * sigma
"""

MOVING_AVERAGE_PER_SENSOR_SQL = f"""
SELECT "partition", "offset", sensor_id, event_time, temperature,
       avg(temperature) OVER w AS t_ma10, (count(*) OVER w)::INTEGER AS n10
FROM ({READINGS_FLATTEN_SQL})
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time, "partition", "offset" ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

RAPID_CHANGE_READINGS_SQL = f"""
WITH r AS (
    SELECT "partition", "offset", sensor_id, event_time, temperature,
           lag(temperature) OVER w AS prev_temperature, lag(event_time) OVER w AS prev_time
    FROM ({READINGS_FLATTEN_SQL})
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time, "partition", "offset")
)
SELECT "partition", "offset", sensor_id, event_time, temperature, prev_temperature,
       (epoch_us(event_time) - epoch_us(prev_time)) / 1e6 AS seconds_since
FROM r WHERE prev_time IS NOT NULL AND event_time - prev_time <= INTERVAL 120 SECOND
  AND abs(temperature - prev_temperature) >= 8
"""

HEAVY_HITTER_SENSORS_SQL = f"""
WITH c AS (SELECT sensor_id, count(*) AS est_readings FROM ({READINGS_FLATTEN_SQL}) WHERE sensor_id IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE est_readings >= 0.01 * (SELECT sum(est_readings) FROM c)
"""

ALERT_EPISODES_SQL = f"""
WITH a AS (
    SELECT DISTINCT "start", "end", t_avg, h_avg, code, message FROM ({THRESHOLD_ALERTS_SQL})
), g AS (
    SELECT *, epoch_us("start") // 30000000 - row_number() OVER (PARTITION BY code, message ORDER BY "start") AS grp FROM a
)
SELECT code, message, min("start") AS first_start, max("end") AS last_end, count(*) AS windows,
       max(CASE WHEN code IN ('103', '104') THEN t_avg ELSE h_avg END) AS peak
FROM g GROUP BY code, message, grp
"""

# The stream's final watermark: the greatest event time among all readings, minus the 10 s delay.
_FINAL_WATERMARK = f"(SELECT max(event_time) - INTERVAL 10 SECOND FROM ({READINGS_FLATTEN_SQL}))"

CLOSED_WINDOW_MEANS_SQL = f"""
SELECT * FROM ({WINDOW_MEANS_SQL}) WHERE "end" <= {_FINAL_WATERMARK}
"""

SENSOR_ALERTS_DRAIN_SQL = f"""
SELECT * FROM ({THRESHOLD_ALERTS_SQL}) WHERE "end" <= {_FINAL_WATERMARK}
"""

PER_SENSOR_ALERTS_STREAM_SQL = f"""
SELECT * FROM ({PER_SENSOR_ALERTS_SQL}) WHERE "end" <= {_FINAL_WATERMARK}
"""

HOURLY_ROLLUP_STREAM_SQL = f"""
SELECT * FROM ({HOURLY_SENSOR_ROLLUP_SQL}) WHERE hour + INTERVAL 1 HOUR <= {_FINAL_WATERMARK}
"""

_GUARDED_READINGS = f"""
SELECT * FROM ({READINGS_FLATTEN_SQL})
WHERE event_time IS NOT NULL AND event_time <= record_time + INTERVAL 1 HOUR
"""

TIME_GUARDED_ALERTS_STREAM_SQL = f"""
SELECT * FROM ({_alerts(_means(_GUARDED_READINGS))})
WHERE "end" <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM ({_GUARDED_READINGS}))
"""

RECORDS_LAND_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType,
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM sensor_records
"""

SENSOR_LATEST_UPSERT_SQL = f"""
SELECT sensor_id, event_time, temperature, humidity, "partition", "offset"
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM ({_PLAUSIBLE_READINGS})
) WHERE rn = 1
"""

READINGS_TABLE_MERGE_SQL = f"""
SELECT sensor_id, event_time, temperature, humidity, "partition", "offset"
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM ({READINGS_FLATTEN_SQL}) WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1
"""

ALERT_HISTORY_UPSERT_SQL = f"""
SELECT DISTINCT "start", "end", t_avg, h_avg, code, message FROM ({THRESHOLD_ALERTS_SQL})
"""

EVENT_TIME_CONVERT_SQL = f"""
SELECT DISTINCT ts_seconds, {_EVENT_TIME} AS event_time
FROM ({READINGS_FLATTEN_SQL}) WHERE ts_seconds IS NOT NULL
"""

RULE_VALIDATION_REPORT_SQL = f"""
WITH r AS (
    SELECT *, CASE code WHEN '101' THEN 'humidity' WHEN '102' THEN 'humidity'
                        WHEN '103' THEN 'temperature' WHEN '104' THEN 'temperature' END AS metric,
           row_number() OVER (PARTITION BY id, humidity_min, humidity_max, temperature_min, temperature_max, code, message) AS copy_no
    FROM alert_rules
), b AS (
    SELECT *,
           CASE WHEN metric = 'humidity' THEN humidity_min ELSE temperature_min END AS lo_text,
           CASE WHEN metric = 'humidity' THEN humidity_max ELSE temperature_max END AS hi_text
    FROM r
), n AS (
    SELECT *,
           CASE WHEN regexp_full_match(lo_text, {_DECIMAL}) THEN trim(lo_text)::DOUBLE END AS lo,
           CASE WHEN regexp_full_match(hi_text, {_DECIMAL}) THEN trim(hi_text)::DOUBLE END AS hi
    FROM b
)
SELECT id, humidity_min, humidity_max, temperature_min, temperature_max, code, message,
       CASE WHEN id IS NULL OR humidity_min IS NULL OR humidity_max IS NULL OR temperature_min IS NULL
                 OR temperature_max IS NULL OR code IS NULL OR message IS NULL THEN 'blank_cell'
            WHEN metric IS NULL THEN 'unknown_code'
            WHEN lo IS NULL OR hi IS NULL THEN 'bad_bound'
            WHEN lo > hi THEN 'empty_band'
            WHEN copy_no > 1 THEN 'duplicate'
            ELSE 'ok' END AS status
FROM n
"""

RECORDS_DEDUP_STREAM_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM sensor_records r
WHERE key IS NULL OR value IS NULL OR NOT EXISTS (
    SELECT 1 FROM sensor_records x
    WHERE x.key = r.key AND x.value = r.value AND (x."partition", x."offset") < (r."partition", r."offset"))
"""

DEVICE_FAULT_DAILY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE temperature IN (-127, 85)) AS error_temperature,
       count(*) FILTER (WHERE humidity < 0 OR humidity > 100) AS impossible_humidity,
       count(*) FILTER (WHERE temperature IN (-127, 85) OR humidity < 0 OR humidity > 100) AS faulty,
       faulty / count(*) AS faulty_share
FROM ({_PLAUSIBLE_READINGS}) GROUP BY 1, 2
"""

SENSOR_BATTERY_REPORT_SQL = f"""
WITH src AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS record_time, try(decode(value)) AS txt
    FROM sensor_records
), obj AS (
    SELECT *, CASE WHEN try(json_type(txt)) = 'OBJECT' THEN txt::JSON END AS j FROM src
), parsed AS (
    SELECT "partition", "offset", record_time, {_PARSED_FIELDS},
           CASE WHEN json_type(j, '$.battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.battery')::DOUBLE END AS battery,
           CASE WHEN json_type(j, '$.fw') = 'VARCHAR' THEN json_extract_string(j, '$.fw') END AS fw
    FROM obj
), r AS (
    SELECT *, {_EVENT_TIME} AS event_time FROM parsed
)
SELECT sensor_id, count(*) AS readings, count(battery) AS battery_readings,
       arg_max(battery, (event_time, "partition", "offset")) FILTER (WHERE battery IS NOT NULL) AS last_battery,
       min(battery) AS min_battery,
       arg_max(fw, (event_time, "partition", "offset")) FILTER (WHERE fw IS NOT NULL) AS last_fw,
       count(DISTINCT fw) AS firmware_versions,
       last_battery < 2.8 AS low_battery
FROM r
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND event_time <= record_time + INTERVAL 1 HOUR
GROUP BY sensor_id
"""

_ROOM = "'^(?:site|gw)-([0-9]+)/([^/]+)/th-[0-9]+$'"

ROOM_WINDOW_ALERTS_SQL = f"""
WITH r AS (
    SELECT *, regexp_extract(sensor_id, {_ROOM}, 1) AS site, regexp_extract(sensor_id, {_ROOM}, 2) AS room
    FROM ({READINGS_FLATTEN_SQL}) WHERE regexp_full_match(sensor_id, {_ROOM})
), m AS (
    SELECT site, room, "start", "end", avg(temperature)::DOUBLE AS t_avg, avg(humidity)::DOUBLE AS h_avg
    FROM ({_assigned("SELECT * FROM r")}) GROUP BY site, room, "start", "end"
)
SELECT m.site, m.room, m."start", m."end", m.t_avg, m.h_avg, b.code, b.message
FROM m JOIN ({RULE_BANDS_SQL}) b
  ON (CASE b.metric WHEN 'temperature' THEN m.t_avg ELSE m.h_avg END) BETWEEN b.lo AND b.hi
WHERE m.t_avg IS NOT NULL AND m.h_avg IS NOT NULL
"""

# Payloads of both sources with the time they were received and the optional battery voltage.
_FLEET_READINGS = f"""
SELECT *, {_EVENT_TIME} AS event_time FROM (
    SELECT record_time, {_PARSED_FIELDS},
           CASE WHEN json_type(j, '$.battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.battery')::DOUBLE END AS battery
    FROM (
        SELECT record_time, CASE WHEN try(json_type(txt)) = 'OBJECT' THEN txt::JSON END AS j FROM (
            SELECT timezone('UTC', "timestamp") AS record_time, try(decode(value)) AS txt FROM sensor_records
            UNION ALL SELECT timezone('UTC', file_mtime), value FROM reading_files
        )
    )
)
"""

DEVICE_REGISTRY_AUDIT_SQL = f"""
WITH sent AS (
    SELECT sensor_id, count(*) AS n FROM ({_FLEET_READINGS}) WHERE sensor_id IS NOT NULL GROUP BY sensor_id
), names AS (
    SELECT sensor_id FROM sent UNION SELECT sensor_id FROM devices
), folded AS (
    SELECT lower(regexp_replace(sensor_id, '^\\s+|\\s+$', '', 'g')) AS f FROM devices
)
SELECT sensor_id,
       CASE WHEN d.sensor_id IS NOT NULL THEN CASE WHEN s.n > 0 THEN 'ok' ELSE 'silent' END
            WHEN lower(regexp_replace(sensor_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT f FROM folded) THEN 'misspelt'
            ELSE 'unregistered' END AS status,
       coalesce(s.n, 0) AS readings, d.site, d.room
FROM names LEFT JOIN sent s USING (sensor_id) LEFT JOIN devices d USING (sensor_id)
"""

FLEET_ROOM_ALERTS_SQL = f"""
WITH placed AS (
    SELECT d.site, d.room, r.event_time, r.temperature, r.humidity
    FROM ({_FLEET_READINGS}) r JOIN devices d USING (sensor_id) WHERE d.site IS NOT NULL AND d.room IS NOT NULL
), m AS (
    SELECT site, room, "start", "end", avg(temperature)::DOUBLE AS t_avg, avg(humidity)::DOUBLE AS h_avg
    FROM ({_assigned("SELECT * FROM placed")}) GROUP BY 1, 2, 3, 4
)
SELECT m.site, m.room, m."start", m."end", m.t_avg, m.h_avg, b.code, b.message
FROM m JOIN ({RULE_BANDS_SQL}) b ON (CASE b.metric WHEN 'temperature' THEN m.t_avg ELSE m.h_avg END) BETWEEN b.lo AND b.hi
WHERE m.t_avg IS NOT NULL AND m.h_avg IS NOT NULL
"""

LOW_BATTERY_SENSORS_SQL = f"""
WITH latest AS (
    SELECT sensor_id, event_time, battery FROM ({_FLEET_READINGS})
    WHERE sensor_id IS NOT NULL AND battery IS NOT NULL AND NOT isnan(battery) AND event_time <= record_time + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, battery) = 1
)
SELECT sensor_id, site, room, event_time, battery, low_battery_volts
FROM latest JOIN devices USING (sensor_id) WHERE battery < low_battery_volts
"""

SENSOR_CALIBRATION_DRIFT_SQL = f"""
WITH hourly AS (
    SELECT sensor_id, d.site, d.room, date_trunc('hour', event_time) AS hour, avg(temperature) AS own
    FROM ({_FLEET_READINGS}) JOIN devices d USING (sensor_id)
    WHERE d.site IS NOT NULL AND d.room IS NOT NULL AND temperature NOT IN (-127, 85) AND event_time <= record_time + INTERVAL 1 HOUR
    GROUP BY ALL
), compared AS (
    SELECT a.sensor_id, a.site, a.room, a.hour, a.own, avg(b.own) AS others
    FROM hourly a JOIN hourly b ON a.site = b.site AND a.room = b.room AND a.hour = b.hour AND a.sensor_id <> b.sensor_id
    GROUP BY ALL
)
SELECT sensor_id, hour::DATE AS day, site, room, count(*) AS hours, avg(own) AS own_mean, avg(others) AS neighbour_mean
FROM compared GROUP BY ALL
"""

# Windows as the live stream had them: triggers every 10 s, a watermark 10 s behind the latest event time that arrived.
_LIVE_WINDOWS = f"""
WITH r AS (
    SELECT *, make_timestamp(-((-epoch_us(record_time)) // 10000000) * 10000000) AS cut
    FROM ({READINGS_FLATTEN_SQL}) WHERE event_time <= record_time + INTERVAL 1 HOUR
), a AS (
    SELECT * EXCLUDE (cut), CASE WHEN cut < record_time THEN cut + INTERVAL 10 SECOND ELSE cut END AS arrived FROM r
), marks AS (
    SELECT arrived, max(max(event_time)) OVER (ORDER BY arrived) - INTERVAL 10 SECOND AS after,
           max(max(event_time)) OVER (ORDER BY arrived ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS before
    FROM a GROUP BY arrived
), closings AS (
    SELECT after, min(arrived) AS emitted_at FROM marks GROUP BY after
), w AS (
    SELECT "start", "end", avg(temperature)::DOUBLE AS t_avg, avg(humidity)::DOUBLE AS h_avg,
           (avg(temperature) FILTER (before IS NULL OR "end" > before))::DOUBLE AS live_t_avg,
           (avg(humidity) FILTER (before IS NULL OR "end" > before))::DOUBLE AS live_h_avg
    FROM ({_assigned("SELECT a.*, marks.before FROM a JOIN marks USING (arrived)")}) GROUP BY 1, 2
)
SELECT w.*, c.emitted_at FROM w ASOF JOIN closings c ON w."end" <= c.after
"""

_LIVE_ALERTS = _alerts(f'SELECT "start", "end", live_t_avg AS t_avg, live_h_avg AS h_avg FROM ({_LIVE_WINDOWS})')

ALERT_DELIVERY_LATENCY_SQL = f"""
SELECT l.*, w.emitted_at, (epoch_us(w.emitted_at) - epoch_us(l."end")) / 1000000.0::DOUBLE AS latency_seconds
FROM ({_LIVE_ALERTS}) l JOIN ({_LIVE_WINDOWS}) w ON l."start" = w."start"
"""

LATE_ALERT_CORRECTIONS_SQL = f"""
WITH live AS (SELECT DISTINCT "start", code, message FROM ({_LIVE_ALERTS})),
complete AS (SELECT DISTINCT "start", code, message FROM ({_alerts(f'SELECT "start", "end", t_avg, h_avg FROM ({_LIVE_WINDOWS})')})),
changed AS (
    SELECT *, 'missed' AS correction FROM (SELECT * FROM complete EXCEPT SELECT * FROM live)
    UNION ALL SELECT *, 'unfounded' FROM (SELECT * FROM live EXCEPT SELECT * FROM complete)
)
SELECT "start", "end", code, message, correction, live_t_avg, live_h_avg, t_avg, h_avg
FROM changed JOIN ({_LIVE_WINDOWS}) USING ("start")
"""

LANDED_READINGS_TOPIC_SQL = f"""
SELECT sensor_id, ts_seconds AS "timestamp", temperature, humidity FROM ({_LANDED_READINGS})
WHERE sensor_id IS NOT NULL OR ts_seconds IS NOT NULL
"""

SINGLE_SENSOR_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM ({_assigned(READINGS_FLATTEN_SQL)})),
alerts AS (SELECT DISTINCT "start", "end", code, message FROM ({THRESHOLD_ALERTS_SQL})),
total AS (SELECT "start", sum(temperature) AS t, count(temperature) AS tn, sum(humidity) AS h, count(humidity) AS hn FROM r GROUP BY 1),
own AS (
    SELECT "start", sensor_id, count(*) AS readings, coalesce(sum(temperature), 0) AS t, count(temperature) AS tn,
           coalesce(sum(humidity), 0) AS h, count(humidity) AS hn
    FROM r WHERE sensor_id IS NOT NULL GROUP BY 1, 2
), without AS (
    SELECT o."start", o.sensor_id, o.readings, total.t / total.tn AS t_avg, total.h / total.hn AS h_avg,
           CASE WHEN total.tn > o.tn THEN (total.t - o.t) / (total.tn - o.tn) END AS t_left,
           CASE WHEN total.hn > o.hn THEN (total.h - o.h) / (total.hn - o.hn) END AS h_left
    FROM own o JOIN total USING ("start")
)
SELECT a."start", a."end", a.code, a.message, w.sensor_id, w.readings,
       CASE WHEN a.code IN ('101', '102') THEN w.h_avg ELSE w.t_avg END AS metric_avg,
       CASE WHEN a.code IN ('101', '102') THEN w.h_left ELSE w.t_left END AS metric_avg_without
FROM alerts a JOIN without w USING ("start")
WHERE w.t_left IS NULL OR w.h_left IS NULL OR NOT EXISTS (
    SELECT 1 FROM ({RULE_BANDS_SQL}) b WHERE b.code = a.code AND b.message = a.message
    AND (CASE b.metric WHEN 'temperature' THEN w.t_left ELSE w.h_left END) BETWEEN b.lo AND b.hi)
"""

ROOM_BLIND_PERIODS_SQL = f"""
WITH placed AS (
    SELECT d.site, d.room, r.event_time, r.temperature, r.humidity FROM ({_FLEET_READINGS}) r JOIN devices d USING (sensor_id)
    WHERE d.site IS NOT NULL AND d.room IS NOT NULL AND r.event_time <= r.record_time + INTERVAL 1 HOUR
), seen AS (
    SELECT site, room, "start", count(temperature) > 0 AND count(humidity) > 0 AS sighted FROM ({_assigned("SELECT * FROM placed")}) GROUP BY 1, 2, 3
), every AS (
    SELECT site, room, unnest(generate_series((SELECT min("start") FROM seen), (SELECT max("start") FROM seen), INTERVAL 30 SECOND)) AS "start"
    FROM (SELECT DISTINCT site, room FROM devices WHERE site IS NOT NULL AND room IS NOT NULL)
), blind AS (
    SELECT e.*, s.sighted IS NULL AS empty, epoch_us(e."start") // 30000000 - row_number() OVER (PARTITION BY e.site, e.room ORDER BY e."start") AS run
    FROM every e LEFT JOIN seen s USING (site, room, "start") WHERE s.sighted IS NULL OR NOT s.sighted
)
SELECT site, room, min("start") AS first_start, max("start") + INTERVAL 60 SECOND AS last_end, count(*) AS windows, count(*) FILTER (WHERE empty) AS empty_windows
FROM blind GROUP BY site, room, run
"""

FIRMWARE_FAULT_RATES_SQL = f"""
WITH r AS (
    SELECT *, {_EVENT_TIME} AS event_time FROM (
        SELECT record_time, {_PARSED_FIELDS}, CASE WHEN json_type(j, '$.fw') = 'VARCHAR' THEN json_extract_string(j, '$.fw') END AS fw
        FROM (
            SELECT record_time, CASE WHEN try(json_type(txt)) = 'OBJECT' THEN txt::JSON END AS j FROM (
                SELECT timezone('UTC', "timestamp") AS record_time, try(decode(value)) AS txt FROM sensor_records
                UNION ALL SELECT timezone('UTC', file_mtime), value FROM reading_files
            )
        )
    )
), kept AS (
    SELECT * FROM r WHERE sensor_id IS NOT NULL AND event_time <= record_time + INTERVAL 1 HOUR
), versions AS (
    SELECT sensor_id, event_time, max(fw) AS firmware FROM kept WHERE fw IS NOT NULL GROUP BY 1, 2
), told AS (
    SELECT k.*, v.firmware, coalesce(temperature IN (-127, 85), false) AS error, coalesce(humidity < 0 OR humidity > 100, false) AS impossible,
           temperature IS NULL OR humidity IS NULL AS missing
    FROM kept k ASOF LEFT JOIN versions v ON k.sensor_id = v.sensor_id AND k.event_time >= v.event_time
)
SELECT firmware, count(DISTINCT sensor_id) AS sensors, count(*) AS readings, count_if(error) AS device_errors, count_if(impossible) AS impossible_humidity,
       count_if(missing) AS missing_metrics, count_if(error OR impossible OR missing) AS faulty, count_if(error OR impossible OR missing) / count(*) AS fault_share
FROM told GROUP BY firmware
"""
