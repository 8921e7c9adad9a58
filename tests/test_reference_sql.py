"""Every job that SQL can state, compared row for row with its reference SQL in DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from bandwatch.plans import alert_queries as aq
from bandwatch.plans import device_queries as dq
from bandwatch.plans import record_queries as rq
from bandwatch.plans import reference_sql as ref
from bandwatch.plans import sensor_queries as sq
from bandwatch.plans import stream_queries as stq
from bandwatch.plans import upsert_queries as uq
from compare import assert_same_rows

ALERT_COLUMNS = ["start", "end", "t_avg", "h_avg", "code", "message"]

CASES = [
    (aq.threshold_alerts, ref.THRESHOLD_ALERTS_SQL, None),
    (aq.sensor_alerts, ref.THRESHOLD_ALERTS_SQL, ALERT_COLUMNS),
    (aq.alert_json, ref.THRESHOLD_ALERTS_SQL, ALERT_COLUMNS),
    (aq.alert_emission_time, ref.THRESHOLD_ALERTS_SQL, ALERT_COLUMNS),
    (aq.file_sensor_alerts, ref.FILE_SENSOR_ALERTS_SQL, None),
    (aq.all_sources_alerts, ref.ALL_SOURCES_ALERTS_SQL, None),
    (aq.per_sensor_window_means, ref.PER_SENSOR_WINDOW_MEANS_SQL, None),
    (aq.per_sensor_alerts, ref.PER_SENSOR_ALERTS_SQL, None),
    (aq.tumbling_minute_means, ref.TUMBLING_MINUTE_MEANS_SQL, None),
    (aq.daily_alert_counts, ref.DAILY_ALERT_COUNTS_SQL, None),
    (aq.window_coverage, ref.WINDOW_COVERAGE_SQL, None),
    (aq.sliding_window_assign, ref.SLIDING_WINDOW_ASSIGN_SQL, None),
    (aq.window_means, ref.WINDOW_MEANS_SQL, None),
    (aq.rule_bands, ref.RULE_BANDS_SQL, None),
    (aq.rule_validation_report, ref.RULE_VALIDATION_REPORT_SQL, None),
    (aq.window_rule_pairs, ref.WINDOW_RULE_PAIRS_SQL, None),
    (aq.complete_window_rule_pairs, ref.COMPLETE_WINDOW_RULE_PAIRS_SQL, None),
    (aq.temperature_band_alerts, ref.TEMPERATURE_BAND_ALERTS_SQL, None),
    (aq.humidity_band_alerts, ref.HUMIDITY_BAND_ALERTS_SQL, None),
    (aq.band_threshold_sweep, ref.BAND_THRESHOLD_SWEEP_SQL, None),
    (dq.single_sensor_alerts, ref.SINGLE_SENSOR_ALERTS_SQL, None),
    (dq.room_blind_periods, ref.ROOM_BLIND_PERIODS_SQL, None),
    (dq.firmware_fault_rates, ref.FIRMWARE_FAULT_RATES_SQL, None),
    (sq.hourly_sensor_rollup, ref.HOURLY_SENSOR_ROLLUP_SQL, None),
    (sq.alert_episodes, ref.ALERT_EPISODES_SQL, None),
    (sq.sensor_sessions, ref.SENSOR_SESSIONS_SQL, None),
    (sq.silent_sensor_gaps, ref.SILENT_SENSOR_GAPS_SQL, None),
    (sq.sensor_inventory, ref.SENSOR_INVENTORY_SQL, None),
    (sq.top_hot_sensors_daily, ref.TOP_HOT_SENSORS_DAILY_SQL, None),
    (sq.sensor_temperature_outliers, ref.SENSOR_TEMPERATURE_OUTLIERS_SQL, None),
    (sq.moving_average_per_sensor, ref.MOVING_AVERAGE_PER_SENSOR_SQL, None),
    (sq.rapid_change_readings, ref.RAPID_CHANGE_READINGS_SQL, None),
    (sq.heavy_hitter_sensors, ref.HEAVY_HITTER_SENSORS_SQL, None),
    (rq.records_decode, ref.RECORDS_DECODE_SQL, None),
    (rq.payload_parse, ref.PAYLOAD_PARSE_SQL, None),
    (rq.readings_flatten, ref.READINGS_FLATTEN_SQL, None),
    (rq.event_time_convert, ref.EVENT_TIME_CONVERT_SQL, None),
    (rq.payload_quarantine, ref.PAYLOAD_QUARANTINE_SQL, None),
    (rq.payload_quality_daily, ref.PAYLOAD_QUALITY_DAILY_SQL, None),
    (rq.payload_field_census, ref.PAYLOAD_FIELD_CENSUS_SQL, None),
    (rq.device_fault_daily, ref.DEVICE_FAULT_DAILY_SQL, None),
    (sq.sensor_battery_report, ref.SENSOR_BATTERY_REPORT_SQL, None),
    (aq.room_window_alerts, ref.ROOM_WINDOW_ALERTS_SQL, None),
    (stq.records_dedup_stream, ref.RECORDS_DEDUP_STREAM_SQL, None),
    (rq.sensor_id_conflicts, ref.SENSOR_ID_CONFLICTS_SQL, None),
    (rq.readings_dedup, ref.READINGS_DEDUP_SQL, None),
    (rq.deduped_sensor_alerts, ref.DEDUPED_SENSOR_ALERTS_SQL, None),
    (rq.duplicate_records_daily, ref.DUPLICATE_RECORDS_DAILY_SQL, None),
    (rq.implausible_time_readings, ref.IMPLAUSIBLE_TIME_READINGS_SQL, None),
    (rq.arrival_delay_by_sensor, ref.ARRIVAL_DELAY_BY_SENSOR_SQL, None),
    (rq.file_landing_lag, ref.FILE_LANDING_LAG_SQL, None),
    (rq.landed_file_dedup, ref.LANDED_FILE_DEDUP_SQL, None),
    (uq.sensor_latest_upsert, ref.SENSOR_LATEST_UPSERT_SQL, None),
    (uq.readings_table_merge, ref.READINGS_TABLE_MERGE_SQL, None),
    (uq.alert_history_upsert, ref.ALERT_HISTORY_UPSERT_SQL, None),
    (stq.sensor_alerts_drain, ref.SENSOR_ALERTS_DRAIN_SQL, ALERT_COLUMNS),
    (stq.sensor_alerts_topic_stream, ref.SENSOR_ALERTS_DRAIN_SQL, ALERT_COLUMNS),
    (stq.closed_window_means, ref.CLOSED_WINDOW_MEANS_SQL, None),
    (stq.records_land, ref.RECORDS_LAND_SQL, None),
    (stq.per_sensor_alerts_stream, ref.PER_SENSOR_ALERTS_STREAM_SQL, None),
    (stq.hourly_rollup_stream, ref.HOURLY_ROLLUP_STREAM_SQL, None),
    (stq.time_guarded_alerts_stream, ref.TIME_GUARDED_ALERTS_STREAM_SQL, None),
    (stq.sensor_latest_stream_upsert, ref.SENSOR_LATEST_UPSERT_SQL, None),
    (stq.landed_readings_topic_stream, ref.LANDED_READINGS_TOPIC_SQL, ["sensor_id", "timestamp", "temperature", "humidity"]),
    (dq.device_registry_audit, ref.DEVICE_REGISTRY_AUDIT_SQL, None),
    (dq.fleet_room_alerts, ref.FLEET_ROOM_ALERTS_SQL, None),
    (dq.low_battery_sensors, ref.LOW_BATTERY_SENSORS_SQL, None),
    (dq.sensor_calibration_drift, ref.SENSOR_CALIBRATION_DRIFT_SQL, None),
    (aq.alert_delivery_latency, ref.ALERT_DELIVERY_LATENCY_SQL, None),
    (aq.late_alert_corrections, ref.LATE_ALERT_CORRECTIONS_SQL, None),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql, columns):
    from conftest import data_dir

    folder = data_dir(tables)
    assert_same_rows(job(spark, folder), sql, folder, columns=columns)
