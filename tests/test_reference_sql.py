"""Each batch job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rotorcast.plans import history, maintenance, messages, models
from rotorcast.plans.reference import reference_sql
from tests.compare import assert_same, duck

JOBS = {
    "prediction_validation": maintenance.prediction_validation,
    "time_to_failure": maintenance.time_to_failure,
    "debounce_alerts": maintenance.debounce_alerts,
    "motor_status": maintenance.motor_status,
    "maintenance_events": maintenance.maintenance_events,
    "alert_json": maintenance.alert_json_bodies,
    "alert_counts_by_day": maintenance.alert_counts_by_day,
    "motors_needing_maintenance": maintenance.motors_needing_maintenance,
    "alert_lead_time": maintenance.alert_lead_time,
    "fault_episodes": maintenance.fault_episodes,
    "resume_alerts_from_snapshot": maintenance.resume_alerts_from_snapshot,
    "updated_motor_state": maintenance.updated_motor_state,
    "telemetry_readings_wide": history.telemetry_readings_wide,
    "latest_reading_per_motor": history.latest_reading_per_motor,
    "telemetry_daily_stats": history.telemetry_daily_stats,
    "reading_gaps": history.reading_gaps,
    "forest_summary": history.forest_summary,
    "telemetry_metric_coverage": history.telemetry_metric_coverage,
    "hourly_sensor_curves": history.hourly_sensor_curves,
    "score_stored_readings": history.score_stored_readings,
    "duplicate_messages": messages.duplicate_messages,
    "parse_training_rows": models.parse_training_rows,
    "training_parse_errors": models.training_parse_errors,
    "formula_features": models.formula_features,
    "index_labels": models.index_labels,
}


def test_day_buckets_ignore_session_time_zone(spark, tables):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for name in ["alert_counts_by_day", "telemetry_daily_stats", "telemetry_metric_coverage"]:
            assert_same(JOBS[name](spark, tables), duck(tables), reference_sql(name))
        hours = messages.approx_distinct_motors_per_hour(spark, tables).collect()
        assert all(r.hour.minute == 0 and r.hour.second == 0 for r in hours)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
