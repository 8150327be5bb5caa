"""Batch jobs against independent DuckDB reference SQL over the landed tables."""

import pytest

from bandwatch.plans import backfill, reference_sql
from helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (backfill.decoded_readings, reference_sql.DECODED_READINGS_SQL),
    (backfill.rules_load, reference_sql.RULES_LOAD_SQL),
    (backfill.rules_validation, reference_sql.RULES_VALIDATION_SQL),
    (backfill.window_assignment, reference_sql.WINDOW_ASSIGNMENT_SQL),
    (backfill.window_averages_minute, reference_sql.WINDOW_AVERAGES_SQL),
    (backfill.window_averages_hourly, reference_sql.WINDOW_AVERAGES_HOURLY_SQL),
    (backfill.rule_matches, reference_sql.RULE_MATCHES_SQL),
    (backfill.alert_backfill, reference_sql.ALERT_BACKFILL_SQL),
    (backfill.alerts_hourly_windows, reference_sql.ALERTS_HOURLY_WINDOWS_SQL),
    (backfill.routed_alert_backfill, reference_sql.ROUTED_ALERT_BACKFILL_SQL),
    (backfill.alert_code_counts_job, reference_sql.ALERT_CODE_COUNTS_SQL),
    (backfill.record_quality_report, reference_sql.RECORD_QUALITY_REPORT_SQL),
    (backfill.bad_record_quarantine, reference_sql.BAD_RECORD_QUARANTINE_SQL),
    (backfill.decoded_alerts, reference_sql.DECODED_ALERTS_SQL),
    (backfill.reading_replay, reference_sql.READING_REPLAY_SQL),
    (backfill.encoded_alerts, reference_sql.ENCODED_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(sql, tables_dir))
