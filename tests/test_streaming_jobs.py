"""Streaming jobs drained over whole landed tables, against DuckDB reference SQL."""

import pytest

from bandwatch.plans import backfill, reference_sql, streams
from helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (streams.alert_stream, reference_sql.ALERT_STREAM_SQL),
    (streams.routed_alert_stream, reference_sql.ROUTED_ALERT_STREAM_SQL),
    (streams.temperature_alerts, reference_sql.TEMPERATURE_ALERTS_SQL),
    (streams.humidity_alerts, reference_sql.HUMIDITY_ALERTS_SQL),
    (streams.closed_windows, reference_sql.CLOSED_WINDOWS_SQL),
    (streams.alert_preview, reference_sql.ALERT_STREAM_SQL),
    (streams.alert_stream_continuous, reference_sql.ALERT_STREAM_SQL),
    (streams.alert_topics_roundtrip, reference_sql.ALERT_TOPICS_ROUNDTRIP_SQL),
    (streams.alert_feed, reference_sql.DECODED_ALERTS_SQL),
    (streams.reading_replay_stream, reference_sql.READING_REPLAY_SQL),
    (streams.live_readings_view, reference_sql.LIVE_READINGS_SQL),
    (streams.live_window_averages, reference_sql.WINDOW_AVERAGES_SQL),
    (backfill.alert_backfill_day, reference_sql.ALERT_BACKFILL_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference_sql(spark, data_root, job, sql):
    tables_dir = f"{data_root}/odd"
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(sql, tables_dir))
