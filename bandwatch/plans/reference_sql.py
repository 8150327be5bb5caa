"""Reference SQL for DuckDB, stating what the batch jobs return.

Each constant is a complete query over views named after the landed tables (sensor_records,
alert_rules, alert_records) and is used to check the Spark jobs on small tables. The SQL is
written independently of the Spark operators, with plain relational steps.
"""

from __future__ import annotations

# Distinct sensor records decoded into typed readings.
READINGS_CTE = r"""
records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key,
         try(decode(value)) AS v, value IS NULL AS value_null, "timestamp" AS ingest_ts
  FROM sensor_records
),
valid AS (
  SELECT * REPLACE (CASE WHEN json_valid(v) THEN v END AS v) FROM records
),
parsed AS (
  SELECT * REPLACE (CASE WHEN json_type(v) = 'OBJECT' THEN v END AS v),
         coalesce(json_type(v) = 'OBJECT', false) AS is_object
  FROM valid
),
fields AS (
  SELECT topic, "partition", "offset", key, value_null, is_object, ingest_ts,
         TRY_CAST(NULLIF(regexp_extract(try(decode(key)),
                  '^\s*"?\s*([+-]?[0-9]+)\s*"?\s*$', 1), '') AS INTEGER) AS id,
         CASE WHEN is_object AND json_type(v, '$.temperature') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(v, '$.temperature') AS INTEGER) END AS temperature,
         CASE WHEN is_object AND json_type(v, '$.humidity') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(v, '$.humidity') AS INTEGER) END AS humidity,
         CASE WHEN NOT is_object THEN NULL
              WHEN json_type(v, '$.event_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(v, '$.event_time') AS DOUBLE)
              WHEN json_type(v, '$.event_time') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(v, '$.event_time'),
                   '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(json_extract_string(v, '$.event_time')) AS DOUBLE) END AS secs
  FROM parsed
),
readings AS (
  SELECT topic, "partition", "offset", id, temperature, humidity,
         CASE WHEN secs BETWEEN -62135596800 AND 253402300799
              THEN make_timestamp(CAST(trunc(secs) AS BIGINT) * 1000000) END AS event_time,
         value_null, is_object, key, ingest_ts
  FROM fields
)"""

RULES_CTE = r"""
rules AS (
  SELECT id,
         NULLIF(CASE WHEN regexp_full_match(trim(humidity_min), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(humidity_min) AS INTEGER) END, -999) AS humidity_min,
         NULLIF(CASE WHEN regexp_full_match(trim(humidity_max), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(humidity_max) AS INTEGER) END, -999) AS humidity_max,
         NULLIF(CASE WHEN regexp_full_match(trim(temperature_min), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(temperature_min) AS INTEGER) END, -999) AS temperature_min,
         NULLIF(CASE WHEN regexp_full_match(trim(temperature_max), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(temperature_max) AS INTEGER) END, -999) AS temperature_max,
         code, message
  FROM alert_rules
)"""


def windows_cte(length_s: int, slide_s: int) -> str:
    per = length_s // slide_s
    return f"""
timed AS (
  SELECT *, CAST(epoch(event_time) AS BIGINT) AS sec FROM readings WHERE event_time IS NOT NULL
),
sums AS (
  SELECT (CAST(floor(sec / {slide_s}.0) AS BIGINT) - i) * {slide_s} AS ws,
         sum(temperature) AS st, count(temperature) AS nt,
         sum(humidity) AS sh, count(humidity) AS nh
  FROM timed, range({per}) g(i)
  GROUP BY 1
),
windows AS (
  SELECT make_timestamp(ws * 1000000) AS win_start,
         make_timestamp((ws + {length_s}) * 1000000) AS win_end,
         CASE WHEN nt > 0 THEN CAST(sign(st) * ((abs(st) * 200 + nt) // (2 * nt)) AS DOUBLE) / 100 END AS avg_temp,
         CASE WHEN nh > 0 THEN CAST(sign(sh) * ((abs(sh) * 200 + nh) // (2 * nh)) AS DOUBLE) / 100 END AS avg_hum
  FROM sums
)"""


MATCHES_CTE = r"""
matches AS (
  SELECT w.*, r.id AS rule_id, r.code, r.message,
         coalesce(w.avg_temp > r.temperature_min AND w.avg_temp < r.temperature_max, false) AS temp_match,
         coalesce(w.avg_hum > r.humidity_min AND w.avg_hum < r.humidity_max, false) AS hum_match
  FROM windows w JOIN rules r
    ON (w.avg_temp > r.temperature_min AND w.avg_temp < r.temperature_max)
    OR (w.avg_hum > r.humidity_min AND w.avg_hum < r.humidity_max)
)"""

ROUTED_CTE = r"""
routed AS (
  SELECT 'output_alerts' AS route, win_start, win_end, avg_temp, avg_hum, code, message FROM matches
  UNION ALL
  SELECT 'temperature_alerts', win_start, win_end, avg_temp, avg_hum, code, message FROM matches WHERE temp_match
  UNION ALL
  SELECT 'humidity_alerts', win_start, win_end, avg_temp, avg_hum, code, message FROM matches WHERE hum_match
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


DECODED_READINGS_SQL = with_ctes(READINGS_CTE) + """
SELECT topic, "partition", "offset", id, temperature, humidity, event_time FROM readings"""

RULES_LOAD_SQL = with_ctes(RULES_CTE) + """
SELECT id, humidity_min, humidity_max, temperature_min, temperature_max, code, message FROM rules"""

RULES_VALIDATION_SQL = with_ctes(RULES_CTE) + """
SELECT id, code, message,
       coalesce(temperature_min < temperature_max, false) AS temperature_band,
       coalesce(humidity_min < humidity_max, false) AS humidity_band,
       coalesce(temperature_min < temperature_max, false)
         OR coalesce(humidity_min < humidity_max, false) AS can_fire
FROM rules"""

WINDOW_ASSIGNMENT_SQL = with_ctes(READINGS_CTE) + """
SELECT topic, "partition", "offset",
       make_timestamp(((CAST(floor(epoch(event_time) / 30) AS BIGINT) - i) * 30) * 1000000) AS win_start,
       make_timestamp(((CAST(floor(epoch(event_time) / 30) AS BIGINT) - i) * 30 + 60) * 1000000) AS win_end
FROM readings, range(2) g(i)
WHERE event_time IS NOT NULL"""

WINDOW_AVERAGES_SQL = with_ctes(READINGS_CTE, windows_cte(60, 30)) + """
SELECT win_start, win_end, avg_temp, avg_hum FROM windows"""

WINDOW_AVERAGES_HOURLY_SQL = with_ctes(READINGS_CTE, windows_cte(3600, 1800)) + """
SELECT win_start, win_end, avg_temp, avg_hum FROM windows"""

RULE_MATCHES_SQL = with_ctes(READINGS_CTE, windows_cte(60, 30), RULES_CTE, MATCHES_CTE) + """
SELECT win_start, rule_id, temp_match, hum_match, code FROM matches"""

ALERT_BACKFILL_SQL = with_ctes(READINGS_CTE, windows_cte(60, 30), RULES_CTE, MATCHES_CTE) + """
SELECT win_start, win_end, avg_temp, avg_hum, code, message FROM matches"""

ALERTS_HOURLY_WINDOWS_SQL = with_ctes(READINGS_CTE, windows_cte(3600, 1800), RULES_CTE, MATCHES_CTE) + """
SELECT win_start, win_end, avg_temp, avg_hum, code, message FROM matches"""

ROUTED_ALERT_BACKFILL_SQL = with_ctes(
    READINGS_CTE, windows_cte(60, 30), RULES_CTE, MATCHES_CTE, ROUTED_CTE) + """
SELECT route, win_start, win_end, avg_temp, avg_hum, code, message FROM routed"""

ALERT_CODE_COUNTS_SQL = with_ctes(
    READINGS_CTE, windows_cte(60, 30), RULES_CTE, MATCHES_CTE, ROUTED_CTE) + """
SELECT route, code, count(*) AS alerts, count(DISTINCT win_start) AS windows
FROM routed GROUP BY route, code"""

# Windows closed by a 10 s watermark once the whole table is read as one micro-batch.
_CLOSED = """
WHERE win_end <= (SELECT max(event_time) FROM readings) - INTERVAL 10 SECOND"""

ALERT_STREAM_SQL = ALERT_BACKFILL_SQL + _CLOSED

ROUTED_ALERT_STREAM_SQL = ROUTED_ALERT_BACKFILL_SQL + _CLOSED

TEMPERATURE_ALERTS_SQL = with_ctes(READINGS_CTE, windows_cte(60, 30), RULES_CTE, MATCHES_CTE) + """
SELECT win_start, win_end, avg_temp, avg_hum, code, message FROM matches""" + _CLOSED + " AND temp_match"

HUMIDITY_ALERTS_SQL = with_ctes(READINGS_CTE, windows_cte(60, 30), RULES_CTE, MATCHES_CTE) + """
SELECT win_start, win_end, avg_temp, avg_hum, code, message FROM matches""" + _CLOSED + " AND hum_match"

# Republished readings have a sensor id and an event time; the others drop out.
ALERT_TOPICS_ROUNDTRIP_SQL = with_ctes(
    READINGS_CTE.replace("readings AS (", "all_readings AS ("),
    "readings AS (SELECT * FROM all_readings WHERE id IS NOT NULL AND event_time IS NOT NULL)",
    windows_cte(60, 30), RULES_CTE, MATCHES_CTE, ROUTED_CTE) + """
SELECT route AS topic, win_start, win_end, avg_temp, avg_hum, code, message FROM routed""" + _CLOSED

CLOSED_WINDOWS_SQL = WINDOW_AVERAGES_SQL + _CLOSED

ALERT_BACKFILL_DAY_SQL = ALERT_BACKFILL_SQL + """
WHERE win_start >= TIMESTAMP '2025-03-04 00:00:00' AND win_end <= TIMESTAMP '2025-03-05 00:00:00'"""

RECORD_QUALITY_REPORT_SQL = r"""
WITH copies AS (
  SELECT topic, "partition", "offset", count(*) AS n FROM sensor_records GROUP BY ALL
),""" + READINGS_CTE.strip() + r"""
SELECT r.topic, r."partition", sum(c.n) AS rows, count(*) AS records,
       count(*) FILTER (WHERE value_null) AS null_value,
       count(*) FILTER (WHERE NOT value_null AND NOT is_object) AS unparsed,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE humidity IS NULL) AS null_humidity,
       count(*) FILTER (WHERE event_time IS NULL) AS null_event_time
FROM readings r JOIN copies c USING (topic, "partition", "offset")
GROUP BY r.topic, r."partition"
"""

BAD_RECORD_QUARANTINE_SQL = with_ctes(READINGS_CTE) + r"""
SELECT r.topic, r."partition", r."offset", r.key, s.value,
       CASE WHEN value_null THEN 'null_value' WHEN NOT is_object THEN 'malformed'
            ELSE 'bad_time' END AS reason
FROM readings r
JOIN (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
      FROM sensor_records) s USING (topic, "partition", "offset")
WHERE event_time IS NULL"""

_ALERT_TS = r"""CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.{f}')),
  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?')
  AND json_type(v, '$.{f}') = 'VARCHAR'
  THEN CAST(CAST(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.{f}')), '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$')
                      THEN trim(json_extract_string(v, '$.{f}'))
                      ELSE trim(json_extract_string(v, '$.{f}')) || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END"""

DECODED_ALERTS_SQL = r"""
WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key,
         try(decode(value)) AS raw
  FROM alert_records
), valid AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v0 FROM records
), parsed AS (
  SELECT *, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM valid
)
SELECT topic, "partition", "offset", NULLIF(try(decode(key)), '') AS key_text,
       """ + _ALERT_TS.format(f="win_start") + """ AS win_start,
       """ + _ALERT_TS.format(f="win_end") + r""" AS win_end,
       CASE WHEN json_type(v, '$.avg_temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(v, '$.avg_temp') AS DOUBLE) END AS avg_temp,
       CASE WHEN json_type(v, '$.avg_hum') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(v, '$.avg_hum') AS DOUBLE) END AS avg_hum,
       CASE WHEN json_type(v, '$.code') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(v, '$.code') AS INTEGER) END AS code,
       CASE WHEN json_type(v, '$.message') = 'VARCHAR' THEN json_extract_string(v, '$.message') END AS message
FROM parsed"""

READING_REPLAY_SQL = with_ctes(READINGS_CTE) + r"""
SELECT 'building_sensors' AS topic, encode('"' || CAST(id AS VARCHAR) || '"') AS key,
       '{"id":"' || CAST(id AS VARCHAR) || '"'
       || CASE WHEN temperature IS NULL THEN '' ELSE ',"temperature":' || CAST(temperature AS VARCHAR) END
       || CASE WHEN humidity IS NULL THEN '' ELSE ',"humidity":' || CAST(humidity AS VARCHAR) END
       || ',"event_time":' || CAST(CAST(epoch(event_time) AS BIGINT) AS VARCHAR) || '.000000}' AS value
FROM readings WHERE id IS NOT NULL AND event_time IS NOT NULL"""

LIVE_READINGS_SQL = with_ctes(READINGS_CTE) + """
SELECT id, temperature, humidity, event_time FROM readings"""

# Routed alerts as JSON text: fields in publishing order, NULL fields left out.
ENCODED_ALERTS_SQL = with_ctes(
    READINGS_CTE, windows_cte(60, 30), RULES_CTE, MATCHES_CTE, ROUTED_CTE) + r"""
SELECT route AS topic, CAST(NULL AS BLOB) AS key,
       '{' || concat_ws(',',
         '"win_start":"' || strftime(win_start, '%Y-%m-%dT%H:%M:%S.%gZ') || '"',
         '"win_end":"' || strftime(win_end, '%Y-%m-%dT%H:%M:%S.%gZ') || '"',
         '"avg_temp":' || CAST(avg_temp AS VARCHAR),
         '"avg_hum":' || CAST(avg_hum AS VARCHAR),
         '"code":' || CAST(code AS VARCHAR),
         '"message":' || CAST(to_json(message) AS VARCHAR)) || '}' AS value
FROM routed"""
