"""Reference SQL for DuckDB, stating what the jobs that explain past alerts return.

Each constant is a complete query over views named after the landed tables. It takes the direct
way, such as averaging every window again for each of its sensors, where the Spark job doesn't.
"""

from __future__ import annotations

from bandwatch.plans.reference_sql import (
    DECODED_ALERTS_SQL,
    MATCHES_CTE,
    READINGS_CTE,
    ROUTED_CTE,
    RULES_CTE,
    windows_cte,
    with_ctes,
)

_MATCHES = (READINGS_CTE, windows_cte(60, 30), RULES_CTE, MATCHES_CTE)

SENSOR_ALERT_INFLUENCE_SQL = with_ctes(READINGS_CTE, windows_cte(60, 30), RULES_CTE, r"""
assigned AS (
  SELECT (CAST(floor(sec / 30.0) AS BIGINT) - i) * 30 AS ws, id, temperature, humidity
  FROM timed, range(2) g(i)
),
present AS (SELECT DISTINCT ws, id FROM assigned WHERE id IS NOT NULL),
others AS (
  SELECT p.ws, p.id, sum(a.temperature) AS st, count(a.temperature) AS nt,
         sum(a.humidity) AS sh, count(a.humidity) AS nh
  FROM present p LEFT JOIN assigned a ON a.ws = p.ws AND a.id IS DISTINCT FROM p.id
  GROUP BY p.ws, p.id
),
pairs AS (
  SELECT o.id, o.ws, w.avg_temp, w.avg_hum,
         CASE WHEN nt > 0 THEN CAST(sign(st) * ((abs(st) * 200 + nt) // (2 * nt)) AS DOUBLE) / 100 END AS rest_temp,
         CASE WHEN nh > 0 THEN CAST(sign(sh) * ((abs(sh) * 200 + nh) // (2 * nh)) AS DOUBLE) / 100 END AS rest_hum
  FROM others o JOIN windows w ON w.win_start = make_timestamp(o.ws * 1000000)
),
tested AS (
  SELECT p.id, p.ws,
         coalesce(avg_temp > temperature_min AND avg_temp < temperature_max, false)
           OR coalesce(avg_hum > humidity_min AND avg_hum < humidity_max, false) AS fires,
         coalesce(rest_temp > temperature_min AND rest_temp < temperature_max, false)
           OR coalesce(rest_hum > humidity_min AND rest_hum < humidity_max, false) AS fires_without
  FROM pairs p LEFT JOIN rules r ON true
)""") + """
SELECT id, count(DISTINCT ws) AS windows, count(*) FILTER (WHERE fires AND NOT fires_without) AS caused,
       count(*) FILTER (WHERE fires_without AND NOT fires) AS hidden
FROM tested GROUP BY id"""

LATE_READING_REPORT_SQL = with_ctes(READINGS_CTE, r"""
fronted AS (
  SELECT ingest_ts, event_time, max(event_time) OVER (
           ORDER BY ingest_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS front
  FROM readings WHERE event_time IS NOT NULL
),
judged AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, event_time, TIMESTAMP '2000-01-01') AS slide FROM fronted
)""") + """
SELECT CAST(date_trunc('hour', ingest_ts) AS TIMESTAMP) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE slide + INTERVAL 30 SECOND <= front - INTERVAL 10 SECOND
                        AND slide + INTERVAL 60 SECOND > front - INTERVAL 10 SECOND) AS late_one,
       count(*) FILTER (WHERE slide + INTERVAL 60 SECOND <= front - INTERVAL 10 SECOND) AS late_both,
       CAST(max(greatest(coalesce(epoch(front) - epoch(event_time), 0), 0)) AS BIGINT) AS max_lag
FROM judged GROUP BY 1"""

INCIDENTS_CTE = r"""
ranked AS (
  SELECT *, win_start - INTERVAL 30 SECOND * row_number() OVER (PARTITION BY rule_id ORDER BY win_start) AS run
  FROM matches
),
incidents AS (
  SELECT rule_id, min(win_start) AS started, max(win_end) AS ended, count(*) AS windows,
         min(avg_temp) AS min_temp, max(avg_temp) AS max_temp, min(avg_hum) AS min_hum,
         max(avg_hum) AS max_hum, any_value(code) AS code, any_value(message) AS message
  FROM ranked GROUP BY rule_id, run
)"""

ALERT_INCIDENTS_SQL = with_ctes(*_MATCHES, INCIDENTS_CTE) + """
SELECT * FROM incidents"""

ALERT_RECORDS_RECONCILIATION_SQL = with_ctes(*_MATCHES, ROUTED_CTE, f"""
published AS (
  SELECT DISTINCT topic, win_start, code, win_end, avg_temp, avg_hum, message
  FROM ({DECODED_ALERTS_SQL}) WHERE win_start IS NOT NULL
),
fresh AS (
  SELECT DISTINCT route AS topic, win_start, code, win_end, avg_temp, avg_hum, message FROM routed
),
missing AS (SELECT topic, win_start, code, count(*) AS n FROM (FROM fresh EXCEPT FROM published) GROUP BY ALL),
extra AS (SELECT topic, win_start, code, count(*) AS n FROM (FROM published EXCEPT FROM fresh) GROUP BY ALL),
differing AS (
  SELECT topic, win_start, code, sum(m) AS missing, sum(e) AS extra
  FROM (SELECT topic, win_start, code, n AS m, 0 AS e FROM missing
        UNION ALL SELECT topic, win_start, code, 0, n FROM extra) GROUP BY ALL
)""") + """
SELECT topic, win_start, code,
       CASE WHEN NOT EXISTS (FROM published p WHERE p.topic = d.topic AND p.win_start = d.win_start
                             AND p.code IS NOT DISTINCT FROM d.code) THEN 'missing'
            WHEN NOT EXISTS (FROM fresh f WHERE f.topic = d.topic AND f.win_start = d.win_start
                             AND f.code IS NOT DISTINCT FROM d.code) THEN 'extra'
            ELSE 'changed' END AS status,
       CAST(missing AS BIGINT) AS missing, CAST(extra AS BIGINT) AS extra
FROM differing d"""

RULE_CHANGE_BACKTEST_SQL = with_ctes(*_MATCHES, r"""
after_rules(id, metric, low, high) AS (
  VALUES (1, 'humidity', 0, 40), (2, 'humidity', 60, 100), (3, 'temperature', -30, 30), (4, 'temperature', 40, 100)
),
fired_after AS (
  SELECT DISTINCT r.id AS rule_id, w.win_start FROM windows w JOIN after_rules r
  ON CASE WHEN metric = 'humidity' THEN avg_hum ELSE avg_temp END > low
 AND CASE WHEN metric = 'humidity' THEN avg_hum ELSE avg_temp END < high
),
fired AS (
  SELECT coalesce(b.rule_id, a.rule_id) AS rule_id, b.rule_id IS NOT NULL AS before, a.rule_id IS NOT NULL AS after
  FROM (SELECT DISTINCT rule_id, win_start FROM matches) b FULL JOIN fired_after a USING (rule_id, win_start)
),
ids AS (SELECT id FROM rules UNION SELECT id FROM after_rules)""") + """
SELECT id AS rule_id, count(*) FILTER (WHERE before) AS before, count(*) FILTER (WHERE after) AS after,
       count(*) FILTER (WHERE after AND NOT before) AS gained, count(*) FILTER (WHERE before AND NOT after) AS lost
FROM ids LEFT JOIN fired ON rule_id = id GROUP BY id"""

SENSOR_OUTAGES_SQL = with_ctes(READINGS_CTE, r"""
ordered AS (
  SELECT id, event_time AS silent_from, lead(event_time) OVER (PARTITION BY id ORDER BY event_time) AS silent_until
  FROM readings WHERE event_time IS NOT NULL
),
stretches AS (
  SELECT *, CAST(epoch(coalesce(silent_until, (SELECT max(event_time) FROM readings))) - epoch(silent_from) AS BIGINT) AS seconds
  FROM ordered WHERE id IS NOT NULL
)""") + """
SELECT id, silent_from, silent_until, seconds FROM stretches WHERE seconds > 1800"""

INCIDENT_SENSORS_SQL = with_ctes(*_MATCHES, INCIDENTS_CTE, r"""
reported AS (
  SELECT i.rule_id, i.started, r.id, count(*) AS readings, sum(temperature) AS st, count(temperature) AS nt,
         sum(humidity) AS sh, count(humidity) AS nh
  FROM incidents i JOIN readings r ON r.event_time >= i.started AND r.event_time < i.ended
  WHERE r.id IS NOT NULL GROUP BY ALL
),
averaged AS (
  SELECT *, count(*) OVER (PARTITION BY rule_id, started) AS reporting,
         CASE WHEN nt > 0 THEN CAST(sign(st) * ((abs(st) * 200 + nt) // (2 * nt)) AS DOUBLE) / 100 END AS avg_temp,
         CASE WHEN nh > 0 THEN CAST(sign(sh) * ((abs(sh) * 200 + nh) // (2 * nh)) AS DOUBLE) / 100 END AS avg_hum
  FROM reported
)""") + """
SELECT a.rule_id, a.started, a.id, a.readings, a.avg_temp, a.avg_hum, a.reporting
FROM averaged a JOIN rules r ON r.id = a.rule_id
 AND ((a.avg_temp > r.temperature_min AND a.avg_temp < r.temperature_max)
   OR (a.avg_hum > r.humidity_min AND a.avg_hum < r.humidity_max))"""

THRESHOLD_SWEEP_SQL = with_ctes(READINGS_CTE, windows_cte(60, 30), r"""
measured AS (
  SELECT 'temperature' AS metric, win_start, avg_temp AS value FROM windows
  UNION ALL SELECT 'humidity', win_start, avg_hum FROM windows
),
followed AS (
  SELECT m.metric, m.value, p.value AS before
  FROM measured m LEFT JOIN measured p ON p.metric = m.metric AND p.win_start = m.win_start - INTERVAL 30 SECOND
),
bands AS (
  SELECT 'temperature' AS metric, CAST(l AS INTEGER) AS low, CAST(h AS INTEGER) AS high
  FROM range(-100, 101) a(l), range(-100, 101) b(h) WHERE l < h
  UNION ALL SELECT 'humidity', CAST(l AS INTEGER), CAST(h AS INTEGER) FROM range(0, 101) a(l), range(0, 101) b(h) WHERE l < h
)""") + """
SELECT b.metric, low, high, count(value) AS windows,
       count(value) FILTER (WHERE NOT coalesce(before > low AND before < high, false)) AS incidents
FROM bands b LEFT JOIN followed f ON f.metric = b.metric AND value > low AND value < high
GROUP BY b.metric, low, high"""

ALERT_DELIVERY_DELAYS_SQL = f"""
WITH decoded AS ({DECODED_ALERTS_SQL}),
delivered AS (
  SELECT d.topic, win_start, win_end, code, message, min(a.published) AS published, count(*) AS records
  FROM decoded d JOIN (SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS published
                       FROM alert_records) a USING (topic, "partition", "offset")
  WHERE win_end IS NOT NULL GROUP BY ALL
),
delayed AS (
  SELECT topic, date_trunc('hour', win_end) AS hour, records, (epoch_us(published) - epoch_us(win_end)) / 1e6 AS delay
  FROM delivered
),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY topic, hour ORDER BY delay) AS share FROM delayed)
SELECT topic, hour, count(*) AS alerts, CAST(sum(records) - count(*) AS BIGINT) AS repeats,
       min(delay) FILTER (WHERE share >= 0.5) AS median_delay, min(delay) FILTER (WHERE share >= 0.95) AS p95_delay,
       max(delay) AS max_delay
FROM ranked GROUP BY topic, hour"""

# Every load judges all readings landed so far again.
ALERT_CORRECTIONS_SQL = with_ctes(READINGS_CTE, RULES_CTE, r"""
hourly AS (SELECT *, CAST(date_trunc('hour', ingest_ts) AS TIMESTAMP) AS hour FROM readings),
loads AS (SELECT hour AS loaded, lag(hour) OVER (ORDER BY hour) AS previous FROM (SELECT DISTINCT hour FROM hourly)),
assigned AS (
  SELECT hour, (CAST(floor(epoch(event_time) / 30.0) AS BIGINT) - i) * 30 AS ws, temperature, humidity
  FROM hourly, range(2) g(i) WHERE event_time IS NOT NULL
),
landed AS (
  SELECT loaded, ws, sum(temperature) AS st, count(temperature) AS nt, sum(humidity) AS sh, count(humidity) AS nh
  FROM loads JOIN assigned ON hour <= loaded GROUP BY loaded, ws
),
states AS (
  SELECT loaded, make_timestamp(ws * 1000000) AS win_start,
         CASE WHEN nt > 0 THEN CAST(sign(st) * ((abs(st) * 200 + nt) // (2 * nt)) AS DOUBLE) / 100 END AS avg_temp,
         CASE WHEN nh > 0 THEN CAST(sign(sh) * ((abs(sh) * 200 + nh) // (2 * nh)) AS DOUBLE) / 100 END AS avg_hum
  FROM landed
),
alerts AS (
  SELECT s.*, r.id AS rule_id FROM states s JOIN rules r
    ON (avg_temp > temperature_min AND avg_temp < temperature_max)
    OR (avg_hum > humidity_min AND avg_hum < humidity_max)
),
before AS (SELECT l.loaded, a.* EXCLUDE (loaded) FROM alerts a JOIN loads l ON l.previous = a.loaded),
compared AS (
  SELECT loaded, win_start, rule_id,
         CASE WHEN b.rule_key IS NULL THEN 'raised' WHEN a.rule_key IS NULL THEN 'withdrawn'
              WHEN a.avg_temp IS DISTINCT FROM b.avg_temp OR a.avg_hum IS DISTINCT FROM b.avg_hum THEN 'revised' END AS action
  FROM (SELECT *, rule_id AS rule_key FROM alerts) a
  FULL JOIN (SELECT *, rule_id AS rule_key FROM before) b USING (loaded, win_start, rule_id)
)""") + """
SELECT loaded, win_start, rule_id, action, s.avg_temp, s.avg_hum, r.code, r.message
FROM compared JOIN states s USING (loaded, win_start) JOIN rules r ON r.id = rule_id WHERE action IS NOT NULL"""
