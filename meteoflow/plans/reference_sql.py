"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the landed tables registered as views under their names
and returns the same columns as the query of the same name.  Tests compare
the Spark queries with these.
"""

from __future__ import annotations

from meteoflow import rules

# Each landed message once.
MESSAGE_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM messages
"""

# Micro-batches with fewer rows than the registry has stations.
RECORD_COUNT_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM messages),
     b AS (SELECT CAST(floor(epoch_us("timestamp") / 30000000) AS BIGINT) AS batch_id, count(*) AS n
           FROM m GROUP BY 1),
     s AS (SELECT count(*) AS expected FROM stations)
SELECT batch_id, n, 'Record Count' AS "check", 'critical' AS severity,
       printf('Batch %d: Only %d/%d cities received', batch_id, n, expected) AS message
FROM b, s WHERE n < expected
"""

# One provider request per registry chunk.
REQUEST_PLAN_SQL = f"""
SELECT chunk, CAST(count(*) AS INTEGER) AS station_count,
       CASE WHEN count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) = 0
            THEN string_agg(CAST(latitude AS VARCHAR), ',' ORDER BY ordinal) END AS latitude,
       CASE WHEN count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) = 0
            THEN string_agg(CAST(longitude AS VARCHAR), ',' ORDER BY ordinal) END AS longitude,
       '{rules.REQUEST_VARIABLES}' AS current, '{rules.REQUEST_TIMEZONE}' AS timezone
FROM stations GROUP BY chunk
"""


def _double(field: str) -> str:
    value = f"CAST(json_extract(jt, '$.{field}') AS DOUBLE)"
    return (f"CASE WHEN json_type(jt, '$.{field}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"AND NOT isnan({value}) AND NOT isinf({value}) THEN {value} END AS {field}")


def _text(field: str) -> str:
    return (f"CASE WHEN json_type(jt, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(jt, '$.{field}') END AS {field}")


# Decoded messages: one row per distinct message, fields typed by the JSON value type.
DECODED_CTE = f"""
m AS (SELECT DISTINCT "partition", "offset", "timestamp" AS arrival, decode(value) AS txt FROM messages),
j AS (SELECT "partition", "offset", arrival,
             CAST(floor(epoch_us(arrival) / 30000000) AS BIGINT) AS batch_id,
             CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS jt
      FROM m),
decoded AS (
  SELECT "partition", "offset", arrival, batch_id, jt IS NULL AS malformed,
         {_text("city")}, {_text("country")}, {_double("latitude")}, {_double("longitude")}, {_text("timestamp")},
         {_double("temperature_c")}, {_double("humidity_pct")}, {_double("apparent_temperature_c")},
         {_double("precipitation_mm")}, {_double("wind_speed_kmh")}, {_double("wind_gusts_kmh")},
         CASE WHEN json_type(jt, '$.weather_code') IN ('UBIGINT', 'BIGINT')
                   AND CAST(json_extract(jt, '$.weather_code') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract(jt, '$.weather_code') AS INTEGER) END AS weather_code,
         {_double("pressure_hpa")}
  FROM j),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
                 THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN timestamp
                                    ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS event_time
  FROM decoded)
"""

DECODE_SQL = f"""
WITH {DECODED_CTE}
SELECT "partition", "offset", arrival, batch_id, malformed, city, country, latitude, longitude, timestamp,
       temperature_c, humidity_pct, apparent_temperature_c, precipitation_mm, wind_speed_kmh, wind_gusts_kmh,
       weather_code, pressure_hpa
FROM decoded
"""

EVENT_TIME_SQL = f"""
WITH {DECODED_CTE}
SELECT "partition", "offset", timestamp, event_time FROM timed
"""

LATE_ARRIVALS_SQL = f"""
WITH {DECODED_CTE}
SELECT "partition", "offset", city, event_time, arrival,
       (epoch_us(arrival) - epoch_us(event_time)) / 60000000.0 AS delay_minutes
FROM timed
WHERE event_time IS NOT NULL AND epoch_us(arrival) - epoch_us(event_time) > 600000000
"""

_CODES = ", ".join(f"({k}, '{v}')" for k, v in rules.WEATHER_CODES.items())

CODE_DESCRIPTION_SQL = f"""
WITH {DECODED_CTE}, codes(code, description) AS (VALUES {_CODES})
SELECT "partition", "offset", weather_code, coalesce(c.description, 'Unknown') AS weather_description
FROM decoded LEFT JOIN codes c ON c.code = decoded.weather_code
"""

_LEVEL = """
CASE WHEN temperature_c > 45 OR temperature_c < -30 OR wind_speed_kmh > 100 OR weather_code IN (96, 99) THEN 'severe'
     WHEN temperature_c > 40 OR temperature_c < -20 OR wind_speed_kmh > 70 OR precipitation_mm > 10
          OR weather_code = 95 THEN 'warning'
     WHEN temperature_c > 35 OR temperature_c < -10 OR wind_speed_kmh > 50 OR precipitation_mm > 5
          OR weather_code IN (65, 67, 75, 82, 86) THEN 'advisory'
     ELSE 'normal' END"""

ALERT_LEVEL_SQL = f"""
WITH {DECODED_CTE}
SELECT "partition", "offset", {_LEVEL} AS alert_level FROM decoded
"""


def _message_sql(legacy: bool) -> str:
    precip = ("CASE WHEN precipitation_mm IS NOT NULL AND wind_speed_kmh > 50 "
              "THEN 'Heavy precipitation ' || printf('%.1f', precipitation_mm) || '°C' END, "
              "CASE WHEN precipitation_mm > 5 THEN 'Heavy preciptation ' || printf('%.1f', precipitation_mm) || ' mm' END"
              if legacy else
              "CASE WHEN precipitation_mm > 5 THEN 'Heavy precipitation ' || printf('%.1f', precipitation_mm) || ' mm' END")
    return f"""
WITH {DECODED_CTE}, codes(code, description) AS (VALUES {_CODES}),
g AS (SELECT d.*, {_LEVEL} AS lvl, coalesce(c.description, 'Unknown') AS descr
      FROM decoded d LEFT JOIN codes c ON c.code = d.weather_code)
SELECT "partition", "offset",
       concat_ws(' | ', coalesce(city, 'Unknown') || ': ' || upper(lvl) || ' - ' || descr,
                 CASE WHEN temperature_c > 35 THEN 'Extreme heat ' || printf('%.1f', temperature_c) || '°C'
                      WHEN temperature_c < -10 THEN 'Extreme cold ' || printf('%.1f', temperature_c) || '°C' END,
                 CASE WHEN wind_speed_kmh > 50 THEN 'High winds ' || printf('%.1f', wind_speed_kmh) || ' km/h' END,
                 {precip}) AS alert_message
FROM g
"""


ALERT_MESSAGE_SQL = _message_sql(False)
ALERT_MESSAGE_LEGACY_SQL = _message_sql(True)

READING_FORMAT_SQL = f"""
WITH {DECODED_CTE}
SELECT "partition", "offset",
       coalesce(printf('%.1f', temperature_c) || '°C', '—') AS temperature_text,
       coalesce(printf('%.1f', apparent_temperature_c) || '°C', '—') AS apparent_text,
       coalesce(printf('%.1f', wind_speed_kmh) || ' km/h', '—') AS wind_text,
       coalesce(printf('%.1f', precipitation_mm) || ' mm', '—') AS precipitation_text,
       coalesce(printf('%.0f', humidity_pct) || '%', '—') AS humidity_text
FROM decoded
"""

_NULL_FIELDS = ", ".join(f"({i}, '{f}')" for i, f in enumerate(rules.NULL_CHECKED_FIELDS, start=1))

NULL_FIELDS_SQL = f"""
WITH {DECODED_CTE}, f(field_no, field) AS (VALUES {_NULL_FIELDS}),
u AS (UNPIVOT (SELECT "partition", "offset", batch_id, city,
                      temperature_c IS NULL AS temperature_c, wind_speed_kmh IS NULL AS wind_speed_kmh,
                      weather_code IS NULL AS weather_code, humidity_pct IS NULL AS humidity_pct,
                      apparent_temperature_c IS NULL AS apparent_temperature_c FROM decoded)
      ON temperature_c, wind_speed_kmh, weather_code, humidity_pct, apparent_temperature_c
      INTO NAME field VALUE missing)
SELECT batch_id, "partition", "offset", f.field_no, u.field, 'Null Fields' AS "check", 'warning' AS severity,
       'NULL ' || u.field || ' for ' || coalesce(city, 'Unknown') || ' in batch ' || batch_id AS message
FROM u JOIN f ON f.field = u.field WHERE missing
"""

DUPLICATES_SQL = f"""
WITH {DECODED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id, city ORDER BY arrival, "partition", "offset") AS rn
      FROM decoded)
SELECT batch_id, "partition", "offset", city, 'Duplicates' AS "check", 'warning' AS severity,
       'Duplicate city ' || coalesce(city, 'Unknown') || ' in batch ' || batch_id AS message
FROM r WHERE rn > 1
"""

TEMPERATURE_RANGE_SQL = f"""
WITH {DECODED_CTE}
SELECT batch_id, "partition", "offset", 'Temperature Anomaly' AS "check", 'warning' AS severity,
       coalesce(city, 'Unknown') || ' has anomalous temperature: ' || CAST(temperature_c AS VARCHAR)
       || '°C (expected -10–55°C)' AS message
FROM decoded WHERE temperature_c < -10 OR temperature_c > 55
"""

# Enriched readings without local time: city set, event time, grade.
GRADED_CTE = DECODED_CTE + f""",
graded AS (SELECT *, {_LEVEL} AS alert_level FROM timed WHERE city IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city
                                 ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS rn FROM graded)
           WHERE rn = 1)
"""

DQ_ISSUES_SQL = f"""
WITH {DECODED_CTE}, n AS (SELECT count(*) AS expected FROM stations),
b AS (SELECT batch_id, count(*) AS c FROM decoded GROUP BY batch_id),
f(field_no, field) AS (VALUES {_NULL_FIELDS}),
u AS (UNPIVOT (SELECT "partition", "offset", batch_id, city,
                      temperature_c IS NULL AS temperature_c, wind_speed_kmh IS NULL AS wind_speed_kmh,
                      weather_code IS NULL AS weather_code, humidity_pct IS NULL AS humidity_pct,
                      apparent_temperature_c IS NULL AS apparent_temperature_c FROM decoded)
      ON temperature_c, wind_speed_kmh, weather_code, humidity_pct, apparent_temperature_c
      INTO NAME field VALUE missing),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id, city ORDER BY arrival, "partition", "offset") AS rn
      FROM decoded)
SELECT batch_id, 1 AS check_no, CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset",
       CAST(NULL AS INTEGER) AS field_no, 'Record Count' AS "check", 'critical' AS severity,
       printf('Batch %d: Only %d/%d cities received', batch_id, c, expected) AS message
FROM b, n WHERE c < expected
UNION ALL
SELECT batch_id, 2, "partition", "offset", f.field_no, 'Null Fields', 'warning',
       'NULL ' || u.field || ' for ' || coalesce(city, 'Unknown') || ' in batch ' || batch_id
FROM u JOIN f ON f.field = u.field WHERE missing
UNION ALL
SELECT batch_id, 3, "partition", "offset", NULL, 'Duplicates', 'warning',
       'Duplicate city ' || coalesce(city, 'Unknown') || ' in batch ' || batch_id
FROM r WHERE rn > 1
UNION ALL
SELECT batch_id, 4, "partition", "offset", NULL, 'Temperature Anomaly', 'warning',
       coalesce(city, 'Unknown') || ' has anomalous temperature: ' || CAST(temperature_c AS VARCHAR)
       || '°C (expected -10–55°C)'
FROM decoded WHERE temperature_c < -10 OR temperature_c > 55
"""

BATCH_QUALITY_SUMMARY_SQL = f"""
WITH i AS ({DQ_ISSUES_SQL}),
m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM messages),
b AS (SELECT CAST(floor(epoch_us("timestamp") / 30000000) AS BIGINT) AS batch_id, count(*) AS row_count
      FROM m GROUP BY 1),
c AS (SELECT batch_id, count(*) FILTER (WHERE severity = 'critical') AS cc,
             count(*) FILTER (WHERE severity = 'warning') AS wc FROM i GROUP BY batch_id)
SELECT b.batch_id, row_count, coalesce(cc, 0) AS critical_count, coalesce(wc, 0) AS warning_count,
       coalesce(cc, 0) = 0 AND coalesce(wc, 0) = 0 AS passed
FROM b LEFT JOIN c ON b.batch_id = c.batch_id
"""

_AS_OF = "TIMESTAMPTZ '2025-04-25 11:40:00+00'"

SUMMARY_STATS_SQL = f"""
WITH {GRADED_CTE}
SELECT count(*) AS city_count,
       CAST(round(avg(CAST(temperature_c AS DECIMAL(24, 6))), 1) AS DOUBLE) AS avg_temp_c,
       CAST(round(CAST(max(wind_speed_kmh) AS DECIMAL(24, 6)), 1) AS DOUBLE) AS max_wind_kmh,
       count(*) FILTER (WHERE alert_level <> 'normal') AS active_alerts,
       (SELECT count(*) FROM graded WHERE event_time IS NULL
               OR event_time >= {_AS_OF} - INTERVAL 24 HOURS) AS data_points
FROM latest
"""

COUNTRY_SUMMARY_SQL = f"""
WITH {GRADED_CTE}
SELECT country, count(*) AS city_count,
       CAST(round(avg(CAST(temperature_c AS DECIMAL(24, 6))), 1) AS DOUBLE) AS avg_temp_c,
       CAST(round(CAST(max(wind_speed_kmh) AS DECIMAL(24, 6)), 1) AS DOUBLE) AS max_wind_kmh,
       count(*) FILTER (WHERE alert_level <> 'normal') AS active_alerts
FROM latest GROUP BY country
"""

WIND_RANKING_SQL = f"""
WITH {GRADED_CTE}
SELECT CAST(row_number() OVER (ORDER BY wind_speed_kmh, city COLLATE "binary") AS INTEGER) AS position, city,
       wind_speed_kmh, printf('%.1f', wind_speed_kmh) || ' km/h' AS label
FROM latest WHERE wind_speed_kmh IS NOT NULL
"""

DEFAULT_PAIR_SQL = f"""
WITH {GRADED_CTE}, o AS (SELECT city, row_number() OVER (ORDER BY city COLLATE "binary") AS k FROM latest)
SELECT a.city AS city_a, b.city AS city_b FROM o a JOIN o b ON a.k = 1 AND b.k = 2
"""

DQ_FRESHNESS_SQL = f"""
WITH {GRADED_CTE}
SELECT city, event_time, (epoch_us({_AS_OF}) - epoch_us(event_time)) / 60000000.0 AS lag_minutes
FROM latest WHERE event_time IS NOT NULL AND epoch_us({_AS_OF}) - epoch_us(event_time) > 600000000
"""

REPORTING_GAPS_SQL = f"""
WITH {GRADED_CTE},
t AS (SELECT DISTINCT city, event_time FROM graded WHERE event_time IS NOT NULL
      AND city IN (SELECT city FROM stations)),
l AS (SELECT city, lag(event_time) OVER (PARTITION BY city ORDER BY event_time) AS gap_start,
             event_time AS gap_end FROM t)
SELECT city, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
"""

NOTIFICATION_LATCH_SQL = f"""
WITH {GRADED_CTE},
e AS (SELECT *, count(*) FILTER (WHERE alert_level = 'normal') OVER (PARTITION BY city
             ORDER BY arrival, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
      FROM graded),
f AS (SELECT *, row_number() OVER (PARTITION BY city, episode, alert_level
                                   ORDER BY arrival, "partition", "offset") AS k
      FROM e WHERE alert_level IN ('severe', 'warning')),
codes(code, description) AS (VALUES {_CODES})
SELECT "partition", "offset", arrival, city, country, alert_level,
       concat_ws(' | ', city || ': ' || upper(alert_level) || ' - ' || coalesce(c.description, 'Unknown'),
                 CASE WHEN temperature_c > 35 THEN 'Extreme heat ' || printf('%.1f', temperature_c) || '°C'
                      WHEN temperature_c < -10 THEN 'Extreme cold ' || printf('%.1f', temperature_c) || '°C' END,
                 CASE WHEN wind_speed_kmh > 50 THEN 'High winds ' || printf('%.1f', wind_speed_kmh) || ' km/h' END,
                 CASE WHEN precipitation_mm > 5 THEN 'Heavy precipitation ' || printf('%.1f', precipitation_mm)
                      || ' mm' END) AS alert_message,
       temperature_c, wind_speed_kmh
FROM f LEFT JOIN codes c ON c.code = f.weather_code WHERE k = 1
"""

ALERT_EPISODES_SQL = f"""
WITH {GRADED_CTE},
o AS (SELECT city, arrival, "partition", "offset", alert_level,
             lag(alert_level) OVER (PARTITION BY city ORDER BY arrival, "partition", "offset") AS prev,
             last_value(alert_level) OVER (PARTITION BY city ORDER BY arrival, "partition", "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_level
      FROM graded),
s AS (SELECT *, sum(CASE WHEN alert_level <> 'normal' AND (prev IS NULL OR prev = 'normal') THEN 1 ELSE 0 END)
                OVER (PARTITION BY city ORDER BY arrival, "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM o),
g AS (SELECT city, episode_no, min(arrival) AS first_arrival, max(arrival) AS last_arrival, count(*) AS readings,
             max(CASE alert_level WHEN 'severe' THEN 3 WHEN 'warning' THEN 2 ELSE 1 END) AS peak,
             any_value(last_level) AS last_level
      FROM s WHERE alert_level <> 'normal' GROUP BY city, episode_no),
x AS (SELECT city, max(episode_no) AS max_ep FROM s GROUP BY city)
SELECT g.city, CAST(g.episode_no AS INTEGER) AS episode_no, first_arrival, last_arrival, readings,
       CASE peak WHEN 3 THEN 'severe' WHEN 2 THEN 'warning' ELSE 'advisory' END AS peak_level,
       g.episode_no = x.max_ep AND last_level <> 'normal' AS ongoing
FROM g JOIN x ON g.city = x.city
"""

CITY_COMPARE_SQL = f"""
WITH {GRADED_CTE}, r AS (SELECT DISTINCT request_id, city_a, city_b FROM compare_requests
                       WHERE city_a IS NOT NULL AND city_b IS NOT NULL AND city_a <> city_b)
SELECT r.request_id, r.city_a, r.city_b, a.temperature_c AS temperature_a, b.temperature_c AS temperature_b,
       coalesce(a.wind_speed_kmh, 0.0) AS wind_a, coalesce(b.wind_speed_kmh, 0.0) AS wind_b,
       a.alert_level AS alert_level_a, b.alert_level AS alert_level_b
FROM r JOIN latest a ON a.city = r.city_a JOIN latest b ON b.city = r.city_b
"""


ISSUE_DIGEST_SQL = f"""
WITH {DECODED_CTE}, n AS (SELECT count(*) AS expected FROM stations),
b AS (SELECT batch_id, count(*) AS c FROM decoded GROUP BY batch_id),
f(field_no, field) AS (VALUES {_NULL_FIELDS}),
u AS (UNPIVOT (SELECT "partition", "offset", arrival, batch_id, city,
                      temperature_c IS NULL AS temperature_c, wind_speed_kmh IS NULL AS wind_speed_kmh,
                      weather_code IS NULL AS weather_code, humidity_pct IS NULL AS humidity_pct,
                      apparent_temperature_c IS NULL AS apparent_temperature_c FROM decoded)
      ON temperature_c, wind_speed_kmh, weather_code, humidity_pct, apparent_temperature_c
      INTO NAME field VALUE missing),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id, city ORDER BY arrival, "partition", "offset") AS rn
      FROM decoded),
i AS (
  SELECT batch_id, 1 AS check_no, CAST(NULL AS TIMESTAMPTZ) AS arrival, CAST(NULL AS INTEGER) AS "partition",
         CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS field_no, 'Record Count' AS "check",
         'critical' AS severity, printf('Batch %d: Only %d/%d cities received', batch_id, c, expected) AS message
  FROM b, n WHERE c < expected
  UNION ALL
  SELECT batch_id, 2, arrival, "partition", "offset", f.field_no, 'Null Fields', 'warning',
         'NULL ' || u.field || ' for ' || coalesce(city, 'Unknown') || ' in batch ' || batch_id
  FROM u JOIN f ON f.field = u.field WHERE missing
  UNION ALL
  SELECT batch_id, 3, arrival, "partition", "offset", NULL, 'Duplicates', 'warning',
         'Duplicate city ' || coalesce(city, 'Unknown') || ' in batch ' || batch_id FROM r WHERE rn > 1
  UNION ALL
  SELECT batch_id, 4, arrival, "partition", "offset", NULL, 'Temperature Anomaly', 'warning',
         coalesce(city, 'Unknown') || ' has anomalous temperature: ' || CAST(temperature_c AS VARCHAR)
         || '°C (expected -10–55°C)'
  FROM decoded WHERE temperature_c < -10 OR temperature_c > 55)
SELECT batch_id, severity, count(*) AS issue_count,
       CASE severity WHEN 'critical' THEN 'Batch ' || batch_id || ' critical issues:'
                     ELSE 'Batch ' || batch_id || ' warnings:' END || chr(10) || chr(10)
       || string_agg('[' || upper(severity) || '] ' || "check" || ': ' || message, chr(10)
                     ORDER BY check_no, arrival, "partition", "offset", field_no) AS digest
FROM i GROUP BY batch_id, severity
"""

STALE_DIGEST_SQL = f"""
WITH {GRADED_CTE},
s AS (SELECT city, event_time, (epoch_us({_AS_OF}) - epoch_us(event_time)) / 60000000.0 AS lag
      FROM latest WHERE event_time IS NOT NULL AND epoch_us({_AS_OF}) - epoch_us(event_time) > 600000000),
a AS (SELECT (SELECT count(*) FROM latest) AS cities, count(*) AS stale_count,
             string_agg(city || ' (' || printf('%.0f', lag) || 'm ago)', chr(10)
                        ORDER BY event_time, city COLLATE "binary") AS lines FROM s)
SELECT stale_count,
       CASE WHEN cities = 0 THEN 'critical' WHEN stale_count > 0 THEN 'warning' ELSE 'ok' END AS status,
       CASE WHEN cities > 0 AND stale_count > 0 THEN 'Stale data detected:' || chr(10) || lines END AS message
FROM a
"""

_STYLES = ", ".join(f"('{k}', '{v[0]}', '{v[1]}', '{v[2]}')" for k, v in rules.LEVEL_ATTRIBUTES.items())

LEVEL_ATTRIBUTES_SQL = f"""
WITH {GRADED_CTE}, styles(level, color, icon, marker_color) AS (VALUES {_STYLES})
SELECT DISTINCT g.alert_level, coalesce(s.color, '#10b981') AS color, coalesce(s.icon, '✅') AS icon,
       coalesce(s.marker_color, 'green') AS marker_color
FROM graded g LEFT JOIN styles s ON s.level = g.alert_level
"""

TOP_ALERT_CITIES_SQL = f"""
WITH {GRADED_CTE},
c AS (SELECT city, count(*) AS alert_count FROM graded WHERE alert_level <> 'normal' GROUP BY city),
r AS (SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, city COLLATE "binary") AS INTEGER) AS rank,
             city, alert_count FROM c)
SELECT rank, city, alert_count FROM r WHERE rank <= 20
"""

WINDOW_CTE = GRADED_CTE + f""",
kept AS (SELECT * FROM graded WHERE event_time IS NULL OR event_time >= {_AS_OF} - INTERVAL 24 HOURS),
win AS (SELECT * FROM kept WHERE event_time >= {_AS_OF} - INTERVAL 6 HOURS)
"""

HISTORY_CITY_FILTER_SQL = f"""
WITH {WINDOW_CTE},
q AS (SELECT request_id, coalesce(hours, 6) AS hours,
             list_filter(list_transform(string_split(coalesce(cities, ''), ','),
                                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS items
      FROM history_requests)
SELECT q.request_id, k."partition", k."offset", k.city, k.event_time AS parsed_time, k.temperature_c, k.alert_level
FROM q JOIN kept k ON k.event_time IS NOT NULL AND k.event_time >= {_AS_OF} - q.hours * INTERVAL 1 HOUR
                  AND (len(q.items) = 0 OR list_contains(q.items, k.city))
"""

TEMPERATURE_SERIES_SQL = f"""
WITH {WINDOW_CTE}
SELECT city, row_number() OVER (PARTITION BY city ORDER BY event_time, arrival, "partition", "offset") AS point_no,
       "partition", "offset", event_time AS parsed_time, temperature_c
FROM win WHERE temperature_c IS NOT NULL
"""

MAP_POINTS_SQL = f"""
WITH {GRADED_CTE}, codes(code, description) AS (VALUES {_CODES}),
styles(level, color, icon, marker_color) AS (VALUES {_STYLES})
SELECT l.city, latitude, longitude, coalesce(s.marker_color, 'green') AS marker_color,
       coalesce(c.description, 'Unknown') AS weather_description, upper(l.alert_level) AS level_text,
       coalesce(printf('%.1f', temperature_c) || '°C', '—') AS temperature_text,
       coalesce(printf('%.1f', wind_speed_kmh) || ' km/h', '—') AS wind_text,
       l.city || ' — ' || coalesce(printf('%.1f', temperature_c) || '°C', '—') AS tooltip
FROM latest l LEFT JOIN codes c ON c.code = l.weather_code LEFT JOIN styles s ON s.level = l.alert_level
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

DAILY_SUMMARY_SQL = f"""
WITH {GRADED_CTE}, styles(level, color, icon, marker_color) AS (VALUES {_STYLES})
SELECT CAST(row_number() OVER (ORDER BY l.city COLLATE "binary") AS INTEGER) AS position, l.city,
       coalesce(country, '—') AS country, coalesce(printf('%.1f', temperature_c) || '°C', '—') AS temperature_text,
       coalesce(printf('%.1f', wind_speed_kmh), '—') || ' km/h' AS wind_text, l.alert_level,
       coalesce(s.color, '#10b981') AS color
FROM latest l LEFT JOIN styles s ON s.level = l.alert_level
"""

CITY_COMPARE_HISTORY_SQL = f"""
WITH {WINDOW_CTE}, r AS (SELECT DISTINCT request_id, city_a, city_b FROM compare_requests
                       WHERE city_a IS NOT NULL AND city_b IS NOT NULL AND city_a <> city_b
                         AND city_a IN (SELECT city FROM latest) AND city_b IN (SELECT city FROM latest)),
sides AS (SELECT request_id, 'a' AS side, city_a AS city FROM r UNION ALL
          SELECT request_id, 'b' AS side, city_b AS city FROM r)
SELECT s.request_id, s.side, s.city, w."partition", w."offset", w.event_time AS parsed_time, w.temperature_c
FROM sides s JOIN win w ON w.city = s.city
"""

TIMEZONE_LOOKUP_SQL = f"""
WITH {DECODED_CTE}
SELECT c.city, coalesce(s.zone, 'UTC') AS zone
FROM (SELECT DISTINCT city FROM decoded WHERE city IS NOT NULL) c LEFT JOIN stations s ON s.city = c.city
"""


ORACLES = {
    "message_dedup": MESSAGE_DEDUP_SQL,
    "dq_record_count": RECORD_COUNT_SQL,
    "request_plan": REQUEST_PLAN_SQL,
    "message_decode": DECODE_SQL,
    "event_time_parse": EVENT_TIME_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "code_description": CODE_DESCRIPTION_SQL,
    "alert_level": ALERT_LEVEL_SQL,
    "alert_message": ALERT_MESSAGE_SQL,
    "alert_message_legacy": ALERT_MESSAGE_LEGACY_SQL,
    "reading_format": READING_FORMAT_SQL,
    "dq_null_fields": NULL_FIELDS_SQL,
    "dq_duplicates": DUPLICATES_SQL,
    "dq_temperature_range": TEMPERATURE_RANGE_SQL,
    "dq_issues": DQ_ISSUES_SQL,
    "batch_quality_summary": BATCH_QUALITY_SUMMARY_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "country_summary": COUNTRY_SUMMARY_SQL,
    "wind_ranking": WIND_RANKING_SQL,
    "default_pair": DEFAULT_PAIR_SQL,
    "dq_freshness": DQ_FRESHNESS_SQL,
    "reporting_gaps": REPORTING_GAPS_SQL,
    "notification_latch": NOTIFICATION_LATCH_SQL,
    "alert_episodes": ALERT_EPISODES_SQL,
    "city_compare": CITY_COMPARE_SQL,
    "issue_digest": ISSUE_DIGEST_SQL,
    "stale_digest": STALE_DIGEST_SQL,
    "level_attributes": LEVEL_ATTRIBUTES_SQL,
    "approx_top_alert_cities": TOP_ALERT_CITIES_SQL,
    "history_city_filter": HISTORY_CITY_FILTER_SQL,
    "temperature_series": TEMPERATURE_SERIES_SQL,
    "map_points": MAP_POINTS_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "city_compare_history": CITY_COMPARE_HISTORY_SQL,
    "timezone_lookup": TIMEZONE_LOOKUP_SQL,
}
