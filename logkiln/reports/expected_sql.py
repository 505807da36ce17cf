"""Independent DuckDB reference queries that give each exact report's expected output in tests.

These are straightforward implementations, with no optimizations for large or skewed data.
"""

from logkiln.operators.expected_sql import (
    ERRORS_DAILY,
    LINE_STAGES,
    PATH_CLEAN,
    STAGING_VIEW,
    STORED,
    field_sql,
)

_HITS = f"hits AS (SELECT *, ts::DATE AS event_date FROM ({STAGING_VIEW}))"

_HOURS = """hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
           count(*) FILTER (status // 100 = 5) AS errors_5xx
    FROM stg_access_log GROUP BY ALL)"""

_MOVES = """moves AS (
    SELECT remote_ip, lag(path_clean) OVER visit AS from_path, path_clean AS to_path
    FROM hits
    WHERE method = 'GET' AND status BETWEEN 200 AND 399 AND regexp_full_match(path_clean, '[^.]+')
    WINDOW visit AS (PARTITION BY remote_ip ORDER BY ts, line_hash)
    QUALIFY from_path <> to_path AND ts - lag(ts) OVER visit <= INTERVAL 30 MINUTE)"""

TRAFFIC_ROLLUP = f"""
WITH {_HITS}
SELECT (3 - grouping(event_date) - grouping(status_class) - grouping(method))::INT AS depth,
       event_date, status_class, method, count(*) AS requests,
       count(DISTINCT remote_ip) AS unique_ips, sum(bytes)::BIGINT AS total_bytes
FROM hits GROUP BY ROLLUP (event_date, status_class, method) HAVING count(*) > 0"""

TOP_PATHS_DAILY = f"""
WITH {_HITS},
paths AS (
    SELECT event_date, path_clean, count(*) AS requests, count(DISTINCT remote_ip) AS unique_ips,
           requests / sum(requests) OVER (PARTITION BY event_date) AS day_share
    FROM hits GROUP BY event_date, path_clean)
SELECT event_date,
       rank() OVER (PARTITION BY event_date ORDER BY requests DESC, path_clean)::INT AS path_rank,
       * EXCLUDE (event_date)
FROM paths WHERE path_clean <> '' QUALIFY path_rank <= 10"""

USER_AGENT_SHARE = f"""
WITH {_HITS},
products AS (
    SELECT *, string_split_regex(ltrim(user_agent, ' '), '[/ ]')[1] AS word,
           translate(nullif(nullif(word, ''), '-'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS product
    FROM hits)
SELECT event_date, product, count(*) AS requests, count(DISTINCT remote_ip) AS unique_ips,
       count(*) FILTER (status >= 400) AS errors,
       requests / sum(requests) OVER (PARTITION BY event_date) AS day_share
FROM products GROUP BY event_date, product"""

ROUTE_STATS = f"""
WITH {_HITS},
routed AS (
    SELECT *, array_to_string([if(regexp_full_match(part, '[0-9]+'), '{{id}}', part)
                               FOR part IN string_split(path_clean, '/')], '/') AS route
    FROM hits WHERE path IS NOT NULL)
SELECT method, route, count(*) AS requests, count(DISTINCT path_clean) AS distinct_paths,
       count(*) FILTER (status_class = '4xx') AS errors_4xx,
       count(*) FILTER (status_class = '5xx') AS errors_5xx,
       list(bytes ORDER BY bytes NULLS LAST)[(50 * count(bytes) + 99) // 100] AS p50_bytes,
       list(bytes ORDER BY bytes NULLS LAST)[(95 * count(bytes) + 99) // 100] AS p95_bytes
FROM routed GROUP BY method, route"""

TRAFFIC_GAPS = """
SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds
FROM stg_access_log QUALIFY gap_seconds > 3600"""

ERRORS_RANKED = f"""
SELECT rank() OVER (ORDER BY error_count DESC, path_clean NULLS FIRST, status, log_date)
           AS error_rank, *
FROM ({ERRORS_DAILY})"""

ERROR_SPIKES = f"""
WITH {_HOURS}
SELECT h.*, sum(b.requests)::BIGINT AS base_requests, sum(b.errors_5xx)::BIGINT AS base_errors
FROM hours h JOIN hours b ON date_diff('hour', b.hour_start, h.hour_start) BETWEEN 1 AND 24
GROUP BY ALL
HAVING h.errors_5xx >= 3 AND h.errors_5xx * base_requests > 3 * base_errors * h.requests"""

OUTAGE_WINDOWS = f"""
WITH {_HOURS},
bad AS (SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end
        FROM hours WHERE 5 * errors_5xx >= requests),
runs AS (
    SELECT opening.hour_start AS outage_start, min(closing.hour_end) AS outage_end
    FROM (FROM bad WHERE hour_start NOT IN (SELECT hour_end FROM bad)) opening
    JOIN (FROM bad WHERE hour_end NOT IN (SELECT hour_start FROM bad)) closing
      ON closing.hour_end > opening.hour_start
    GROUP BY ALL)
SELECT outage_start, outage_end, count(*) AS requests,
       count(*) FILTER (status // 100 = 5) AS errors_5xx,
       count(DISTINCT remote_ip) FILTER (status // 100 = 5) AS affected_ips
FROM runs JOIN stg_access_log ON ts >= outage_start AND ts < outage_end GROUP BY ALL"""

NEW_ERROR_PATHS = f"""
WITH {_HITS}, mart AS ({ERRORS_DAILY}),
worked AS (SELECT path_clean AS page, min(event_date) AS since
           FROM hits WHERE status BETWEEN 200 AND 399 GROUP BY ALL)
SELECT e.*, max(earlier.log_date) AS last_seen, coalesce(since < e.log_date, false) AS worked_before
FROM mart e
LEFT JOIN mart earlier ON earlier.path_clean IS NOT DISTINCT FROM e.path_clean
     AND earlier.status = e.status AND earlier.log_date < e.log_date
LEFT JOIN worked ON page IS NOT DISTINCT FROM e.path_clean
GROUP BY ALL HAVING coalesce(e.log_date - last_seen > 7, true)"""

ERROR_RECOVERY = """
SELECT e.line_hash, e.ts, e.remote_ip, e.status,
       if(ok.ts <= e.ts + INTERVAL 600 SECOND, ok.ts, NULL) AS recovered_at,
       date_diff('second', e.ts, recovered_at) AS wait_seconds
FROM (FROM stg_access_log WHERE status // 100 = 5) e
ASOF LEFT JOIN (FROM stg_access_log WHERE status BETWEEN 200 AND 399) ok
  ON e.remote_ip = ok.remote_ip AND e.method = ok.method AND e.path = ok.path AND e.ts < ok.ts"""

BROKEN_LINK_REFERERS = f"""
WITH {LINE_STAGES}
SELECT string_split({field_sql("referer")}, '?')[1] AS referer, {PATH_CLEAN} AS path_clean,
       count(DISTINCT line) AS hits, count(DISTINCT remote_ip) AS affected_ips,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM parsed WHERE status IN (404, 410) AND referer NOT IN ('', '-') GROUP BY ALL"""

TOP_CLIENTS_DAILY = f"""
WITH {_HITS},
clients AS (
    SELECT event_date, remote_ip, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
           count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
           count(DISTINCT path_clean) AS distinct_paths
    FROM hits GROUP BY ALL)
SELECT event_date,
       rank() OVER (PARTITION BY event_date ORDER BY total_bytes DESC, remote_ip)::INT client_rank,
       * EXCLUDE (event_date)
FROM clients QUALIFY client_rank <= 10"""

ROLLING_UNIQUE_IPS = """
WITH visits AS (
    SELECT DISTINCT remote_ip, ts::DATE AS seen, min(ts::DATE) OVER (PARTITION BY remote_ip) debut
    FROM stg_access_log)
SELECT event_date,
       count(DISTINCT remote_ip) FILTER (seen = event_date) AS ips_1d,
       count(DISTINCT remote_ip) FILTER (seen > event_date - 7) AS ips_7d,
       count(DISTINCT remote_ip) AS ips_28d,
       count(DISTINCT remote_ip) FILTER (debut = event_date) AS new_ips
FROM (SELECT DISTINCT seen AS event_date FROM visits)
JOIN visits ON seen BETWEEN event_date - 27 AND event_date
GROUP BY event_date"""

CLIENT_RETENTION_WEEKLY = """
WITH active AS (
    SELECT DISTINCT remote_ip, date_trunc('week', ts)::DATE AS monday,
           min(monday) OVER (PARTITION BY remote_ip) AS cohort_week
    FROM stg_access_log),
cohorts AS (SELECT cohort_week, count(DISTINCT remote_ip) AS cohort_ips FROM active GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_ips,
       cohort_ips, active_ips / cohort_ips AS retention
FROM active JOIN cohorts USING (cohort_week) GROUP BY cohort_week, monday, cohort_ips"""

CLIENT_PEAK_RATES = """
SELECT remote_ip, count(*) AS requests, max(rate) AS peak_requests,
       first(ts ORDER BY rate DESC, ts) AS peak_start
FROM (SELECT remote_ip, ts, count(*) OVER (PARTITION BY remote_ip ORDER BY ts
             RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS rate
      FROM stg_access_log)
GROUP BY remote_ip"""

CLIENT_SESSIONS = f"""
WITH {_HITS},
marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY remote_ip ORDER BY ts, line_hash) AS idle FROM hits),
numbered AS (
    SELECT *, count(*) FILTER (idle > INTERVAL 30 MINUTE)
              OVER (PARTITION BY remote_ip ORDER BY ts, line_hash) AS visit
    FROM marked)
SELECT remote_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, sum(bytes)::BIGINT AS total_bytes,
       first(path_clean ORDER BY ts, line_hash) AS entry_path,
       last(path_clean ORDER BY ts, line_hash) AS exit_path
FROM numbered GROUP BY remote_ip, visit"""

PATH_TRANSITIONS = f"""
WITH {_HITS}, {_MOVES}
SELECT from_path, to_path, count(*) AS moves, count(DISTINCT remote_ip) AS unique_ips,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS from_share
FROM moves GROUP BY from_path, to_path"""

CLICK_DEPTH = f"""
WITH RECURSIVE {_HITS}, {_MOVES},
pages AS (SELECT from_path AS path_clean FROM moves UNION SELECT to_path FROM moves),
reached(path_clean, depth, via_path) USING KEY (path_clean) AS (
    SELECT path_clean, 0, NULL::VARCHAR FROM pages WHERE path_clean = '/'
    UNION ALL
    SELECT to_path, min(depth) + 1, min(from_path) FROM reached JOIN moves ON path_clean = from_path
    WHERE to_path NOT IN (SELECT path_clean FROM recurring.reached) GROUP BY to_path)
SELECT * FROM pages LEFT JOIN reached USING (path_clean)"""

SCANNER_GROUPS = f"""
WITH RECURSIVE {_HITS},
probes AS (
    SELECT path_clean, remote_ip FROM hits
    WHERE status = 404 AND path_clean <> '' AND path_clean NOT IN (
        SELECT path_clean FROM hits WHERE status BETWEEN 200 AND 399 AND path IS NOT NULL)
    GROUP BY path_clean, remote_ip
    QUALIFY count(*) OVER (PARTITION BY path_clean) BETWEEN 2 AND 20),
reach(remote_ip, origin) AS (
    SELECT remote_ip, remote_ip FROM probes
    UNION
    SELECT b.remote_ip, origin
    FROM reach JOIN probes a USING (remote_ip) JOIN probes b USING (path_clean)
    WHERE origin < b.remote_ip)
SELECT remote_ip, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(DISTINCT path_clean) AS probes
FROM reach JOIN probes USING (remote_ip) GROUP BY remote_ip"""

SAMPLE_BY_STATUS_CLASS = f"""
WITH {_HITS}
SELECT {STORED}, event_date, status_class, greatest(count(*) OVER stratum / 100, 1) AS weight
FROM hits
WINDOW stratum AS (PARTITION BY event_date, status_class)
QUALIFY row_number() OVER (stratum ORDER BY line_hash, ts) <= 100"""
