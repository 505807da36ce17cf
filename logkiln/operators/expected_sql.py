"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests.

The snapshot's tables must be registered as views with the same names.
"""

# Log field patterns, defined separately from the parser so that tests detect changes to it.
FIELD_PATTERNS = {
    "remote_ip": r"^(\S+)",
    "time": r"\[([^\]]+)\]",
    "method": r'"([A-Z]+) ',
    "path": r'"[A-Z]+ (\S+)',
    "status": r'" (\d{3}) ',
    "bytes": r'" \d{3} (\d+)',
    "referer": r'" \d{3} \S+ "([^"]*)"',
    "user_agent": r'"([^"]*)"\s*$',
}


def field_sql(name: str) -> str:
    return f"regexp_extract(line, '{FIELD_PATTERNS[name]}', 1)"


STORED = "line_hash, remote_ip, ts, method, path, status, bytes, user_agent"
STAGED = "log_date, remote_ip, ts, method, path, status, bytes, user_agent, line_hash"

FITS = """coalesce(length(remote_ip) <= 45 AND length(method) <= 10
    AND strlen(path) <= 65535 AND strlen(user_agent) <= 65535, true)"""

# CTEs over access_lines: lines with a log date, parse candidates (counted) and parsed lines.
LINE_STAGES = rf"""
dated AS (
    SELECT * FROM (
        SELECT *, try_strptime(file_name[12:19], '%Y%m%d')::DATE AS log_date,
               coalesce(length(line) > 10 AND strlen(line) <= 10000000, false) AS is_counted
        FROM access_lines WHERE regexp_full_match(file_name, 'access\.log-\d{{8}}(\.gz)?'))
    WHERE log_date IS NOT NULL),
counted AS (
    SELECT *, CASE WHEN regexp_full_match(logged, '\d\d?/\w{{3}}/\d{{4}}(:\d\d?){{3}} [+-]\d{{4}}')
                   THEN timezone('UTC', try_strptime(logged, '%d/%b/%Y:%H:%M:%S %z')) END AS ts
    FROM (SELECT *, {field_sql("time")} AS logged FROM dated WHERE is_counted)),
parsed AS (
    SELECT line_id, log_date, line, ts, md5(line) AS line_hash,
           {field_sql("remote_ip")} AS remote_ip,
           {field_sql("method")} AS method,
           {field_sql("path")} AS path,
           try({field_sql("status")}::SMALLINT) AS status,
           try({field_sql("bytes")}::BIGINT) AS bytes,
           nullif({field_sql("user_agent")}, '') AS user_agent
    FROM counted WHERE ts IS NOT NULL)"""

PATH_CLEAN = "string_split(path, '?')[1]"


def hourly_mart_sql(table: str) -> str:
    return f"""
    SELECT *, ((20000 * errors_5xx + requests) // (2 * requests)) / 100 AS error_5xx_pct
    FROM (
        SELECT date_trunc('hour', ts)::VARCHAR AS hour_bucket, count(*) AS requests,
               count(DISTINCT remote_ip) AS unique_ips, sum(bytes)::BIGINT AS total_bytes,
               count(*) FILTER (status // 100 = 5) AS errors_5xx,
               count(*) FILTER (status // 100 = 4) AS errors_4xx
        FROM {table} GROUP BY ALL)"""


def error_mart_sql(table: str) -> str:
    return f"""
    SELECT log_date, path_clean, status, sum(n)::BIGINT AS error_count, count(*) AS affected_ips
    FROM (SELECT ts::DATE AS log_date, {PATH_CLEAN} AS path_clean, status, remote_ip, count(*) AS n
          FROM {table} WHERE status >= 400 GROUP BY ALL)
    GROUP BY ALL"""


PARSE_ACCESS_LINES = f"WITH {LINE_STAGES} SELECT line_id, {STAGED} FROM parsed"

PARSE_LOSS_GATE = f"""
WITH {LINE_STAGES}
SELECT log_date, count(line_id) AS raw_lines, count(ts) AS parsed_lines,
       if(raw_lines = 0, 0, 100 * (raw_lines - parsed_lines) / raw_lines) AS loss_pct,
       1000 * (raw_lines - parsed_lines) <= raw_lines AS passed
FROM (SELECT DISTINCT log_date FROM dated) LEFT JOIN counted USING (log_date)
GROUP BY log_date"""

LOG_FILE_CALENDAR = f"""
WITH {LINE_STAGES},
calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM dated)
SELECT log_date, count(DISTINCT file_name) AS files, count(*) FILTER (is_counted) AS counted_lines,
       CASE WHEN files = 0 THEN 'missing' WHEN counted_lines = 0 THEN 'empty' ELSE 'present' END
           AS state
FROM calendar LEFT JOIN dated USING (log_date)
GROUP BY log_date"""

UNPARSED_LINES = f"""
WITH {LINE_STAGES}
SELECT line_id, log_date, line, if(logged = '', 'no_time', 'bad_time') AS reason
FROM counted WHERE ts IS NULL"""

INGEST_FUNNEL = f"""
WITH {LINE_STAGES}
FROM (VALUES ('lines', (SELECT count(*) FROM dated)),
             ('raw', (SELECT count(*) FROM counted)),
             ('parsed', (SELECT count(*) FROM parsed)),
             ('distinct', (SELECT count(DISTINCT line) FROM parsed)),
             ('fitting', (SELECT count(DISTINCT line) FROM parsed WHERE {FITS}))) stages(kind, n)"""

DEDUP_LINES = f"""
SELECT {STORED}, log_date AS first_log_date, count(*) OVER same_key AS copies,
       count(DISTINCT log_date) OVER same_key AS batches
FROM staged_rows
WINDOW same_key AS (PARTITION BY line_hash, ts)
QUALIFY row_number() OVER (same_key ORDER BY log_date) = 1"""

CONSTRAINT_REJECTS = """
SELECT log_date, line_hash, ts, ['remote_ip', 'method', 'path', 'user_agent'][place] AS bad_column,
       sizes[place] AS found_length
FROM (
    SELECT *, [length(remote_ip), length(method), strlen(path), strlen(user_agent)] AS sizes,
           list_position([sizes[1] > 45, sizes[2] > 10, sizes[3] > 65535, sizes[4] > 65535], true)
               AS place
    FROM staged_rows)
WHERE place > 0"""

FIELD_GAPS_DAILY = """
SELECT log_date, count(*) AS row_count,
       count(*) FILTER (remote_ip = '') AS no_ip,
       count(*) FILTER (method = '') AS no_method,
       count(*) FILTER (path = '') AS no_path,
       count(*) - count(status) AS no_status,
       count(*) - count(bytes) AS no_bytes,
       count(*) - count(user_agent) AS no_agent,
       count(status || ':' || bytes || user_agent) FILTER ('' NOT IN (remote_ip, method, path))
           AS complete_rows
FROM staged_rows GROUP BY log_date"""

SPILLOVER_BY_FILE = """
SELECT log_date, ts::DATE AS event_date, (ts::DATE - log_date)::INT AS day_shift,
       count(*) AS row_count, count(DISTINCT (line_hash, ts)) AS distinct_lines,
       count(DISTINCT (line_hash, ts)) FILTER (is_lost) AS at_risk
FROM (
    SELECT *, ts::DATE > log_date AND ts::DATE IN (SELECT log_date FROM staged_rows)
              AND NOT EXISTS (FROM staged_rows other WHERE other.line_hash = own.line_hash
                              AND other.ts = own.ts AND other.log_date >= own.ts::DATE) AS is_lost
    FROM staged_rows own)
GROUP BY ALL"""

DIFF_STAGED_STORED = """
WITH s AS (SELECT DISTINCT ON (line_hash, ts) * FROM staged_rows ORDER BY log_date DESC)
SELECT line_hash, ts, 'not_stored' AS finding, NULL::VARCHAR AS changed_columns
FROM s ANTI JOIN stg_access_log USING (line_hash, ts)
UNION ALL
SELECT line_hash, ts, 'not_staged', NULL
FROM stg_access_log ANTI JOIN s USING (line_hash, ts) WHERE ts::DATE IN (SELECT log_date FROM s)
UNION ALL
SELECT line_hash, ts, 'changed', concat_ws(',',
           if(s.remote_ip IS DISTINCT FROM t.remote_ip, 'remote_ip', NULL),
           if(s.method IS DISTINCT FROM t.method, 'method', NULL),
           if(s.path IS DISTINCT FROM t.path, 'path', NULL),
           if(s.status IS DISTINCT FROM t.status, 'status', NULL),
           if(s.bytes IS DISTINCT FROM t.bytes, 'bytes', NULL),
           if(s.user_agent IS DISTINCT FROM t.user_agent, 'user_agent', NULL)) AS names
FROM s JOIN stg_access_log t USING (line_hash, ts) WHERE names <> ''"""

STAGING_VIEW = f"""
SELECT {STORED}, {PATH_CLEAN} AS path_clean, (status // 100) || 'xx' AS status_class
FROM stg_access_log"""

SELECT_DAY = f"SELECT {STORED} FROM stg_access_log WHERE ts::DATE = '2026-03-04'"

REQUESTS_HOURLY = hourly_mart_sql("stg_access_log")

ERRORS_DAILY = error_mart_sql("stg_access_log")

ERRORS_DAILY_FOLDED = f"""
SELECT ts::DATE AS log_date, min(spelling) AS path_clean, status, count(*) AS error_count,
       count(DISTINCT remote_ip) AS affected_ips, count(DISTINCT spelling) AS spellings
FROM (SELECT *, {PATH_CLEAN} AS spelling FROM stg_access_log WHERE status >= 400)
GROUP BY log_date, status, lower(strip_accents(spelling))"""

LINES_TO_REQUESTS_HOURLY = f"""
WITH {LINE_STAGES}, once AS (SELECT DISTINCT ON (line) * FROM parsed) {hourly_mart_sql("once")}"""

AUDIT_TRAIL_FOR_DAY = """
SELECT rank() OVER (ORDER BY id) AS seq, rank() OVER (PARTITION BY step ORDER BY id) AS attempt, *
FROM run_audit WHERE log_date = '2026-03-10'"""

AUDIT_RESUME_POINTS = """
SELECT log_date, id AS last_id, step AS last_step, status AS last_status,
       count(*) FILTER (status <> 'success') OVER same_date AS failures,
       CASE WHEN step NOT IN ('parse', 'dq', 'gcs', 'mysql', 'dbt') THEN 'parse'
            WHEN status = 'success'
                THEN MAP {'parse': 'gcs', 'dq': 'gcs', 'gcs': 'mysql', 'mysql': 'dbt'}[step]
            ELSE if(step = 'dq', 'parse', step) END AS next_step
FROM run_audit
WINDOW same_date AS (PARTITION BY log_date)
QUALIFY id = max(id) OVER same_date"""

RECONCILE_LOADS = """
WITH latest AS (
    SELECT DISTINCT ON (log_date, step) * FROM run_audit WHERE status = 'success' ORDER BY id DESC),
days AS (SELECT log_date AS day FROM run_audit UNION SELECT ts::DATE FROM stg_access_log),
counts AS (
    SELECT day AS log_date,
        (SELECT parsed_lines FROM latest l WHERE l.log_date = day AND step = 'parse') parsed_lines,
        (SELECT mysql_rows FROM latest l WHERE l.log_date = day AND step = 'mysql') loaded_rows,
        (SELECT count(*) FROM stg_access_log WHERE ts::DATE = day) stored_rows
    FROM days)
SELECT *, stored_rows - loaded_rows AS difference,
       CASE WHEN loaded_rows IS NULL THEN 'not_recorded'
            WHEN parsed_lines = loaded_rows AND difference = 0 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM counts"""
