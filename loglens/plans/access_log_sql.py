"""Oracle SQL (DuckDB dialect) for the access-log jobs.

Each constant states, over a view ``access_log`` of the raw table, what the
job of the same name returns. They are written independently of the Spark
expressions (whole-list splits and list indexing instead of anchored regexes)
and serve as test oracles.
"""

# One row per distinct line with every derived value the jobs read.
ACCESS_LOG_LINES = r"""
WITH l AS (SELECT DISTINCT log_file, line_no, line FROM access_log),
p AS (
  SELECT *, string_split(rtrim(line, ' '), ' ') AS f,
         regexp_extract_all(line, '[A-Za-z0-9_]+') AS w,
         string_split(line, '"') AS q
  FROM l),
p2 AS (
  SELECT *, string_split(f[4], '/') AS dp,
         string_split(rtrim(q[2], ' '), ' ')[2] AS target,
         string_split(trim(q[3], ' '), ' ') AS after_request
  FROM p),
d AS (
  SELECT *,
    split_part(line, ' ', 1) AS client,
    CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], dp[2]) AS INTEGER) AS month,
    CASE WHEN regexp_full_match(substr(dp[3], 6, 2), '([01][0-9]|2[0-3])')
         THEN CAST(substr(dp[3], 6, 2) AS INTEGER) END AS hour,
    CASE WHEN regexp_full_match(substr(dp[3], 1, 4), '[0-9]{4}')
         THEN CAST(substr(dp[3], 1, 4) AS INTEGER) END AS year,
    CASE WHEN len(w) >= 4 THEN array_to_string(w[1:4], '.') END AS ip_words,
    coalesce(regexp_extract_all(line, '[0-9]{1,3}(?:\.[0-9]{1,3}){3}')[-1], '') AS ip_last,
    w[-2] AS status_word,
    CASE WHEN ends_with(lower(target), '.jpg') THEN 'jpg'
         WHEN ends_with(lower(target), '.gif') THEN 'gif'
         WHEN target IS NOT NULL THEN 'other' END AS cls,
    CASE WHEN regexp_full_match(after_request[1], '[0-9]{3}') THEN CAST(after_request[1] AS INTEGER) END AS resp_status,
    CASE WHEN regexp_full_match(after_request[2], '[0-9]+') THEN CAST(after_request[2] AS BIGINT) END AS resp_size,
    len(f) >= 7 AS has_record,
    f[1] AS rec_ip,
    CASE WHEN length(f[4]) > 2 THEN substr(f[4], 2) ELSE '' END AS rec_time,
    CASE WHEN length(f[6]) > 2 THEN substr(f[6], 2) ELSE '' END AS rec_method,
    f[7] AS rec_uri,
    CASE WHEN regexp_full_match(f[4], '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          AND regexp_full_match(f[5], '[+-][0-9]{4}\]')
         THEN date_diff('second', TIMESTAMP '1970-01-01 00:00:00', try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S'))
              - (CASE WHEN substr(f[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                * (CAST(substr(f[5], 2, 2) AS INTEGER) * 3600 + CAST(substr(f[5], 4, 2) AS INTEGER) * 60)
    END AS epoch,
    CASE WHEN regexp_matches(f[4], '^\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:')
         THEN try_cast(substr(f[4], 9, 4) || '-'
                       || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], substr(f[4], 5, 3)) AS VARCHAR), 2, '0')
                       || '-' || substr(f[4], 2, 2) AS DATE) END AS logged_day
  FROM p2)
"""

ACCESS_LOG_RECORDS = ACCESS_LOG_LINES + """
SELECT rec_ip AS ip, rec_time AS "reqTime", rec_method AS "reqMethod", rec_uri AS "reqURI"
FROM d WHERE has_record
"""

IP_COUNT = ACCESS_LOG_LINES + """
SELECT ip_words AS ip, count(*) AS cnt FROM d WHERE ip_words IS NOT NULL GROUP BY 1
"""

IP_COUNT_LAST_ADDRESS = ACCESS_LOG_LINES + """
SELECT ip_last AS ip, count(*) AS cnt FROM d GROUP BY 1
"""

STATUS_CODE_COUNTS = ACCESS_LOG_LINES + """
SELECT status_word AS status, count(*) AS cnt FROM d WHERE status_word IS NOT NULL GROUP BY 1
"""

SUCCESS_COUNT = ACCESS_LOG_LINES + """
SELECT status_word AS status, count(*) AS cnt FROM d WHERE status_word = '200' GROUP BY 1
"""

IMAGE_REQUEST_COUNT = ACCESS_LOG_LINES + """
SELECT count(*) FILTER (WHERE cls = 'jpg') AS jpg, count(*) FILTER (WHERE cls = 'gif') AS gif,
       count(*) FILTER (WHERE cls = 'other') AS other
FROM d
"""

MONTHLY_IP_COUNT = ACCESS_LOG_LINES + """
SELECT month, client AS ip, count(*) AS cnt FROM d WHERE month IS NOT NULL GROUP BY 1, 2
"""

HOURLY_IP_COUNT = ACCESS_LOG_LINES + """
SELECT hour, client AS ip, count(*) AS cnt FROM d WHERE hour IS NOT NULL GROUP BY 1, 2
"""

CLIENT_SUMMARY = ACCESS_LOG_LINES + """
SELECT client AS ip, count(*) AS requests,
       count(*) FILTER (WHERE status_word = '200') AS ok,
       count(*) FILTER (WHERE cls = 'jpg') AS jpg, count(*) FILTER (WHERE cls = 'gif') AS gif,
       count(*) FILTER (WHERE cls = 'other') AS other
FROM d WHERE client <> '' GROUP BY 1
"""

TOP_CLIENTS = ACCESS_LOG_LINES + """
, c AS (SELECT client AS ip, count(*) AS cnt FROM d WHERE client <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, ip) AS INTEGER) AS rank, ip, cnt
FROM c ORDER BY cnt DESC, ip LIMIT 10
"""

MONTHLY_REQUEST_COUNT = ACCESS_LOG_LINES + """
SELECT month, count(*) AS cnt FROM d WHERE month IS NOT NULL GROUP BY 1
"""

HOURLY_REQUEST_COUNT = ACCESS_LOG_LINES + """
SELECT hour, count(*) AS cnt FROM d WHERE hour IS NOT NULL GROUP BY 1
"""

MONTH_HOUR_IP_COUNT = ACCESS_LOG_LINES + """
SELECT month, hour, client AS ip, count(*) AS cnt FROM d
WHERE month IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2, 3
"""

YEAR_MONTH_IP_COUNT = ACCESS_LOG_LINES + """
SELECT year, month, client AS ip, count(*) AS cnt FROM d
WHERE month IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_IMAGE_REQUEST_COUNT = ACCESS_LOG_LINES + """
SELECT month, count(*) FILTER (WHERE cls = 'jpg') AS jpg, count(*) FILTER (WHERE cls = 'gif') AS gif,
       count(*) FILTER (WHERE cls = 'other') AS other
FROM d WHERE month IS NOT NULL GROUP BY 1
"""

MONTHLY_STATUS_COUNT = ACCESS_LOG_LINES + """
SELECT month, status_word AS status, count(*) AS cnt FROM d
WHERE month IS NOT NULL AND status_word IS NOT NULL GROUP BY 1, 2
"""

DAILY_REQUEST_COUNT = ACCESS_LOG_LINES + """
SELECT logged_day AS day, count(*) AS cnt FROM d WHERE logged_day IS NOT NULL GROUP BY 1
"""

DISTINCT_CLIENTS_PER_MONTH = ACCESS_LOG_LINES + """
SELECT month, count(DISTINCT client) AS clients FROM d WHERE month IS NOT NULL GROUP BY 1
"""

SUBNET_REQUEST_COUNT = ACCESS_LOG_LINES + r"""
, a AS (
  SELECT string_split(client, '.') AS o FROM d
  WHERE regexp_full_match(client, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')),
n AS (SELECT CAST(o[1] AS INTEGER) AS a1, CAST(o[2] AS INTEGER) AS a2, CAST(o[3] AS INTEGER) AS a3,
             CAST(o[4] AS INTEGER) AS a4 FROM a)
SELECT a1 || '.' || a2 || '.' || a3 || '.0/24' AS subnet, count(*) AS cnt, count(DISTINCT a4) AS clients
FROM n WHERE a1 <= 255 AND a2 <= 255 AND a3 <= 255 AND a4 <= 255 GROUP BY 1
"""

REQUEST_METHOD_COUNT = ACCESS_LOG_LINES + """
SELECT rec_method AS "reqMethod", count(*) AS cnt FROM d WHERE has_record GROUP BY 1
"""

URI_REQUEST_COUNT = ACCESS_LOG_LINES + """
SELECT rec_uri AS "reqURI", count(*) AS cnt FROM d WHERE has_record GROUP BY 1
"""

TOP_URIS = ACCESS_LOG_LINES + """
, c AS (SELECT rec_uri AS "reqURI", count(*) AS cnt FROM d WHERE has_record GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, "reqURI") AS INTEGER) AS rank, "reqURI", cnt
FROM c ORDER BY cnt DESC, "reqURI" LIMIT 20
"""

BYTES_SERVED_PER_MONTH = ACCESS_LOG_LINES + """
SELECT month, count(*) AS requests, CAST(coalesce(sum(resp_size), 0) AS BIGINT) AS bytes
FROM d WHERE month IS NOT NULL GROUP BY 1
"""

UTC_HOURLY_REQUEST_COUNT = ACCESS_LOG_LINES + """
SELECT CAST((epoch % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour, count(*) AS cnt
FROM d WHERE epoch IS NOT NULL GROUP BY 1
"""

UTC_HOUR_REQUEST_COUNT = ACCESS_LOG_LINES + """
SELECT make_timestamp(CAST((epoch - ((epoch % 3600) + 3600) % 3600) AS BIGINT) * 1000000) AS hour_start,
       count(*) AS cnt
FROM d WHERE epoch IS NOT NULL GROUP BY 1
"""

CLIENT_FIRST_LAST_SEEN = ACCESS_LOG_LINES + """
SELECT client AS ip, make_timestamp(CAST(min(epoch) AS BIGINT) * 1000000) AS first_seen,
       make_timestamp(CAST(max(epoch) AS BIGINT) * 1000000) AS last_seen, count(*) AS requests
FROM d WHERE client <> '' AND epoch IS NOT NULL GROUP BY 1
"""

ERROR_CLIENT_COUNT = ACCESS_LOG_LINES + """
SELECT client AS ip, count(*) FILTER (WHERE resp_status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE resp_status BETWEEN 500 AND 599) AS server_errors
FROM d WHERE client <> '' AND resp_status BETWEEN 400 AND 599 GROUP BY 1
"""

HOT_CLIENT_SHARE_PER_MONTH = ACCESS_LOG_LINES + """
, c AS (SELECT month, client AS ip, count(*) AS cnt FROM d WHERE month IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY cnt DESC, ip) AS rn,
             sum(cnt) OVER (PARTITION BY month) AS requests FROM c)
SELECT month, CAST(requests AS BIGINT) AS requests, ip AS top_ip, cnt AS top_cnt,
       CAST(cnt AS DOUBLE) / requests AS top_share
FROM r WHERE rn = 1
"""

MONTHLY_DOCUMENT_COUNTS = ACCESS_LOG_LINES + """
SELECT 'LOG_' || lpad(CAST(month AS VARCHAR), 2, '0') AS collection, count(*) AS cnt
FROM d WHERE has_record AND month IS NOT NULL GROUP BY 1
"""

LOAD_ACCESS_LOG_DOCUMENTS = ACCESS_LOG_RECORDS

LOAD_MONTHLY_LOG_DOCUMENTS = ACCESS_LOG_LINES + """
SELECT 'LOG_' || lpad(CAST(month AS VARCHAR), 2, '0') AS collection, rec_ip AS ip,
       rec_time AS "reqTime", rec_method AS "reqMethod", rec_uri AS "reqURI"
FROM d WHERE has_record AND month IS NOT NULL
"""

KEYED_ACCESS_LOG_DOCUMENTS = ACCESS_LOG_LINES + """
SELECT log_file, line_no, rec_ip AS ip, rec_time AS "reqTime", rec_method AS "reqMethod",
       rec_uri AS "reqURI"
FROM d WHERE has_record
"""

MALFORMED_LOG_LINES = ACCESS_LOG_LINES + """
, flags AS (
  SELECT log_file, line_no, line, len(w) < 4 AS few_words, len(w) < 2 AS no_status,
         target IS NULL AS no_target, month IS NULL AS no_month, hour IS NULL AS no_hour,
         NOT has_record AS no_record
  FROM d)
SELECT * FROM flags WHERE few_words OR no_status OR no_target OR no_month OR no_hour OR no_record
"""

LOG_FILE_QUALITY_SUMMARY = ACCESS_LOG_LINES + """
, copies AS (SELECT log_file, count(*) AS n_rows FROM access_log GROUP BY 1)
SELECT d.log_file, count(*) AS lines, CAST(max(copies.n_rows) - count(*) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE rtrim(line, ' ') = '') AS blank,
       count(*) FILTER (WHERE month IS NULL) AS no_month,
       count(*) FILTER (WHERE hour IS NULL) AS no_hour,
       count(*) FILTER (WHERE NOT has_record) AS no_record
FROM d JOIN copies USING (log_file) GROUP BY d.log_file
"""

IP_KEY_DISAGREEMENT = ACCESS_LOG_LINES + """
SELECT log_file, line_no, ip_words, ip_last, client AS ip_field FROM d
WHERE NOT (ip_words IS NOT NULL AND ip_words = ip_last AND ip_last = client)
"""

REDELIVERED_LOG_ROWS = """
SELECT log_file, line_no, count(*) AS copies FROM access_log GROUP BY 1, 2 HAVING count(*) >= 2
"""

CLIENT_SUBNET_HEAVY_HITTERS = ACCESS_LOG_LINES + r"""
, a AS (
  SELECT string_split(client, '.') AS o FROM d
  WHERE regexp_full_match(client, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')),
n AS (SELECT CAST(o[1] AS BIGINT) AS a1, CAST(o[2] AS BIGINT) AS a2, CAST(o[3] AS BIGINT) AS a3,
             CAST(o[4] AS BIGINT) AS a4 FROM a),
v AS (SELECT a1 * 16777216 + a2 * 65536 + a3 * 256 + a4 AS addr FROM n
      WHERE a1 <= 255 AND a2 <= 255 AND a3 <= 255 AND a4 <= 255),
t AS (SELECT 0.01 * count(*) AS th FROM v),
l32 AS (SELECT addr AS net, count(*) AS residual FROM v GROUP BY 1),
l24 AS (SELECT net // 256 AS net, sum(residual) AS residual FROM l32, t WHERE residual < th GROUP BY 1),
l16 AS (SELECT net // 256 AS net, sum(residual) AS residual FROM l24, t WHERE residual < th GROUP BY 1),
l8 AS (SELECT net // 256 AS net, sum(residual) AS residual FROM l16, t WHERE residual < th GROUP BY 1),
chosen AS (
  SELECT net * 1 AS base, 32 AS prefix_len, residual FROM l32, t WHERE residual >= th
  UNION ALL SELECT net * 256, 24, residual FROM l24, t WHERE residual >= th
  UNION ALL SELECT net * 65536, 16, residual FROM l16, t WHERE residual >= th
  UNION ALL SELECT net * 16777216, 8, residual FROM l8, t WHERE residual >= th)
SELECT (base // 16777216) || '.' || (base // 65536 % 256) || '.' || (base // 256 % 256) || '.'
       || (base % 256) || '/' || prefix_len AS prefix,
       CAST(prefix_len AS INTEGER) AS prefix_len, CAST(residual AS BIGINT) AS residual
FROM chosen
"""

CLIENT_VISIT_COUNT = ACCESS_LOG_LINES + """
, t AS (SELECT client, epoch,
               epoch - lag(epoch) OVER (PARTITION BY client ORDER BY epoch) AS gap
        FROM d WHERE client <> '' AND epoch IS NOT NULL)
SELECT client AS ip, count(*) AS requests,
       count(*) FILTER (WHERE gap IS NULL OR gap > 1800) AS visits
FROM t GROUP BY 1
"""

STATUS_CLASS_PER_UTC_HOUR = ACCESS_LOG_LINES + """
SELECT CAST((epoch % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour,
       CAST(resp_status // 100 AS VARCHAR) || 'xx' AS status_class, count(*) AS cnt
FROM d WHERE epoch IS NOT NULL AND resp_status BETWEEN 100 AND 599 GROUP BY 1, 2
"""

REFERRER_HOST_COUNT = ACCESS_LOG_LINES + r"""
, r AS (SELECT regexp_extract(regexp_extract_all(line, '"((?:[^"\\]|\\.)*)"', 1)[2],
                              '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/:?#]+)', 1) AS host FROM d)
SELECT lower(host) AS referrer_host, count(*) AS cnt FROM r WHERE host <> '' GROUP BY 1
"""

USER_AGENT_PRODUCT_COUNT = ACCESS_LOG_LINES + r"""
, a AS (SELECT regexp_extract_all(line, '"((?:[^"\\]|\\.)*)"', 1)[3] AS agent FROM d)
SELECT regexp_extract(agent, '^([^/ ]+)', 1) AS product, count(*) AS cnt
FROM a WHERE agent <> '-' AND regexp_extract(agent, '^([^/ ]+)', 1) <> '' GROUP BY 1
"""

CLIENT_BYTES_SERVED = ACCESS_LOG_LINES + """
SELECT client AS ip, count(*) AS requests, CAST(coalesce(sum(resp_size), 0) AS BIGINT) AS bytes
FROM d WHERE client <> '' GROUP BY 1
"""

HOURLY_VISIT_STARTS = ACCESS_LOG_LINES + """
, t AS (SELECT epoch, epoch - lag(epoch) OVER (PARTITION BY client ORDER BY epoch) AS gap
        FROM d WHERE client <> '' AND epoch IS NOT NULL)
SELECT CAST((epoch % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour, count(*) AS visits
FROM t WHERE gap IS NULL OR gap > 1800 GROUP BY 1
"""

NOT_FOUND_TARGETS = ACCESS_LOG_LINES + """
, t AS (SELECT string_split(rtrim(string_split(line, '"')[2], ' '), ' ')[2] AS target FROM d WHERE resp_status = 404),
c AS (SELECT target, count(*) AS cnt FROM t WHERE target IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, target) AS INTEGER) AS rank, target, cnt
FROM c ORDER BY cnt DESC, target LIMIT 20
"""

DAILY_TOP_CLIENT_SHARE = ACCESS_LOG_LINES + """
, c AS (SELECT logged_day AS day, client AS ip, count(*) AS cnt FROM d WHERE logged_day IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(sum(cnt) AS BIGINT) AS requests, arg_min(ip, (-cnt, ip)) AS top_ip, max(cnt) AS top_cnt,
       CAST(max(cnt) AS DOUBLE) / sum(cnt) AS top_share
FROM c GROUP BY 1
"""

VISIT_PATH_STEPS = ACCESS_LOG_LINES + """
, r AS (SELECT target, epoch, lag(target) OVER o AS before, epoch - lag(epoch) OVER o AS gap
        FROM d WHERE client <> '' AND epoch IS NOT NULL AND target IS NOT NULL
        WINDOW o AS (PARTITION BY client ORDER BY epoch, log_file, line_no))
SELECT before AS from_target, target AS to_target, count(*) AS cnt FROM r WHERE gap <= 1800 GROUP BY 1, 2
"""

MERGED_DAILY_LOG = ACCESS_LOG_LINES + """
, t AS (SELECT CAST(TIMESTAMP '1970-01-01' + to_seconds(epoch) AS DATE) AS day, * FROM d WHERE epoch IS NOT NULL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY epoch, log_file, line_no) AS position, log_file, line_no, line FROM t
"""

_QUOTED = r'"((?:[^"\\]|\\.)*)"'

TYPED_ACCESS_LOG = rf"""
WITH l AS (SELECT DISTINCT log_file, line_no, rtrim(line, ' ') AS line FROM access_log),
p AS (
  SELECT log_file, line_no, regexp_extract(line,
    '(?s)^([^ ]+) +([^ ]+) +([^ ]+) +(\[[0-9]{{2}}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{{4}}\]|- -) +{_QUOTED} +([0-9]{{3}}) +([0-9]{{1,18}}|-)( +{_QUOTED} +{_QUOTED})?$',
    ['client', 'ident', 'auth_user', 'stamp', 'request', 'status', 'size', 'combined', 'referrer', 'user_agent']) AS e
  FROM l),
t AS (
  SELECT *, try_strptime(substr(e.stamp, 2, 20), '%d/%b/%Y:%H:%M:%S') AS clock, string_split(e.request, ' ') AS r
  FROM p WHERE e.client <> '')
SELECT log_file, line_no, e.client, nullif(e.auth_user, '-') AS auth_user,
       (clock - (CASE WHEN e.stamp[23] = '-' THEN -1 ELSE 1 END)
                * to_minutes(TRY_CAST(e.stamp[24:25] AS INTEGER) * 60 + TRY_CAST(e.stamp[26:27] AS INTEGER)))::TIMESTAMPTZ AS request_time,
       CASE WHEN len(r) > 2 THEN r[1] END AS method,
       CASE WHEN len(r) > 2 THEN array_to_string(r[2:-2], ' ') END AS target,
       CASE WHEN len(r) > 2 THEN r[-1] END AS protocol,
       CAST(e.status AS INTEGER) AS status, TRY_CAST(e.size AS BIGINT) AS bytes,
       CASE WHEN e.combined <> '' AND e.referrer <> '-' THEN e.referrer END AS referrer,
       CASE WHEN e.combined <> '' AND e.user_agent <> '-' THEN e.user_agent END AS user_agent
FROM t WHERE e.stamp = '- -' OR clock IS NOT NULL
"""

CLIENT_COHORT_RETENTION = ACCESS_LOG_LINES + """
, m AS (SELECT DISTINCT client, CAST(date_trunc('month', TIMESTAMP '1970-01-01' + to_seconds(epoch)) AS DATE) AS month
        FROM d WHERE client <> '' AND epoch IS NOT NULL),
c AS (SELECT client, month, min(month) OVER (PARTITION BY client) AS cohort FROM m)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS clients,
       count(*) / (SELECT count(DISTINCT client) FROM c AS o WHERE o.cohort = c.cohort) AS retention
FROM c GROUP BY cohort, month
"""

CLIENT_PEAK_RATE = ACCESS_LOG_LINES + """
, s AS (SELECT client AS ip, epoch, count(*) OVER (PARTITION BY client ORDER BY epoch RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n
        FROM d WHERE client <> '' AND epoch IS NOT NULL)
SELECT ip, max(n) AS peak_cnt, TIMESTAMP '1970-01-01' + to_seconds(arg_min(epoch, (-n, epoch))) AS peak_start FROM s GROUP BY 1
"""
