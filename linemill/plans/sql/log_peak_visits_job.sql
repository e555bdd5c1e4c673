WITH parsed AS (
  SELECT line_id, regexp_extract(line,
    '(?s)^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) [^ ]+" ([0-9]{3}) ([0-9]+|-)(.*)$',
    ['ip', 'time', 'method', 'path', 'status', 'bytes', 'rest']) AS r
  FROM web_log_lines
), timed AS (
  SELECT line_id, r, regexp_extract(r.rest, '^ "([^"]*)" "([^"]*)"$', ['referer', 'agent']) AS ending,
         regexp_full_match(r.rest, ' "[^"]*" "[^"]*"') AS ends,
         try_strptime(substr(r.time, 1, 20), '%d/%b/%Y:%H:%M:%S')
           - (CASE WHEN substr(r.time, 22, 1) = '-' THEN -1 ELSE 1 END)
             * to_minutes(CAST(substr(r.time, 23, 2) AS INTEGER) * 60 + CAST(substr(r.time, 25, 2) AS INTEGER)) AS request_time
  FROM parsed WHERE r.ip <> ''
), requests AS (
  SELECT line_id, r.ip AS ip, r.path AS path, request_time FROM timed WHERE request_time IS NOT NULL
), starts AS (
  SELECT *, coalesce(request_time - lag(request_time) OVER in_time > INTERVAL 30 MINUTE, true) AS starts
  FROM requests WINDOW in_time AS (PARTITION BY ip ORDER BY request_time, line_id)
), numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY ip ORDER BY request_time, line_id) AS visit FROM starts
), visits AS (
  SELECT min(request_time) AS s, max(request_time) AS e FROM numbered GROUP BY ip, visit
), moments AS (
  SELECT s AS t FROM visits
  UNION SELECT unnest(generate_series(date_trunc('hour', s) + INTERVAL 1 HOUR, e, INTERVAL 1 HOUR)) FROM visits
), there AS (
  SELECT t, count(*) AS n FROM moments JOIN visits ON s <= t AND t <= e GROUP BY t
)
SELECT date_trunc('hour', t) AS hour_start, max(n)::BIGINT AS peak, arg_min(t, (-n, t)) AS peak_time FROM there GROUP BY 1
