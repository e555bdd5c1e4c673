WITH parsed AS (
  SELECT line_id, regexp_extract(line,
    '(?s)^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) [^ ]+" ([0-9]{3}) ([0-9]+|-)(.*)$',
    ['ip', 'time', 'method', 'path', 'status', 'bytes', 'rest']) AS r
  FROM (SELECT min(line_id) AS line_id, line FROM web_log_lines GROUP BY line)
), timed AS (
  SELECT line_id, r, regexp_extract(r.rest, '^ "([^"]*)" "([^"]*)"$', ['referer', 'agent']) AS ending,
         regexp_full_match(r.rest, ' "[^"]*" "[^"]*"') AS ends,
         try_strptime(substr(r.time, 1, 20), '%d/%b/%Y:%H:%M:%S')
           - (CASE WHEN substr(r.time, 22, 1) = '-' THEN -1 ELSE 1 END)
             * to_minutes(CAST(substr(r.time, 23, 2) AS INTEGER) * 60 + CAST(substr(r.time, 25, 2) AS INTEGER)) AS request_time
  FROM parsed WHERE r.ip <> ''
), requests AS (
  SELECT line_id, r.ip AS ip, r.path AS path, request_time FROM timed WHERE request_time IS NOT NULL
), followed AS (
  SELECT string_split(path, '?')[1] AS from_page,
         CASE WHEN lead(request_time) OVER in_time - request_time <= INTERVAL 30 MINUTE
              THEN string_split(lead(path) OVER in_time, '?')[1] END AS to_page
  FROM requests WINDOW in_time AS (PARTITION BY ip ORDER BY request_time, line_id)
)
SELECT from_page, to_page, count(*)::BIGINT AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM followed GROUP BY from_page, to_page
