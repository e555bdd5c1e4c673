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
)
SELECT line_id, r.ip AS ip, request_time, r.method AS method, r.path AS path, r.status AS status,
       try_cast(r.bytes AS BIGINT) AS bytes,
       CASE WHEN ends THEN ending.referer END AS referer, CASE WHEN ends THEN ending.agent END AS agent
FROM timed WHERE request_time IS NOT NULL
