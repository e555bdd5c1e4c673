WITH m AS (
  SELECT regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([^ ]+).*', 1) AS ip,
         regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([^ ]+).*', 4) AS t,
         regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([^ ]+).*', 6) AS path
  FROM web_log_lines WHERE regexp_full_match(line, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([^ ]+).*')
), r AS (
  SELECT ip, path,
         try_strptime(substr(t, 1, 20), '%d/%b/%Y:%H:%M:%S')
           - (CASE WHEN substr(t, 22, 1) = '-' THEN -1 ELSE 1 END)
             * to_minutes(CAST(substr(t, 23, 2) AS INTEGER) * 60 + CAST(substr(t, 25, 2) AS INTEGER)) AS ts
  FROM m
), h AS (SELECT path, count(*)::BIGINT AS hits FROM r GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits FROM h ORDER BY hits DESC, path LIMIT 20
