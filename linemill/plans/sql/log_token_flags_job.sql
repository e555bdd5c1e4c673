WITH t AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS token
  FROM web_log_lines
)
SELECT token, length(token) > 11 AS valid FROM t
