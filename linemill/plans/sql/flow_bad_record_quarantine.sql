WITH s AS (
  SELECT line_id, file_name, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM flow_lines
), p AS (
  SELECT line_id, file_name, line, len(f) AS n, f[2] AS phone,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS ms,
         CASE WHEN len(f) >= 5 AND regexp_full_match(f[len(f) - 2], '[0-9]+') THEN try_cast(f[len(f) - 2] AS BIGINT) END AS up,
         CASE WHEN len(f) >= 5 AND regexp_full_match(f[len(f) - 1], '[0-9]+') THEN try_cast(f[len(f) - 1] AS BIGINT) END AS down
  FROM s
), v AS (
  SELECT * FROM p WHERE n >= 5 AND up IS NOT NULL AND down IS NOT NULL
), t AS (
  SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
  FROM v GROUP BY phone
), b AS (
  SELECT CAST(CASE substr(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2 WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS bucket,
         phone, up, down, total
  FROM t
)
SELECT line_id, file_name, line, CASE WHEN n < 5 THEN 'too_few_fields' WHEN up IS NULL THEN 'bad_up' ELSE 'bad_down' END AS reason FROM p WHERE n < 5 OR up IS NULL OR down IS NULL
