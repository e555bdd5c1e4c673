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
), dated AS (
  SELECT *, CAST(make_timestamp(ms * 1000) AS DATE) AS day FROM v WHERE ms < 253402300800000
), running AS (
  SELECT phone, day, ms, line_id, sum(up::HUGEINT + down) OVER (PARTITION BY phone, day ORDER BY ms, line_id) AS used,
         sum(up::HUGEINT + down) OVER (PARTITION BY phone, day) AS total
  FROM dated
)
SELECT phone, day, make_timestamp(min(ms) * 1000) AS passed_at, arg_min(line_id, (ms, line_id)) AS line_id, max(total)::DECIMAL(38, 0) AS total
FROM running WHERE used > 1000000 GROUP BY phone, day
