WITH s AS (
  SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM video_lines
), latest AS (
  SELECT arg_max(f, line_id) AS f FROM s WHERE len(f) >= 9 GROUP BY f[1]
)
SELECT f[1] AS video_id, f[2] AS uploader,
       CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS age,
       [c FOR c IN string_split(replace(f[4], ' ', ''), '&') IF c <> ''] AS categories,
       CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS length,
       CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS views,
       CASE WHEN regexp_full_match(f[7], '[0-9]+([.][0-9]+)?') THEN try_cast(f[7] AS DOUBLE) END AS rate,
       CASE WHEN regexp_full_match(f[8], '[0-9]+') THEN try_cast(f[8] AS BIGINT) END AS ratings,
       CASE WHEN regexp_full_match(f[9], '[0-9]+') THEN try_cast(f[9] AS BIGINT) END AS comments,
       [r FOR r IN f[10:] IF r <> ''] AS related
FROM latest
