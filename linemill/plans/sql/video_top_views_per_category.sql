WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM video_lines
), k AS (SELECT line_id, f, len(f) AS n FROM s WHERE len(f) >= 9), v AS (SELECT f[1] AS video_id, try_cast(f[6] AS BIGINT) AS views, list_filter(string_split(replace(f[4], ' ', ''), '&'), lambda x: x <> '') AS cats FROM k WHERE regexp_full_match(f[6], '[0-9]+') AND try_cast(f[6] AS BIGINT) IS NOT NULL),
mv AS (SELECT video_id, max(views) AS views FROM v GROUP BY video_id),
mc AS (SELECT DISTINCT video_id, unnest(cats) AS category FROM v),
r AS (SELECT category, row_number() OVER (PARTITION BY category ORDER BY views DESC, video_id) AS rk, video_id, views FROM mc JOIN mv USING (video_id))
SELECT category, CAST(rk AS INTEGER) AS rank, video_id, views FROM r WHERE rk <= 10
