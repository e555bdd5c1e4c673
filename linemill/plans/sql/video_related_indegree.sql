WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM video_lines
), k AS (SELECT line_id, f, len(f) AS n FROM s WHERE len(f) >= 9), l AS (SELECT DISTINCT f[1] AS video_id, unnest(f[10:n]) AS related FROM k WHERE n > 9)
SELECT related AS video_id, count(*)::BIGINT AS referrers FROM l WHERE related <> '' GROUP BY related
