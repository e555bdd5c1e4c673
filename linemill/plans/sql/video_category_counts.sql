WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM video_lines
), k AS (SELECT line_id, f, len(f) AS n FROM s WHERE len(f) >= 9), c AS (SELECT line_id, list_distinct(list_filter(string_split(replace(f[4], ' ', ''), '&'), lambda x: x <> '')) AS cats FROM k)
SELECT category, count(*)::BIGINT AS videos FROM (SELECT line_id, unnest(cats) AS category FROM c) GROUP BY category
