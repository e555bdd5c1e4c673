WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM video_lines
), k AS (SELECT line_id, f, len(f) AS n FROM s WHERE len(f) >= 9)
SELECT array_to_string(f[1:3], chr(9)) || chr(9) || replace(f[4], ' ', '') || chr(9) || array_to_string(f[5:9], chr(9))
       || CASE WHEN n > 9 THEN chr(9) || array_to_string(f[10:n], '&') ELSE '' END AS line
FROM k
