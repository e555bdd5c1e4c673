WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM product_lines
), c AS (SELECT line_id, f[1] AS pid, f[2] AS pname FROM s WHERE len(f) >= 2)
SELECT pid, arg_max(pname, line_id) AS pname, max(line_id) AS line_id FROM c GROUP BY pid
