WITH so AS (
  SELECT line_id, file_name,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM shop_order_lines
), o AS (
  SELECT line_id, f[1] AS oid, f[2] AS pid, try_cast(f[3] AS INTEGER) AS amount
  FROM so WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL
), sp AS (
  SELECT line_id, file_name,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM product_lines
), c AS (
  SELECT line_id, f[1] AS pid, f[2] AS pname FROM sp WHERE len(f) >= 2
), pmax AS (
  SELECT pid, max(pname) AS pname FROM c GROUP BY pid
), plast AS (
  SELECT pid, arg_max(pname, line_id) AS pname FROM c GROUP BY pid
)
SELECT pid, count(*)::BIGINT AS copies, list(DISTINCT pname ORDER BY pname) AS names FROM c GROUP BY pid HAVING count(*) >= 2
