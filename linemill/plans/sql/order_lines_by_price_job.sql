WITH s AS (
  SELECT line_id, file_name, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM order_lines
), v AS (
  SELECT f[1] AS order_id, f[2] AS product_id, try_cast(trim(f[3], ' ') AS DOUBLE) AS price
  FROM s
  WHERE len(f) >= 3
    AND regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(trim(f[3], ' ') AS DOUBLE))
)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY price DESC, product_id) AS INTEGER) AS pos, product_id, price FROM v
