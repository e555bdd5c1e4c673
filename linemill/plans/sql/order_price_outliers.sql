WITH s AS (
  SELECT line_id, CASE WHEN rtrim(line, chr(9)) = '' THEN [] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM order_lines
), priced AS (
  SELECT line_id, f[1] AS order_id, f[2] AS product_id, try_cast(trim(f[3], ' ') AS DOUBLE) AS price
  FROM s
  WHERE len(f) >= 3
    AND regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(trim(f[3], ' ') AS DOUBLE))
), medians AS (
  SELECT product_id, median(price) AS median_price FROM priced GROUP BY product_id
)
SELECT line_id, order_id, product_id, price, median_price
FROM priced JOIN medians USING (product_id)
WHERE median_price > 0 AND price > 8 * median_price
