WITH items AS (
  SELECT DISTINCT string_split(line, chr(9))[1] AS order_id, string_split(line, chr(9))[2] AS product_id
  FROM order_lines WHERE string_split(line, chr(9))[1] <> '' AND string_split(line, chr(9))[2] <> ''
), sold AS (
  SELECT product_id, count(*)::BIGINT AS n FROM items GROUP BY product_id
), pairs AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*)::BIGINT AS orders
  FROM items x JOIN items y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT a, b, orders, p.n AS orders_a, q.n AS orders_b,
       orders * (SELECT count(DISTINCT order_id) FROM items) / (p.n::DOUBLE * q.n) AS lift
FROM pairs JOIN sold p ON p.product_id = a JOIN sold q ON q.product_id = b
