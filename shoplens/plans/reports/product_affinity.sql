-- Reference statement for product_affinity, over the definitions in cleaned_tables.sql.
, held AS (SELECT DISTINCT order_id, product_id FROM valid_lines),
each_one AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * CAST((SELECT COUNT(DISTINCT order_id) FROM held) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN each_one a ON a.product_id = product_a JOIN each_one b ON b.product_id = product_b
