-- Reference statement for category_cancellation_rate_true, over the definitions in cleaned_tables.sql.
, joined AS (
  SELECT i.category, i.order_id, o.order_status FROM order_items_enriched i JOIN orders_enriched o ON i.order_id = o.order_id)
SELECT category, COUNT(DISTINCT order_id) AS total_orders,
       COUNT(DISTINCT order_id) FILTER (order_status = 'Cancelled') AS cancelled_orders,
       CAST(ROUND(CAST(100 * COUNT(DISTINCT order_id) FILTER (order_status = 'Cancelled') AS DECIMAL(20,6)) / COUNT(DISTINCT order_id), 2) AS DOUBLE) AS cancellation_rate_pct,
       CAST(ROUND(CAST(100 * COUNT(*) FILTER (order_status = 'Cancelled') AS DECIMAL(20,6)) / COUNT(DISTINCT order_id), 2) AS DOUBLE) AS historic_rate_pct
FROM joined GROUP BY category
