-- Reference statement for category_cancellation_rate, over the definitions in cleaned_tables.sql.
, j AS (SELECT i.order_id, i.category, o.order_status FROM order_items_enriched i JOIN orders_enriched o ON i.order_id = o.order_id)
SELECT category, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
       CAST(ROUND(100.0 * (COUNT(*) FILTER (WHERE order_status = 'Cancelled')) / NULLIF(COUNT(DISTINCT order_id), 0), 2) AS DOUBLE) AS cancellation_rate_pct
FROM j GROUP BY category
