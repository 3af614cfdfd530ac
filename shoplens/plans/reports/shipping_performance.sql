-- Reference statement for shipping_performance, over the definitions in cleaned_tables.sql.
, j AS (SELECT s.shipping_method, s.shipping_cost, o.delivery_days FROM shipping_clean s LEFT JOIN orders_enriched o ON s.order_id = o.order_id)
SELECT shipping_method, COUNT(*) AS shipments, CAST(ROUND(AVG(shipping_cost), 2) AS DOUBLE) AS avg_shipping_cost,
       CAST(ROUND(AVG(delivery_days), 2) AS DOUBLE) AS avg_delivery_days,
       CAST(ROUND(100.0 * (COUNT(*) FILTER (WHERE delivery_days > 7)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS late_delivery_rate_pct
FROM j GROUP BY shipping_method
