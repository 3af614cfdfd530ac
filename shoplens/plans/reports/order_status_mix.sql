-- Reference statement for order_status_mix, over the definitions in cleaned_tables.sql.
SELECT order_status, COUNT(*) AS orders, CAST(ROUND(100.0 * (COUNT(*)) / NULLIF((SELECT COUNT(*) FROM orders_enriched), 0), 2) AS DOUBLE) AS pct
FROM orders_enriched GROUP BY order_status
