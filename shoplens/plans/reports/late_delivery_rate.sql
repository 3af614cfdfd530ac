-- Reference statement for late_delivery_rate, over the definitions in cleaned_tables.sql.
SELECT shipping_method, COUNT(*) AS shipments,
       COUNT(*) FILTER (WHERE datediff('day', shipping_date, delivery_date) > 7) AS late_shipments,
       CAST(ROUND(100.0 * (COUNT(*) FILTER (WHERE datediff('day', shipping_date, delivery_date) > 7)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS late_delivery_rate_pct
FROM shipping_clean WHERE delivery_date IS NOT NULL GROUP BY shipping_method
