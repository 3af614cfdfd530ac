-- Reference statement for average_delivery_days, over the definitions in cleaned_tables.sql.
, j AS (SELECT s.shipping_method, o.delivery_days FROM shipping_clean s LEFT JOIN orders_enriched o ON s.order_id = o.order_id),
sp AS (SELECT shipping_method, CAST(ROUND(AVG(delivery_days), 2) AS DOUBLE) AS d FROM j GROUP BY shipping_method)
SELECT AVG(d) AS average_delivery_days FROM sp
