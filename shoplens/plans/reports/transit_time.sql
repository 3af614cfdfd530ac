-- Reference statement for transit_time, over the definitions in cleaned_tables.sql.
SELECT shipping_method, COUNT(*) AS shipments,
       CAST(ROUND(AVG(datediff('day', shipping_date, delivery_date)), 2) AS DOUBLE) AS avg_delivery_days,
       CAST(ROUND(AVG(shipping_cost), 2) AS DOUBLE) AS avg_shipping_cost
FROM shipping_clean WHERE delivery_date IS NOT NULL GROUP BY shipping_method
