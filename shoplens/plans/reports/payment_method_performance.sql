-- Reference statement for payment_method_performance, over the definitions in cleaned_tables.sql.
SELECT payment_method, COUNT(*) AS orders, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue
FROM orders_enriched WHERE payment_method IS NOT NULL GROUP BY payment_method
