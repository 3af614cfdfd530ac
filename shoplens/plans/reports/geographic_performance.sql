-- Reference statement for geographic_performance, over the definitions in cleaned_tables.sql.
SELECT state, city, CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS profit, COUNT(*) AS orders,
       COUNT(DISTINCT customer_id) AS customers, CAST(ROUND((SUM(revenue)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS average_order_value
FROM valid_orders WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
