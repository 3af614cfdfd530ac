-- Reference statement for customers_by_state, over the definitions in cleaned_tables.sql.
SELECT state, COUNT(*) AS customers, CAST(ROUND(AVG(total_revenue), 2) AS DOUBLE) AS avg_revenue
FROM active_customers WHERE state IS NOT NULL GROUP BY state ORDER BY customers DESC, state LIMIT 15
