-- Reference statement for customer_revenue_stats, over the definitions in cleaned_tables.sql.
, pc AS (SELECT customer_id, SUM(revenue) AS rev FROM valid_orders GROUP BY customer_id)
SELECT CAST(ROUND(AVG(rev), 2) AS DOUBLE) AS avg_revenue_per_customer, CAST(ROUND(MIN(rev), 2) AS DOUBLE) AS min_revenue, CAST(ROUND(MAX(rev), 2) AS DOUBLE) AS max_revenue FROM pc
