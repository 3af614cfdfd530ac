-- Reference statement for repeat_purchase_rate, over the definitions in cleaned_tables.sql.
, pc AS (SELECT customer_id, COUNT(*) AS n, SUM(revenue) AS rev FROM valid_orders GROUP BY customer_id)
SELECT (SELECT COUNT(DISTINCT customer_id) FROM customers_clean) AS total_customers,
       COUNT(*) AS active_customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(ROUND(100.0 * (COUNT(*) FILTER (WHERE n >= 2)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS repeat_purchase_rate_pct,
       CAST(ROUND(100.0 * (COUNT(*)) / NULLIF((SELECT COUNT(DISTINCT customer_id) FROM customers_clean), 0), 2) AS DOUBLE) AS active_share_pct,
       CAST(ROUND((SUM(n)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS avg_orders_per_active_customer,
       CAST(ROUND((SUM(rev)) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS avg_revenue_per_active_customer
FROM pc
