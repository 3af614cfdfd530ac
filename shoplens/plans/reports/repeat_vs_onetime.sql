-- Reference statement for repeat_vs_onetime, over the definitions in cleaned_tables.sql.
, t AS (SELECT CASE WHEN order_count = 1 THEN 'One-time' ELSE 'Repeat' END AS buyer_type,
                 CAST(ROUND(total_revenue * 100) AS BIGINT) AS cents FROM active_customers)
SELECT buyer_type, CAST(ROUND(AVG(cents) / 100, 2) AS DOUBLE) AS avg_revenue,
       CAST(ROUND(CAST(quantile_cont(cents, 0.5) AS DECIMAL(20,1)) / 100, 2) AS DOUBLE) AS median_revenue,
       COUNT(*) AS customer_count
FROM t GROUP BY buyer_type
