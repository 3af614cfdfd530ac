-- Reference statement for customer_revenue_buckets, over the definitions in cleaned_tables.sql.
, pc AS (SELECT customer_id, SUM(revenue) AS rev FROM valid_orders GROUP BY customer_id)
SELECT CASE WHEN rev < 5000 THEN '1. Under 5K' WHEN rev < 20000 THEN '2. 5K - 20K' WHEN rev < 50000 THEN '3. 20K - 50K'
            WHEN rev < 150000 THEN '4. 50K - 150K' ELSE '5. 150K+' END AS revenue_bucket,
       COUNT(*) AS customer_count, CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS bucket_total_revenue
FROM pc GROUP BY 1 ORDER BY 1
