-- Reference statement for payment_revenue_share, over the definitions in cleaned_tables.sql.
, ok AS (SELECT * FROM payments_clean WHERE payment_status = 'Success')
SELECT payment_method, COUNT(*) AS txn_count, CAST(ROUND(SUM(payment_amount), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(100.0 * (SUM(payment_amount)) / NULLIF((SELECT SUM(payment_amount) FROM ok), 0), 2) AS DOUBLE) AS pct_of_revenue
FROM ok GROUP BY payment_method
