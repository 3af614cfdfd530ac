-- Reference statement for payment_failure_rate, over the definitions in cleaned_tables.sql.
SELECT payment_method, COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE payment_status = 'Failed') AS failed_transactions,
       CAST(ROUND(100.0 * (COUNT(*) FILTER (WHERE payment_status = 'Failed')) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS failed_rate_pct
FROM payments_clean GROUP BY payment_method
