-- Reference statement for payment_status_breakdown, over the definitions in cleaned_tables.sql.
SELECT payment_method, payment_status, COUNT(*) AS count FROM orders_enriched
WHERE payment_method IS NOT NULL AND payment_status IS NOT NULL GROUP BY 1, 2
