-- Reference statement for dq_null_counts, over the definitions in cleaned_tables.sql.
SELECT COUNT(*) FILTER (WHERE customer_name IS NULL) AS null_customer_name,
       COUNT(*) FILTER (WHERE email IS NULL) AS null_email, COUNT(*) FILTER (WHERE city IS NULL) AS null_city FROM customers
