-- Reference statement for clean_payments, over the definitions in cleaned_tables.sql.
SELECT * FROM payments_clean
