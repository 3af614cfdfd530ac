-- Reference statement for clean_customers, over the definitions in cleaned_tables.sql.
SELECT * FROM customers_clean
