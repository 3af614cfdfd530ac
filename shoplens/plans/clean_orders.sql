-- Reference statement for clean_orders, over the definitions in cleaned_tables.sql.
SELECT * FROM orders_clean
