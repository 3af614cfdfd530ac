-- Reference statement for clean_order_items, over the definitions in cleaned_tables.sql.
SELECT * FROM order_items_clean
