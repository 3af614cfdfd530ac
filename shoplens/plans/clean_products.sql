-- Reference statement for clean_products, over the definitions in cleaned_tables.sql.
SELECT * FROM products_clean
