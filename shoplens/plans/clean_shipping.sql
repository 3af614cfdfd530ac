-- Reference statement for clean_shipping, over the definitions in cleaned_tables.sql.
SELECT * FROM shipping_clean
