-- Reference statement for order_items_enriched, over the definitions in cleaned_tables.sql.
SELECT * FROM order_items_enriched
