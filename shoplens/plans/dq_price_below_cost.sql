-- Reference statement for dq_price_below_cost, over the definitions in cleaned_tables.sql.
SELECT product_id, ingest_seq, product_name, cost_price, selling_price FROM products WHERE selling_price <= cost_price
