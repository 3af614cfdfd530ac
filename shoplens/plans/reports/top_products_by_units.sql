-- Reference statement for top_products_by_units, over the definitions in cleaned_tables.sql.
, pt AS (SELECT product_id, SUM(revenue) AS rev, SUM(profit) AS prof, SUM(quantity) AS units FROM valid_lines GROUP BY product_id)
SELECT pt.product_id, p.product_name, p.category, CAST(units AS BIGINT) AS units_sold, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue
FROM pt LEFT JOIN products_clean p ON pt.product_id = p.product_id ORDER BY units DESC NULLS LAST, pt.product_id LIMIT 10
