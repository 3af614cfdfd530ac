-- Reference statement for highest_margin_products, over the definitions in cleaned_tables.sql.
, pt AS (SELECT product_id, SUM(revenue) AS rev, SUM(profit) AS prof, SUM(quantity) AS units FROM valid_lines GROUP BY product_id)
SELECT pt.product_id, p.product_name, p.category, CAST(units AS BIGINT) AS units_sold, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(prof, 2) AS DOUBLE) AS total_profit, CAST(ROUND(100.0 * (prof) / NULLIF(rev, 0), 2) AS DOUBLE) AS profit_margin_pct
FROM pt LEFT JOIN products_clean p ON pt.product_id = p.product_id WHERE units >= 20
ORDER BY prof / NULLIF(rev, 0) DESC NULLS LAST, pt.product_id LIMIT 10
