-- Reference statement for top_product_per_category, over the definitions in cleaned_tables.sql.
, cp AS (SELECT category, product_id, SUM(revenue) AS rev FROM valid_lines GROUP BY category, product_id),
best AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC, product_id) AS rn FROM cp)
SELECT best.category, best.product_id, p.product_name, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue
FROM best LEFT JOIN products_clean p ON best.product_id = p.product_id WHERE rn = 1
