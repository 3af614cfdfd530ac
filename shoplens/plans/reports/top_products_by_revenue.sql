-- Reference statement for top_products_by_revenue, over the definitions in cleaned_tables.sql.
, pt AS (SELECT product_id, SUM(revenue) AS rev, SUM(profit) AS prof, SUM(quantity) AS units FROM valid_lines GROUP BY product_id),
top AS (SELECT * FROM pt ORDER BY rev DESC, product_id LIMIT 10)
SELECT top.product_id, p.product_name, p.category, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue, CAST(ROUND(prof, 2) AS DOUBLE) AS total_profit,
       CAST(RANK() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM top LEFT JOIN products_clean p ON top.product_id = p.product_id ORDER BY revenue_rank, top.product_id
